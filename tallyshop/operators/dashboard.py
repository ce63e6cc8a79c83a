"""Dashboard metrics computed from the published marts.

Percentages are normalized over the whole mart before any date filter, so values do not depend on
the selected range. Normalization sets negative growth to null, which biases the mean upward, so
signed growth is always reported alongside it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double, total
from tallyshop.operators.cleaning import (
    drop_missing,
    filter_date,
    in_date_range,
    normalize_percentages,
)
from tallyshop.operators.statistics import FIVE_NUMBER_QUANTILES
from tallyshop.primitives.frames import (
    union_with_label,
    alias_columns,
    profile_to_rows,
    union_by_name,
    to_long,
    top_k,
)

Marts = Mapping[str, DataFrame]

MONTHLY_MARTS = ("revenue_by_month", "mom_revenue_growth", "return_rate_by_month")
LEADERBOARD_MARTS = (
    "return_rate_by_category",
    "return_rate_by_brand",
    "customer_segment_summary",
    "rfm_summary",
)

PERCENT_SERIES = ("return_rate_pct", "mom_growth_pct", "mom_growth_signed_pct")

_LEADERBOARD_METRICS = {
    "return_rate_pct": "double",
    "revenue": "double",
    "total_items": "bigint",
    "customers": "bigint",
    "avg_frequency": "double",
    "avg_recency": "double",
}


class DateRange(NamedTuple):
    """Inclusive range that filters months by their first day. Omit either bound to disable it."""

    start: date | None = None
    end: date | None = None


def get_month_bounds(revenue: DataFrame) -> DataFrame:
    """Return the first and last month of the revenue mart, the dashboard's default date range."""
    return revenue.agg(
        *alias_columns(
            first_month=F.min("order_month"), last_month=F.max("order_month")
        )
    )


def _build_monthly_metrics(marts: Marts) -> list[DataFrame]:
    """Return revenue, normalized return rate and growth (normalized and signed) by month."""
    revenue, growth, returns = (marts[name] for name in MONTHLY_MARTS)
    returns = normalize_percentages(returns, {"return_rate_pct": "return_rate"})
    growth = growth.withColumn("mom_growth_signed_pct", F.col("mom_growth_pct"))
    growth = normalize_percentages(growth, {"mom_growth_pct": None})
    return [
        revenue.select("order_month", "revenue"),
        returns.select("order_month", "return_rate_pct"),
        growth.select("order_month", "mom_growth_pct", "mom_growth_signed_pct"),
    ]


def kpis(marts: Marts, ranges: Mapping[str, DateRange]) -> DataFrame:
    """Compute KPIs for each named date range. Averages weight all months equally."""

    def build_aggregates(period: DateRange) -> list[Column]:
        def value_in_range(name: str) -> Column:
            return F.when(in_date_range("order_month", *period), F.col(name))

        return alias_columns(
            range_start=F.lit(period.start).cast("date"),
            range_end=F.lit(period.end).cast("date"),
            total_revenue=total(value_in_range("revenue")),
            avg_monthly_revenue=F.avg(value_in_range("revenue")),
            avg_mom_growth=F.avg(value_in_range("mom_growth_pct")),
            avg_mom_growth_signed=F.avg(value_in_range("mom_growth_signed_pct")),
            avg_return_rate=F.avg(value_in_range("return_rate_pct")),
        )

    aggregates = {name: build_aggregates(period) for name, period in ranges.items()}
    return profile_to_rows(
        union_by_name(_build_monthly_metrics(marts)), aggregates, "range_name"
    )


def compute_kpis_with_overall(
    marts: Marts, ranges: Mapping[str, DateRange]
) -> DataFrame:
    """Compute ``kpis`` for the named ranges plus an ``all`` range from first to last month."""
    full_range = DateRange(*get_month_bounds(marts["revenue_by_month"]).first())
    return kpis(marts, {"all": full_range, **ranges})


def monthly_series(marts: Marts, period: DateRange) -> DataFrame:
    """Return revenue, return rate and growth for each month of the revenue mart in the range."""
    revenue, returns, growth = _build_monthly_metrics(marts)
    filtered_revenue = filter_date(revenue, "order_month", *period)
    series = filtered_revenue.join(returns, "order_month", "left").join(
        growth, "order_month", "left"
    )
    return series.orderBy("order_month")


def describe_series(marts: Marts, period: DateRange) -> DataFrame:
    """Compute count, mean, standard deviation and quartiles per percentage series in the range."""

    def build_aggregates(name: str) -> list[Column]:
        # A series has one value per month, so the `percentile` aggregation buffer stays small.
        quantiles = {
            label: F.percentile(name, p) for label, p in FIVE_NUMBER_QUANTILES.items()
        }
        return alias_columns(
            n=F.count(name), mean_value=F.avg(name), std_dev=F.stddev(name), **quantiles
        )

    aggregates = {name: build_aggregates(name) for name in PERCENT_SERIES}
    return profile_to_rows(monthly_series(marts, period), aggregates, "series_name")


def top_return_rates(mart: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of the category or brand mart by return rate."""
    normalized = normalize_percentages(mart, {"return_rate_pct": "return_rate"})
    return top_k(
        drop_missing(normalized, ["return_rate_pct"]), k, F.desc("return_rate_pct"), key
    )


def _with_return_percentage(mart: DataFrame) -> DataFrame:
    return normalize_percentages(mart, {"return_rate_pct": "avg_return_rate"})


def rank_segments(mart: DataFrame) -> DataFrame:
    """Rank all customer segments by descending revenue and include their return percentage."""
    rank = F.row_number().over(Window.orderBy(F.desc("total_revenue"), "segment"))
    return _with_return_percentage(mart).select(rank.alias("place"), "*")


def top_rfm_codes(mart: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` RFM codes by revenue, with their return percentage."""
    return top_k(_with_return_percentage(mart), k, F.desc("total_revenue"), "rfm_code")


def _build_rankings(marts: Marts) -> dict[str, DataFrame]:
    categories, brands, segments, rfm_codes = (
        marts[name] for name in LEADERBOARD_MARTS
    )

    def to_leaderboard(ranking: DataFrame, key: str) -> DataFrame:
        ranking = ranking.withColumnRenamed("total_revenue", "revenue")
        metrics = [
            (F.col(name) if name in ranking.columns else F.lit(None).cast(dtype)).alias(
                name
            )
            for name, dtype in _LEADERBOARD_METRICS.items()
        ]
        return ranking.select("place", F.col(key).alias("label"), *metrics)

    return {
        "category": to_leaderboard(
            top_return_rates(categories, "product_category"), "product_category"
        ),
        "brand": to_leaderboard(
            top_return_rates(brands, "product_brand"), "product_brand"
        ),
        "segment": to_leaderboard(rank_segments(segments), "segment"),
        "rfm_code": to_leaderboard(top_rfm_codes(rfm_codes), "rfm_code"),
    }


def build_leaderboards(marts: Marts) -> DataFrame:
    """Union the four leaderboards into one table. Metrics missing from a mart are null."""
    return union_with_label(_build_rankings(marts), "board")


def build_dashboard_metrics(marts: Marts, period: DateRange = DateRange()) -> DataFrame:
    """Return all dashboard metrics in long format: ``(panel, row_key, measure, amount)``.

    The date range applies to the KPIs, time series and checks, but not to the leaderboards.
    """

    def unpivot_panel(panel: DataFrame, key: str) -> DataFrame:
        metrics = {name: as_double(name) for name in panel.columns if name != key}
        keyed = panel.withColumn("row_key", F.col(key).cast("string"))
        return to_long(keyed, metrics, ["row_key"]).toDF("row_key", "measure", "amount")

    kpi_df = kpis(marts, {"chosen" if all(period) else "all": period})
    panels = {
        "kpis": unpivot_panel(kpi_df.drop("range_start", "range_end"), "range_name"),
        "series": unpivot_panel(monthly_series(marts, period), "order_month"),
        "checks": unpivot_panel(describe_series(marts, period), "series_name"),
        **{
            name: unpivot_panel(ranking, "label")
            for name, ranking in _build_rankings(marts).items()
        },
    }
    return union_with_label(panels, "panel")
