"""Revenue totals, rankings and monthly trends.

``sales`` is cleaned sales with ``order_month``. Amounts are summed as exact decimals and cast to
double only on output. Windows over months process one row per month, regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshop.functions.labels import matches_label
from tallyshop.functions.numbers import as_double, ratio, total, with_precision_headroom
from tallyshop.functions.times import month_number
from tallyshop.operators.audit import reconcile_counts
from tallyshop.primitives.frames import (
    union_with_label,
    alias_columns,
    top_k,
    global_aggregates,
)
from tallyshop.primitives.ordering import ordinal_rank
from tallyshop.primitives.skew import with_group_aggregates
from tallyshop.workspace import materialize


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null order timestamp. The filter is pushed down to the orders scan."""
    return sales.where(F.isnotnull("order_created_at"))


def sales_totals(sales: DataFrame) -> DataFrame:
    """Sum revenue and gross margin. Each total is null if it has no non-null inputs."""
    return sales.agg(
        as_double(F.sum("revenue")).alias("total_revenue"),
        as_double(F.sum("gross_margin")).alias("total_gross_margin"),
    )


def status_distribution(sales: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count sales by status, including null, with the frequency rank in ``place``.

    If ``sales`` is pre-aggregated, ``weight`` is the number of sales each row represents.
    """
    counts = sales.groupBy("status").agg(
        F.sum(F.lit(1) if weight is None else weight).alias("items")
    )
    ranked = ordinal_rank(
        counts, "place", [F.desc("items"), F.asc_nulls_last("status")]
    )
    return ranked.select(F.col("place").cast("int"), *counts.columns)


def top_categories(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories by revenue, treating null as a category."""
    totals = sales.groupBy("product_category").agg(F.sum("revenue").alias("revenue"))
    ranked = top_k(totals, k, F.desc("revenue"), F.asc_nulls_last("product_category"))
    return ranked.withColumn("revenue", as_double("revenue"))


def sanity_report(fact_and_sales: DataFrame) -> DataFrame:
    """Summarize ``model.fact_and_sales`` for sign-off as ``(metric, place, label, amount)`` rows."""
    item_count = F.col("items")
    agg_exprs = alias_columns(
        items=F.count("*"), revenue=F.sum("revenue"), gross_margin=F.sum("gross_margin")
    )
    grouped = fact_and_sales.groupBy(
        "in_fact", "in_sales", "status", "product_category"
    )
    aggregated = materialize(grouped.agg(*agg_exprs))
    aggregated_sales = aggregated.where("in_sales")
    rankings = {
        "status_items": status_distribution(aggregated_sales, item_count),
        "category_revenue": top_categories(aggregated_sales),
    }
    report = union_with_label(
        {k: df.toDF("place", "label", "amount") for k, df in rankings.items()}, "metric"
    )
    for metrics in (
        reconcile_counts(aggregated, item_count),
        sales_totals(aggregated_sales),
    ):
        unpivoted = metrics.unpivot([], None, "metric", "amount").withColumn(
            "place", F.lit(1)
        )
        report = report.unionByName(unpivoted, allowMissingColumns=True)
    return report


def top_items(sales: DataFrame, by: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` sales ranked on column ``by``. A product may appear more than once."""
    projected = sales.select(
        "order_item_id",
        "product_name",
        "product_category",
        "product_brand",
        "unit_price",
        "unit_cost",
        "gross_margin",
        "status",
    )
    return top_k(projected, k, F.desc(by), "order_item_id")


def moving_average(
    value_col: str, window_size: int = 3, by: Sequence[str] = ()
) -> Column:
    """Compute the trailing mean over ``window_size`` monthly rows; null until the window is full."""
    window = (
        Window.partitionBy(*by).orderBy("order_month").rowsBetween(1 - window_size, 0)
    )
    is_full_window = F.count(value_col).over(window) == window_size
    return F.when(
        is_full_window, as_double(F.sum(value_col).over(window)) / window_size
    )


def growth_pct(amount_col: str, by: Sequence[str] = ()) -> Column:
    """Compute the percent change from the previous row's amount; null if that is missing or zero."""
    amount = with_precision_headroom(F.col(amount_col))
    previous = F.lag(amount).over(Window.partitionBy(*by).orderBy("order_month"))
    return ratio(100 * as_double(amount - previous), previous)


def add_trend(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``revenue_ma3`` and ``mom_growth_pct``. Missing months are skipped, not gap-filled."""
    average = moving_average("revenue", 3, by)
    growth = growth_pct("revenue", by)
    return monthly.withColumns({"revenue_ma3": average, "mom_growth_pct": growth})


def monthly_sums(sales: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate exact revenue, item count and returns by order month and ``extra_group_cols``.

    Months without sales are omitted.
    """
    agg_exprs = alias_columns(
        revenue=total("revenue"),
        total_items=F.count("*"),
        returned_items=F.sum("is_returned"),
    )
    return (
        filter_dated_sales(sales)
        .groupBy("order_month", *extra_group_cols)
        .agg(*agg_exprs)
    )


def monthly_totals(sales: DataFrame, one_buyer_per_order: bool = True) -> DataFrame:
    """Return ``monthly_sums`` with exact distinct counts of ``orders`` and ``users``.

    Sales are aggregated by order, then by buyer. External exports may have several buyers per
    order; ``one_buyer_per_order=False`` uses two distinct counts, which triples the order rows.
    """
    revenue, *counts = (
        F.sum(c).alias(c) for c in ("revenue", "total_items", "returned_items")
    )
    subtotals = monthly_sums(sales, "order_id", "user_id")
    distinct_counts = alias_columns(
        orders=F.count_distinct("order_id"), users=F.count_distinct("user_id")
    )
    if one_buyer_per_order:
        order_count = F.count("order_id").alias("orders")
        subtotals = subtotals.groupBy("order_month", "user_id").agg(
            revenue, order_count, *counts
        )
        distinct_counts = alias_columns(
            orders=F.sum("orders"), users=F.count("user_id")
        )
    return subtotals.groupBy("order_month").agg(revenue, *distinct_counts, *counts)


def revenue_by_month(monthly: DataFrame) -> DataFrame:
    """Build the revenue mart from ``monthly_totals``."""
    trend = add_trend(monthly.select("order_month", "revenue", "orders", "users"))
    return trend.withColumn("revenue", as_double("revenue"))


def mom_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Compute month-over-month revenue growth from ``monthly_sums``, omitting the first month."""
    growth = monthly.select(
        "order_month",
        growth_pct("revenue").alias("mom_growth_pct"),
        F.lag("order_month")
        .over(Window.orderBy("order_month"))
        .alias("previous_month"),
    )
    return growth.where(F.isnotnull("previous_month")).drop("previous_month")


def net_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Split monthly list-price revenue into cancelled, returned and net, and add net margin.

    A cancelled status takes precedence over a return timestamp. Other sales count as returned if
    they have a returned status or a return timestamp, so net revenue is never overstated.
    """
    status = F.trim("status")
    is_cancelled = matches_label(status, "cancelled")
    is_returned = ~is_cancelled & (
        matches_label(status, "returned") | (F.col("is_returned") == 1)
    )
    is_net_sale = ~is_cancelled & ~is_returned

    def sum_if(condition: Column, amount_col: str = "revenue") -> Column:
        return as_double(total(F.when(condition, F.col(amount_col))))

    agg_exprs = alias_columns(
        gross_revenue=as_double(total("revenue")),
        cancelled_revenue=sum_if(is_cancelled),
        returned_revenue=sum_if(is_returned),
        net_revenue=sum_if(is_net_sale),
        net_margin=sum_if(is_net_sale, "gross_margin"),
        kept_share=ratio(sum_if(is_net_sale), total("revenue")),
    )
    return filter_dated_sales(sales).groupBy("order_month").agg(*agg_exprs)


def _rank_months(monthly: DataFrame, k: int, order_by: Column) -> DataFrame:
    ranked = top_k(monthly, k, order_by, "order_month")
    return ranked.select("place", "order_month", as_double("revenue").alias("revenue"))


def peak_months(monthly: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` months with the highest revenue from ``monthly_sums``."""
    return _rank_months(monthly, k, F.desc_nulls_last("revenue"))


def low_months(monthly: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` months with the lowest revenue from ``monthly_sums``."""
    return _rank_months(monthly, k, F.asc_nulls_last("revenue"))


def brand_month_trend(sales: DataFrame) -> DataFrame:
    """Compute revenue, order count, return rate, revenue share and trend by brand and month."""
    agg_exprs = alias_columns(
        revenue=total("revenue"),
        orders=F.count_distinct("order_id"),
        return_rate=F.avg("is_returned"),
    )
    brand_months = materialize(
        filter_dated_sales(sales)
        .groupBy("product_brand", "order_month")
        .agg(*agg_exprs)
    )
    with_month_totals = with_group_aggregates(
        brand_months, ["order_month"], month_revenue=F.sum("revenue")
    )
    return add_trend(with_month_totals, by=["product_brand"]).select(
        "product_brand",
        "order_month",
        as_double("revenue").alias("revenue"),
        "orders",
        "return_rate",
        ratio("revenue", "month_revenue").alias("revenue_share"),
        "revenue_ma3",
        "mom_growth_pct",
    )


def category_months(sales: DataFrame) -> DataFrame:
    """Aggregate exact revenue and item count for each non-null category and month with sales."""
    categorized = filter_dated_sales(sales).where(F.isnotnull("product_category"))
    agg_exprs = alias_columns(revenue=total("revenue"), total_items=F.count("*"))
    return categorized.groupBy("product_category", "order_month").agg(*agg_exprs)


def category_seasonality(sales: DataFrame) -> DataFrame:
    """Compute seasonal indices by classical decomposition: revenue / centered 12-month trend."""
    monthly = materialize(
        category_months(sales).withColumn("month", month_number("order_month"))
    )
    month_range = global_aggregates(
        monthly, months=F.sequence(F.min("month"), F.max("month"))
    )
    gap_filled = (
        monthly.select("product_category")
        .distinct()
        .withColumn("months", month_range["months"])
        .select("product_category", F.explode("months").alias("month"))
        .join(monthly, ["product_category", "month"], "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)))
    )
    window = Window.partitionBy("product_category").orderBy("month")
    # 2x12 moving average: two windows offset by one month give months 1 and 13 half weight.
    early_sum = with_precision_headroom(
        F.sum("revenue").over(window.rowsBetween(-6, 5))
    )
    late_sum = with_precision_headroom(F.sum("revenue").over(window.rowsBetween(-5, 6)))
    is_full_window = F.count("*").over(window.rowsBetween(-6, 6)) == 13
    return (
        gap_filled.withColumn(
            "trend", F.when(is_full_window, as_double(early_sum + late_sum) / 24)
        )
        .where(F.col("trend") > 0)
        .groupBy("product_category", (F.pmod("month", 12) + 1).alias("month_of_year"))
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.avg(ratio("revenue", "trend")).alias("seasonal_index"),
        )
    )
