"""Monthly revenue forecasts: a per-category linear trend multiplied by a global seasonal factor.

Seasonality is estimated across all categories, since most have too little data on their own.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double, ratio
from tallyshop.functions.times import month_from_number, month_number
from tallyshop.operators.revenue import category_months
from tallyshop.primitives.frames import alias_columns
from tallyshop.primitives.skew import with_group_aggregates
from tallyshop.workspace import materialize

# Shorter histories get a flat trend, as the slope would mostly reflect seasonality or noise.
MIN_TREND_MONTHS = 12


def _linear_fit_aggregates(value: Column) -> dict[str, Column]:
    """Return aggregate expressions for a least-squares fit of ``value`` on ``month``."""
    slope = F.when(
        F.count("*") >= MIN_TREND_MONTHS, F.regr_slope(value, "month")
    ).otherwise(0.0)
    return {"level": F.avg(value), "middle": F.avg("month"), "slope": slope}


def _predict_trend() -> Column:
    return F.col("level") + F.col("slope") * (F.col("month") - F.col("middle"))


def _with_seasonal_factor(df: DataFrame, seasonal_factors: DataFrame) -> DataFrame:
    """Add the month-of-year seasonal factor as ``season``, defaulting to 1 when missing."""
    keyed = df.withColumn("month_of_year", F.pmod("month", 12))
    return keyed.join(F.broadcast(seasonal_factors), "month_of_year", "left").fillna(
        1.0, subset=["season"]
    )


def _compute_seasonal_factors(monthly_totals: DataFrame) -> DataFrame:
    """Compute the ratio of total revenue to trend revenue for each month of the year."""
    with_trend = with_group_aggregates(
        monthly_totals, [], **_linear_fit_aggregates(F.col("revenue"))
    )
    by_month = with_trend.groupBy(F.pmod("month", 12).alias("month_of_year"))
    factors = by_month.agg(
        ratio(F.sum("revenue"), F.sum(_predict_trend())).alias("season")
    )
    return factors.where(F.col("season") > 0)


def forecast_revenue(
    sales: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Forecast monthly revenue per category from ``cutoff``, which must be the first of a month.

    The result includes actual revenue and, as a baseline, revenue in the same month a year earlier.
    """
    join_keys = ["product_category", "month"]
    start_month = month_number(F.lit(cutoff))
    columns = alias_columns(
        month=month_number("order_month"), revenue=as_double("revenue")
    )
    actuals = materialize(category_months(sales).select("product_category", *columns))
    train_df = actuals.where(F.col("month") < start_month)
    monthly_totals = train_df.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    seasonal_factors = materialize(_compute_seasonal_factors(monthly_totals))

    # Zero-fill each category's missing months, except those in which the whole shop had no sales.
    history = (
        train_df.groupBy("product_category")
        .agg(F.explode(F.sequence(F.min("month"), start_month - 1)).alias("month"))
        .join(F.broadcast(monthly_totals), "month", "left_semi")
        .join(train_df, join_keys, "left")
        .fillna(0.0, subset=["revenue"])
    )
    trend_aggs = alias_columns(
        **_linear_fit_aggregates(F.col("revenue") / F.col("season"))
    )
    trends = (
        _with_seasonal_factor(history, seasonal_factors)
        .groupBy("product_category")
        .agg(*trend_aggs)
    )

    future_months = trends.withColumn(
        "month", F.explode(F.sequence(start_month, start_month + (horizon_months - 1)))
    )
    baseline = actuals.withColumn("month", F.col("month") + 12)
    return (
        _with_seasonal_factor(future_months, seasonal_factors)
        .join(actuals.toDF(*join_keys, "actual_revenue"), join_keys, "left")
        .join(baseline.toDF(*join_keys, "baseline_revenue"), join_keys, "left")
        .select(
            "product_category",
            month_from_number(F.col("month")).alias("order_month"),
            "actual_revenue",
            "baseline_revenue",
            F.greatest(_predict_trend() * F.col("season"), F.lit(0.0)).alias(
                "forecast_revenue"
            ),
        )
        .fillna(0.0)
    )
