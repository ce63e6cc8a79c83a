"""Jobs that compute revenue metrics and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import revenue
from tallyshop.primitives.frames import union_with_label
from tallyshop.shop import Shop


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, orders and buyers, with a three-month moving average and growth."""
    return revenue.revenue_by_month(
        revenue.monthly_totals(Shop(spark, data_dir).clean_sales)
    )


def mom_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue growth as a percentage."""
    return revenue.mom_revenue_growth(
        revenue.monthly_sums(Shop(spark, data_dir).clean_sales)
    )


def net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and margin net of cancellations and returns."""
    return revenue.net_revenue_by_month(Shop(spark, data_dir).clean_sales)


def peak_and_low_months(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top and bottom ``k`` months by revenue."""
    monthly_sums = revenue.monthly_sums(Shop(spark, data_dir).clean_sales)
    rankings = {
        "peak": revenue.peak_months(monthly_sums, k),
        "low": revenue.low_months(monthly_sums, k),
    }
    return union_with_label(rankings, "kind")


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by status, most frequent first."""
    return revenue.status_distribution(Shop(spark, data_dir).sales)


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` product categories by revenue."""
    return revenue.top_categories(Shop(spark, data_dir).sales, k)


def top_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` sales by unit price and by gross margin, for outlier review."""
    sales = Shop(spark, data_dir).clean_sales
    rankings = {
        rank_by: revenue.top_items(sales, rank_by, k)
        for rank_by in ("unit_price", "gross_margin")
    }
    return union_with_label(rankings, "ranked_by")


def brand_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, growth, revenue share and return rate by brand and month."""
    return revenue.brand_month_trend(Shop(spark, data_dir).clean_sales)


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detrended seasonal revenue index by category and month of the year."""
    return revenue.category_seasonality(Shop(spark, data_dir).clean_sales)
