"""Jobs that analyse fulfilment and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import returns
from tallyshop.operators.cleaning import MIN_ITEMS
from tallyshop.operators.revenue import monthly_sums
from tallyshop.shop import Shop


def flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shipment, delivery and return rates of sold items."""
    return returns.flag_rates(Shop(spark, data_dir).sales)


def flag_combinations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List the top ``k`` shipped/delivered/returned flag combinations to expose invalid ones."""
    return returns.flag_combinations(Shop(spark, data_dir).sales, k)


def return_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item return rate by order month."""
    return returns.return_rate_by_month(monthly_sums(Shop(spark, data_dir).clean_sales))


def return_rate_by_category(
    spark: SparkSession, data_dir: str, min_items: int = MIN_ITEMS
) -> DataFrame:
    """Compute the return rate of each category that meets the minimum sample size ``min_items``."""
    return returns.return_rate_by_category(Shop(spark, data_dir).sales, min_items)


def return_rate_by_brand(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute the return rate and revenue of the top ``k`` brands by items sold."""
    return returns.return_rate_by_brand(Shop(spark, data_dir).clean_sales, k)


def top_brand_return_trend(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute yearly return rates of the best-selling brands to separate spikes from trends."""
    return returns.top_brand_return_trend(Shop(spark, data_dir).clean_sales, k)


def return_delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivery-to-return lag by category, to show when monthly return rates stabilise."""
    return returns.return_delay_by_category(Shop(spark, data_dir).sales)


def returned_from_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate status as a fallback for a missing return flag, by month."""
    return returns.compare_return_flags(Shop(spark, data_dir).clean_sales)


def brand_category_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's return rate with its category peers to find brand-specific issues."""
    return returns.brand_category_returns(Shop(spark, data_dir).clean_sales)


def return_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly returns are associated with product, customer and month dimensions."""
    return returns.return_drivers(Shop(spark, data_dir).clean_sales)
