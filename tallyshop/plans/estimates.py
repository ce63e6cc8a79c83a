"""Approximate aggregation jobs: a single pass and minimal shuffle, with a small, known error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import sketches
from tallyshop.operators.model import MONEY_COLUMNS
from tallyshop.shop import Shop
from tallyshop.sources.tables import store_table
from tallyshop.workspace import resolve_output_folder


def approx_quantile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the monetary columns, per category and overall."""
    sales_df = Shop(spark, data_dir).sales
    return sketches.approx_quantile_table(sales_df, "product_category", MONEY_COLUMNS)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the sales view."""
    return sketches.approx_distinct_profile(Shop(spark, data_dir).sales_view)


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a buyer sketch per category and month, then merge over 1, 3 and 12-month windows."""
    folder = resolve_output_folder(spark, output_dir, "rolling_buyers")
    sketches_df = sketches.buyer_summaries(Shop(spark, data_dir).clean_sales)
    return sketches.rolling_buyers(store_table(sketches_df, folder, "buyer_summaries"))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent users, devices, products and pages in web events."""
    events_df = Shop(spark, data_dir).events.select(
        "user_id", "device_id", "product_id", "uri"
    )
    return sketches.approx_frequent_values(events_df, share)
