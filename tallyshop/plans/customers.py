"""Jobs for customer scoring, segmentation and retention analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import customers, rfm
from tallyshop.shop import Shop
from tallyshop.sources.csv_files import export_csv, read_export
from tallyshop.workspace import resolve_output_folder


def _load_scored_customers(
    spark: SparkSession, data_dir: str, with_ranks: bool = False
) -> DataFrame:
    totals_df = rfm.customer_totals(Shop(spark, data_dir).sales)
    return rfm.score_customers(totals_df, with_ranks=with_ranks)


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency, monetary value (RFM) and return rate."""
    return rfm.rfm_base(Shop(spark, data_dir).sales)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer RFM scores from 1 to 4 and a value segment."""
    score_columns = (
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "rfm_code",
        "segment",
    )
    return _load_scored_customers(spark, data_dir, with_ranks=True).select(
        "user_id", "f_rank", "m_rank", *score_columns
    )


def customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer count, revenue, returns, frequency and recency by value segment."""
    return rfm.customer_segment_summary(_load_scored_customers(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customers by their three-digit RFM code."""
    return rfm.rfm_summary(_load_scored_customers(spark, data_dir))


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, first_year: int = 2021, last_year: int = 2025
) -> DataFrame:
    """Compute year-over-year customer transitions between value segments, as of January 1."""
    return rfm.segment_migration(Shop(spark, data_dir).sales, first_year, last_year)


def reactivation_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a CSV campaign list of lapsed high spenders, with their email and top category."""
    shop = Shop(spark, data_dir)
    targets_df = rfm.reactivation_targets(shop.sales, shop.users)
    folder = resolve_output_folder(spark, output_dir, "campaign")
    return read_export(
        spark, export_csv(targets_df, folder, "reactivation_targets"), targets_df.schema
    )


def order_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean and median order value, to attribute growth to order count or size."""
    return customers.order_value_by_month(Shop(spark, data_dir).sales)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(Shop(spark, data_dir).clean_sales)


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly first and repeat order counts, revenue and median days between orders."""
    return customers.new_vs_returning(Shop(spark, data_dir).sales)


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top customers' share of revenue for each year."""
    return customers.revenue_concentration(Shop(spark, data_dir).sales)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by the buyer's city, state and country, with subtotals and a grand total."""
    return customers.geography_rollup(Shop(spark, data_dir).sales)


def channel_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversion, revenue and returns over a cube of channel, gender and age band."""
    shop = Shop(spark, data_dir)
    return customers.channel_demographics(shop.sales, shop.users)
