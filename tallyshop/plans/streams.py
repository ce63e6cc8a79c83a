"""Entry points that run a streaming job on all available table data and return its result.

Rerunning with the same ``output_dir`` processes only the files added since the previous run.
To process live input continuously, call ``start`` on the job's class in ``tallyshop.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.shop import Shop
from tallyshop.streaming.csv_ingest import CsvIngest
from tallyshop.streaming.fact_join import FactJoin
from tallyshop.streaming.job import StreamJob
from tallyshop.streaming.sales import CategoryReturns, CustomerTotals, MonthlyRevenue
from tallyshop.streaming.traffic import HourlyTraffic, UserVisits
from tallyshop.workspace import resolve_output_folder


def _run_streaming_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return job(
        Shop(spark, data_dir), resolve_output_folder(spark, output_dir, job.__name__)
    ).catch_up()


def stream_sales_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest sales CSV lines incrementally, quarantine invalid ones and track per-file totals."""
    return _run_streaming_job(CsvIngest, spark, data_dir, output_dir)


def stream_revenue_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly revenue, buyers and returns from an item stream that may have duplicates."""
    return _run_streaming_job(MonthlyRevenue, spark, data_dir, output_dir)


def stream_fact_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the order and item streams into the item fact table, regardless of arrival order."""
    return _run_streaming_job(FactJoin, spark, data_dir, output_dir)


def stream_category_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update return rates by category from a stream of item changes."""
    return _run_streaming_job(CategoryReturns, spark, data_dir, output_dir)


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's recency, frequency and monetary value from an order item stream."""
    return _run_streaming_job(CustomerTotals, spark, data_dir, output_dir)


def stream_event_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count total and late-arriving web events per hour for registered and anonymous users."""
    return _run_streaming_job(HourlyTraffic, spark, data_dir, output_dir)


def stream_user_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each logged-in user's events into visits with a 30-minute inactivity gap."""
    return _run_streaming_job(UserVisits, spark, data_dir, output_dir)
