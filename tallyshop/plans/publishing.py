"""Jobs that publish the marts as CSV files and compute dashboard metrics from them.

Dashboard jobs read from ``marts_dir``. If it is omitted, they first publish the required marts to
a temporary directory. The date filter applies only when both ``start`` and ``end`` are set.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import dashboard, marts
from tallyshop.operators.dashboard import DateRange
from tallyshop.plans.cleaning import sales_csv_clean
from tallyshop.plans.mart_source import load_or_build_marts
from tallyshop.shop import Shop
from tallyshop.sources.mart_files import LAYOUTS, export_marts, read_unpivoted_marts
from tallyshop.workspace import resolve_output_folder


def bi_marts_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the seven marts as CSV files for BI tools and read them back unpivoted."""
    folder = resolve_output_folder(spark, output_dir, "marts")
    export_marts(spark, marts.all_marts(Shop(spark, data_dir).clean_sales), folder)
    return read_unpivoted_marts(spark, folder)


def sales_csv_to_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw sales CSV, publish the seven marts and read them back unpivoted."""
    folder = resolve_output_folder(spark, output_dir, "sales_csv_marts")
    sales = sales_csv_clean(spark, data_dir, folder)
    export_marts(spark, marts.all_marts(sales, one_buyer_per_order=False), folder)
    return read_unpivoted_marts(spark, folder)


def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return all dashboard metrics: KPIs, time series, quality checks and leaderboards."""
    published_marts = load_or_build_marts(
        spark, data_dir, marts_dir, LAYOUTS, marts.all_marts
    )
    return dashboard.build_dashboard_metrics(published_marts, DateRange(start, end))


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute KPIs for all months and for the selected date range, if any."""
    ranges = {"chosen": DateRange(start, end)} if start or end else {}
    return dashboard.compute_kpis_with_overall(
        load_or_build_marts(spark, data_dir, marts_dir), ranges
    )


def dashboard_series(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the monthly time series for revenue, return rate and growth."""
    published_marts = load_or_build_marts(spark, data_dir, marts_dir)
    return dashboard.monthly_series(published_marts, DateRange(start, end))


def dashboard_checks(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute summary statistics of the monthly percentages as a quick data quality check."""
    published_marts = load_or_build_marts(spark, data_dir, marts_dir)
    return dashboard.describe_series(published_marts, DateRange(start, end))


def dashboard_leaderboards(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Rank categories and brands by return rate, and segments and RFM codes by revenue."""
    mart_names = dashboard.LEADERBOARD_MARTS
    build_marts = marts.leaderboard_marts
    return dashboard.build_leaderboards(
        load_or_build_marts(spark, data_dir, marts_dir, mart_names, build_marts)
    )
