"""Saved views: dashboard jobs with fixed date ranges for recurring reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import dashboard
from tallyshop.operators.dashboard import DateRange
from tallyshop.plans import publishing
from tallyshop.plans.mart_source import load_or_build_marts

KPI_RANGES = {
    "partial": DateRange(date(2023, 1, 15), date(2023, 12, 1)),
    "open": DateRange(date(2023, 1, 15), None),
    "empty": DateRange(date(2023, 3, 2), date(2023, 3, 30)),
}
SERIES_RANGE = DateRange(date(2023, 1, 15), date(2024, 6, 1))


def saved_view_kpis(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compute KPIs for all months and for each saved date range."""
    return dashboard.compute_kpis_with_overall(
        load_or_build_marts(spark, data_dir, marts_dir), KPI_RANGES
    )


def saved_view_series(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Return the monthly time series for ``SERIES_RANGE``."""
    return publishing.dashboard_series(spark, data_dir, marts_dir, *SERIES_RANGE)


def saved_view_checks(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics of the monthly percentages for ``SERIES_RANGE``."""
    return publishing.dashboard_checks(spark, data_dir, marts_dir, *SERIES_RANGE)
