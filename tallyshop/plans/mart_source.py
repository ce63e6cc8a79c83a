"""Mart loading for the dashboard jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import dashboard, marts
from tallyshop.shop import Shop
from tallyshop.sources.mart_files import export_marts, read_marts
from tallyshop.workspace import new_scratch_path


def load_or_build_marts(
    spark: SparkSession,
    data_dir: str,
    marts_dir: str | None,
    mart_names: Iterable[str] = dashboard.MONTHLY_MARTS,
    build_marts: Callable[[DataFrame], dashboard.Marts] = marts.monthly_marts,
) -> dashboard.Marts:
    """Read the named marts from ``marts_dir``, or build them in a scratch folder if it is None."""
    if marts_dir is None:
        marts_dir = new_scratch_path(spark, "marts")
        export_marts(spark, build_marts(Shop(spark, data_dir).clean_sales), marts_dir)
    return read_marts(spark, marts_dir, mart_names)
