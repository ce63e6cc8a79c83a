"""Jobs that profile the columns and rows of the sales view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import profiling
from tallyshop.operators.cleaning import fill_missing
from tallyshop.shop import Shop
from tallyshop.sources.tables import store_table, write_tables
from tallyshop.workspace import materialize, resolve_output_folder


def sales_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sales column profile, a preview and the ten columns with the most missing values."""
    folder = resolve_output_folder(spark, output_dir, "sales_profile")
    sales_view = materialize(Shop(spark, data_dir).sales_view)
    reports = {
        "profile": profiling.profile_report(sales_view),
        "preview": profiling.preview(sales_view, "order_item_id"),
    }
    profile = write_tables(spark, reports, folder)["profile"]
    top_missing_reports = {
        "top_missing_before_fill": profiling.top_missing_columns(profile),
        "top_missing_after_fill": profiling.top_missing_columns(
            profile, "missing_after_fill"
        ),
    }
    write_tables(spark, top_missing_reports, folder)
    return profile


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each sales column, computed in a single pass."""
    return profiling.table_overview(Shop(spark, data_dir).sales_view)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values left in each sales column after filling missing labels."""
    return profiling.missing_profile(fill_missing(Shop(spark, data_dir).sales_view))


def duplicate_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exact duplicate rows in the sales view, along with their count."""
    folder = resolve_output_folder(spark, output_dir, "duplicate_rows")
    duplicates = profiling.duplicate_rows(Shop(spark, data_dir).sales_view)
    duplicates = store_table(duplicates, folder, "duplicate_rows")
    store_table(
        duplicates.groupBy().count().toDF("duplicate_rows"),
        folder,
        "duplicate_row_count",
    )
    return duplicates


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value in each column of the sales view."""
    return profiling.value_counts(Shop(spark, data_dir).sales_view)


def top_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values per text column after filling missing labels."""
    return profiling.top_values(fill_missing(Shop(spark, data_dir).sales_view), k)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each text column in the sales view."""
    return profiling.describe_categorical(Shop(spark, data_dir).sales_view)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case and whitespace variants of each text label to its most frequent spelling."""
    return profiling.label_variants(Shop(spark, data_dir).sales_view)
