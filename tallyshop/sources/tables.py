"""Parquet tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyshop.folders import Folder
from tallyshop.schemas import SCHEMAS
from tallyshop.workspace import MAX_CONCURRENT_ACTIONS, run_concurrently


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the shop's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    partition_by: Sequence[str] = (),
    max_concurrency: int = MAX_CONCURRENT_ACTIONS,
) -> dict[str, DataFrame]:
    """Write new versions of several tables concurrently, and return DataFrames that read them back.

    No existing version is replaced until all tables have been written.
    """
    with Folder(spark, folder).replacing() as staging_path:

        def write_table(name: str) -> None:
            tables[name].write.partitionBy(*partition_by).parquet(
                table_path(staging_path, name)
            )

        run_concurrently(spark, write_table, tables, max_concurrency)
    return {
        name: spark.read.schema(table.schema).parquet(table_path(folder, name))
        for name, table in tables.items()
    }


def store_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the current version of the table ``name``, and return the stored table."""
    return write_tables(df.sparkSession, {name: df}, folder, partition_by)[name]
