"""Utility commands for ingesting external data, taking snapshots and running SQL."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyshop.incremental import history
from tallyshop.operators import marts, model
from tallyshop.shop import Shop
from tallyshop.sources import loading
from tallyshop.sources.csv_records import read_lines
from tallyshop.sources.database import Database
from tallyshop.sources.mart_files import export_marts, read_unpivoted_marts
from tallyshop.sources.tables import store_table, table_path


def load_dump(spark: SparkSession, dump_dir: str, data_dir: str) -> DataFrame:
    """Load the seven raw tables from one CSV directory per table and return a load summary."""
    return loading.load_receipt(loading.load_csv_dump(spark, dump_dir, data_dir))


def load_database(
    spark: SparkSession,
    url: str,
    data_dir: str,
    options_file: str | None = None,
    max_connections: int = Database.max_connections,
) -> DataFrame:
    """Import the seven raw tables over JDBC and return a load summary.

    The options file is a JSON object of JDBC options. It keeps the password off the command line.
    """
    options = json.loads(Path(options_file).read_text()) if options_file else {}
    database = Database(url, options, max_connections)
    return loading.load_receipt(loading.import_database(spark, database, data_dir))


def load_sales_lines(spark: SparkSession, csv_dir: str, data_dir: str) -> DataFrame:
    """Write the raw lines of sales CSV files to the input table of the sales CSV jobs."""
    return store_table(read_lines(spark, csv_dir), data_dir, "sales_csv_lines")


def load_sales_file(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    one_record_per_line: bool = False,
) -> DataFrame:
    """Clean and store a sales view CSV export of any size, quarantining malformed records."""
    return loading.load_sales_files(
        spark, {csv_path: not one_record_per_line}, output_dir
    )


def marts_from_export(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Publish the seven data marts directly from an external CSV export of the sales view."""
    sales = load_sales_file(spark, csv_path, output_dir)
    export_marts(spark, marts.all_marts(sales, one_buyer_per_order=False), output_dir)
    return read_unpivoted_marts(spark, output_dir)


def snapshot(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Materialize the joined sales data so that jobs reading ``output_dir`` skip the joins."""
    return Shop(spark, data_dir).snapshot(output_dir).sales


def items_as_of(spark: SparkSession, history_dir: str, time: str) -> DataFrame:
    """Return order items as of an ISO timestamp in UTC, from the ``order_item_history`` output."""
    history_df = spark.read.parquet(table_path(history_dir, "order_item_history"))
    return history.items_as_of(history_df, datetime.fromisoformat(time))


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the raw, dimension and fact tables and the sales view."""
    shop = Shop(spark, data_dir)
    model.register_views(shop.raw_tables | shop.star_schema)
    return spark.sql(statement)
