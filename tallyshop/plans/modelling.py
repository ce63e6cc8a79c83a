"""Jobs that build the star schema from the raw tables."""

from __future__ import annotations

import operator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import audit, model
from tallyshop.primitives.portions import sized_shuffle_partitions
from tallyshop.schemas import FACT_SCHEMA, SALES_SCHEMA
from tallyshop.shop import Shop
from tallyshop.sources.csv_files import export_csv, read_export
from tallyshop.sources.tables import store_table
from tallyshop.workspace import run_concurrently, materialize, resolve_output_folder

EXPORTED_TABLES = {"fact_order_items": FACT_SCHEMA, "sales_view": SALES_SCHEMA}


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension, with renamed keys and normalized gender values."""
    return model.dim_users(Shop(spark, data_dir).users)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with prefixed column names and decimal amounts."""
    return model.dim_products(Shop(spark, data_dir).products)


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per unit sold, with status, catalogue pricing and fulfilment flags."""
    return Shop(spark, data_dir).fact


def star_schema_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register star schema views, export the fact table and sales view as CSV, and reconcile them.

    Returns the sales view as read back from its export.
    """
    folder = resolve_output_folder(spark, output_dir, "star_schema")
    shop = Shop(spark, data_dir)
    model.register_views(shop.star_schema)
    with sized_shuffle_partitions(spark, shop.items.count(), model.SALES_PER_TASK):
        fact_and_sales_df = materialize(shop.fact_and_sales)
    exports = {
        "fact_order_items": fact_and_sales_df.where("in_fact").select(
            FACT_SCHEMA.names
        ),
        "sales_view": model.sales_view(
            fact_and_sales_df.where("in_sales"), shop.centers
        ),
    }
    write_tasks = [
        partial(export_csv, df, folder, name) for name, df in exports.items()
    ]
    write_tasks.append(
        partial(
            store_table,
            audit.reconcile_counts(fact_and_sales_df),
            folder,
            "reconciliation",
        )
    )
    run_concurrently(spark, operator.call, write_tasks)
    return read_export(spark, f"{folder}/sales_view", SALES_SCHEMA)
