"""Incremental jobs that consume the order item change log.

The upsert and mart refresh run in weekly batches. Rerunning them with the same ``output_dir``
applies only new or changed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.incremental.history import item_history
from tallyshop.incremental.items import ItemStore, iter_weekly_batches
from tallyshop.incremental.monthly_mart import MonthlyMart
from tallyshop.shop import Shop
from tallyshop.sources.tables import store_table
from tallyshop.workspace import resolve_output_folder


def order_items_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert into the order items table, handling late, duplicate and out-of-order changes."""
    shop = Shop(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "item_upsert")
    store = ItemStore(spark, f"{folder}/order_items")
    store.load(shop.items)
    for batch, updates_df in iter_weekly_batches(shop.item_updates, folder):
        store.apply(batch, updates_df)
    return store.read()


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly mart, updating only months affected by item changes."""
    shop = Shop(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "monthly_mart")
    mart = MonthlyMart(shop, folder)
    mart.build()
    for batch, updates_df in iter_weekly_batches(shop.item_updates, folder):
        mart.refresh(batch, updates_df)
    return mart.read()


def order_item_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each order item for point-in-time reporting."""
    shop = Shop(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "item_history")
    return store_table(
        item_history(shop.items, shop.item_updates), folder, "order_item_history"
    )
