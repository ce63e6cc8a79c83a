"""Jobs for distribution center and inventory analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import logistics
from tallyshop.shop import Shop


def center_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipped, delivered and returned counts and delivery times by center and month."""
    shop = Shop(spark, data_dir)
    return logistics.center_fulfilment(shop.clean_sales, shop.centers)


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping distances per center and count items for which another center is closer."""
    shop = Shop(spark, data_dir)
    return logistics.shipping_distance(shop.sales, shop.users, shop.centers)


def inventory_aging(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2020, 1, 1),
    last: date = date(2025, 1, 1),
) -> DataFrame:
    """Compute inventory units, cost and age per category at the start of each month."""
    shop = Shop(spark, data_dir)
    return logistics.inventory_aging(shop.inventory, shop.products, first, last)
