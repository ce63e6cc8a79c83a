"""Jobs for product performance, pricing and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import baskets, products
from tallyshop.shop import Shop


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue and flag those that make up the first 80% of it."""
    return products.product_pareto(Shop(spark, data_dir).sales)


def top_products_per_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue for each category and year."""
    shop = Shop(spark, data_dir)
    return products.top_products_per_category(shop.sales, shop.products, k)


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose price is an outlier among sales in their category."""
    return products.find_category_price_outliers(Shop(spark, data_dir).sales)


def price_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, margin and returns by category and price band (low, mid, premium)."""
    return products.price_band_summary(Shop(spark, data_dir).sales)


def cross_sell_pairs(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift."""
    return baskets.find_cross_sell_pairs(Shop(spark, data_dir).sales, min_orders)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories within orders, as candidates for bundles."""
    return baskets.find_frequent_category_sets(Shop(spark, data_dir).sales)
