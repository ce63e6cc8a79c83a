"""The star schema: three dimensions, the order item fact table and the denormalized sales view.

Revenue is the catalogue price of every unit sold regardless of status, so it includes cancelled and
returned items. Duplicate rows in the raw tables intentionally fan out through the joins: the audits
report them, and the model does not deduplicate.

No join hints are used, since any table may be large. Each join is a plain equi-join with no
aggregation on either side, so adaptive query execution (AQE) can split partitions skewed by a hot
product, order or user key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshop.functions.labels import normalize_gender
from tallyshop.primitives.skew import skew_aware_join
from tallyshop.schemas import FACT_SCHEMA, MONEY, SALES_SCHEMA

# Maps each fulfilment flag to the item timestamp column it is derived from.
FLAG_TIMES = {
    "is_shipped": "item_shipped_at",
    "is_delivered": "item_delivered_at",
    "is_returned": "item_returned_at",
}

MONEY_COLUMNS = ("unit_price", "revenue", "gross_margin", "unit_cost")

# A task needs about 100 MB to join or aggregate this many sales rows.
SALES_PER_TASK = 250_000


def _build_prefix_mapping(prefix: str, *columns: str) -> dict[str, str]:
    return {name: f"{prefix}_{name}" for name in columns}


def dim_users(users: DataFrame) -> DataFrame:
    """Build the user dimension, prefixing the key and sign-up timestamp and normalizing gender."""
    renamed = users.withColumnsRenamed(
        _build_prefix_mapping("user", "id", "created_at")
    )
    return renamed.withColumn("gender", normalize_gender(F.col("gender")))


def dim_products(products: DataFrame) -> DataFrame:
    """Build the product dimension with prefixed column names and exact decimal amounts."""
    amounts = {name: F.col(name).cast(MONEY) for name in ("cost", "retail_price")}
    return products.withColumns(amounts).withColumnsRenamed(
        _build_prefix_mapping(
            "product", "id", "name", "brand", "category", "department", "sku", *amounts
        )
    )


def dim_distribution_centers(centers: DataFrame) -> DataFrame:
    """Build the distribution center dimension."""
    return centers.withColumnsRenamed(
        _build_prefix_mapping("distribution_center", "id", "name")
        | _build_prefix_mapping("dc", "latitude", "longitude")
    )


def order_lines(items: DataFrame) -> DataFrame:
    """Rename order item columns for the model and drop ``user_id``, which comes from the order."""
    renames = _build_prefix_mapping(
        "item", "status", "created_at", "shipped_at", "delivered_at", "returned_at"
    )
    return items.drop("user_id").withColumnsRenamed({"id": "order_item_id", **renames})


def order_headers(orders: DataFrame) -> DataFrame:
    """Select the order-level columns to join to items and rename them for the model."""
    renames = _build_prefix_mapping("order", "status", "created_at")
    return orders.select("order_id", "user_id", *renames).withColumnsRenamed(renames)


def resolve_status(df: DataFrame) -> DataFrame:
    """Lowercase both statuses and set ``status`` from the item, falling back to the order."""
    item_status = F.lower("item_status")
    order_status = F.lower("order_status")
    return df.withColumns(
        {
            "item_status": item_status,
            "order_status": order_status,
            "status": F.coalesce(item_status, order_status),
        }
    )


def with_item_measures(df: DataFrame) -> DataFrame:
    """Add quantity and monetary measures for one unit, based on its catalogue price and cost."""
    price = F.col("product_retail_price")
    cost = F.col("product_cost")
    return df.withColumns(
        {
            "quantity": F.lit(1),
            "unit_price": price,
            "unit_cost": cost,
            "revenue": price,
            "cogs": cost,
            "gross_margin": (price - cost).cast(MONEY),
        }
    )


def with_fulfilment_flags(df: DataFrame) -> DataFrame:
    """Derive each 0/1 fulfilment flag from its item timestamp, overwriting any existing flag."""
    return df.withColumns(
        {
            flag: F.isnotnull(timestamp_col).cast("int")
            for flag, timestamp_col in FLAG_TIMES.items()
        }
    )


def _join_sold_items(
    items: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join items to products and then orders, so aggregating by order needs no extra shuffle."""
    priced_items = order_lines(items).join(dim_products(products), "product_id")
    return with_fulfilment_flags(
        with_item_measures(resolve_status(priced_items.join(headers, "order_id")))
    )


def fact_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one fact row per unit sold, dropping items with no matching order or product."""
    return _join_sold_items(items, order_headers(orders), products).select(
        FACT_SCHEMA.names
    )


def _select_buyers(users: DataFrame) -> DataFrame:
    renames = _build_prefix_mapping(
        "user", "gender", "age", "city", "state", "country", "traffic_source"
    )
    buyers = dim_users(users).select("user_id", "user_created_at", *renames)
    return buyers.withColumnsRenamed(renames)


def sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the units sold to known users, enriched with buyer and product attributes.

    Users are joined to orders rather than to items, which saves one shuffle of the larger table.
    """
    headers = order_headers(orders).join(_select_buyers(users), "user_id")
    return _join_sold_items(items, headers, products).drop(
        "order_status", "item_status"
    )


def fact_and_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Build fact and sales rows from one shared join, flagged by ``in_fact`` and ``in_sales``.
    Most rows belong to both."""
    row_num = F.row_number().over(Window.partitionBy("user_id").orderBy("user_id"))
    buyers = _select_buyers(users).withColumn("_copy", row_num)
    headers = skew_aware_join(order_headers(orders), buyers, "user_id", "left")
    flags = {
        "in_fact": F.expr("coalesce(_copy, 1) = 1"),
        "in_sales": F.isnotnull("_copy"),
    }
    return _join_sold_items(items, headers, products).withColumns(flags).drop("_copy")


def sales_view(sales_df: DataFrame, centers: DataFrame) -> DataFrame:
    """Build the 38-column sales view by left joining ``sales`` to each product's center."""
    enriched = sales_df.join(
        dim_distribution_centers(centers), "distribution_center_id", "left"
    )
    return enriched.select(SALES_SCHEMA.names)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temp view for ``spark.sql``, replacing any view of the same name."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
