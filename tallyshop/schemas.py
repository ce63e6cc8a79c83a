"""Schemas and foreign keys of the shop's tables.

Timestamps are ``timestamp_ntz`` values in UTC. Money has a scale of 12 because catalogue prices
have sub-cent precision. Every column is nullable so that audits can detect invalid data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INTEGER = IntegerType()
REAL = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(28, 12)
MONEY_SUM = DecimalType(38, 12)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LIFECYCLE_FIELDS = dict(
    status=TEXT, created_at=TIME, shipped_at=TIME, delivered_at=TIME, returned_at=TIME
)
_ORDER_ITEM_FIELDS = dict(
    order_id=ID, user_id=ID, product_id=ID, inventory_item_id=ID, **_LIFECYCLE_FIELDS
)

# The first column of each raw table is its primary key.
RAW_SCHEMAS = {
    "shop_users": build_schema(
        id=ID,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        age=INTEGER,
        gender=TEXT,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        postal_code=TEXT,
        latitude=REAL,
        longitude=REAL,
        traffic_source=TEXT,
        created_at=TIME,
    ),
    "shop_orders": build_schema(order_id=ID, user_id=ID, **_LIFECYCLE_FIELDS),
    "order_items": build_schema(id=ID, **_ORDER_ITEM_FIELDS),
    "products": build_schema(
        id=ID,
        name=TEXT,
        brand=TEXT,
        category=TEXT,
        department=TEXT,
        sku=TEXT,
        cost=MONEY,
        retail_price=MONEY,
        distribution_center_id=ID,
    ),
    "inventory_items": build_schema(
        id=ID, product_id=ID, created_at=TIME, sold_at=TIME
    ),
    "web_events": build_schema(
        id=ID,
        user_id=ID,
        session_id=TEXT,
        device_id=ID,
        sequence_number=INTEGER,
        created_at=TIME,
        received_at=TIME,
        event_type=TEXT,
        product_id=ID,
        traffic_source=TEXT,
        uri=TEXT,
    ),
    "distribution_centers": build_schema(
        id=ID, name=TEXT, latitude=REAL, longitude=REAL
    ),
}

FEED_SCHEMAS = {
    "order_item_updates": build_schema(
        update_id=ID,
        item_id=ID,
        change_type=TEXT,
        changed_at=TIME,
        received_at=TIME,
        **_ORDER_ITEM_FIELDS,
    ),
    "sales_csv_lines": build_schema(line_id=ID, file_name=TEXT, line_text=TEXT),
}

SCHEMAS = RAW_SCHEMAS | FEED_SCHEMAS

_SALE_KEYS_AND_TIMESTAMPS = dict(
    order_item_id=ID,
    order_id=ID,
    user_id=ID,
    product_id=ID,
    inventory_item_id=ID,
    order_created_at=TIME,
    item_created_at=TIME,
    item_shipped_at=TIME,
    item_delivered_at=TIME,
    item_returned_at=TIME,
)
_SALE_MEASURES = dict(
    quantity=INTEGER,
    unit_price=MONEY,
    unit_cost=MONEY,
    revenue=MONEY,
    cogs=MONEY,
    gross_margin=MONEY,
    is_shipped=INTEGER,
    is_delivered=INTEGER,
    is_returned=INTEGER,
)

FACT_SCHEMA = build_schema(
    **_SALE_KEYS_AND_TIMESTAMPS,
    order_status=TEXT,
    item_status=TEXT,
    status=TEXT,
    **_SALE_MEASURES,
)

SALES_SCHEMA = build_schema(
    **_SALE_KEYS_AND_TIMESTAMPS,
    status=TEXT,
    user_gender=TEXT,
    user_age=INTEGER,
    user_city=TEXT,
    user_state=TEXT,
    user_country=TEXT,
    user_traffic_source=TEXT,
    user_created_at=TIME,
    product_name=TEXT,
    product_brand=TEXT,
    product_category=TEXT,
    product_department=TEXT,
    product_sku=TEXT,
    product_cost=MONEY,
    product_retail_price=MONEY,
    distribution_center_id=ID,
    distribution_center_name=TEXT,
    dc_latitude=REAL,
    dc_longitude=REAL,
    **_SALE_MEASURES,
)


class ForeignKey(NamedTuple):
    """A child table column that should reference the primary key of a parent table."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "shop_orders"),
    ForeignKey("order_items", "user_id", "shop_users"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "inventory_item_id", "inventory_items"),
    ForeignKey("shop_orders", "user_id", "shop_users"),
    ForeignKey("inventory_items", "product_id", "products"),
    ForeignKey("products", "distribution_center_id", "distribution_centers"),
    ForeignKey("web_events", "user_id", "shop_users"),
)
