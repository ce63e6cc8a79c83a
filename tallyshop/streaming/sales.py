"""Sales metrics maintained incrementally from streams of order items and item updates.

Unlike the batch model, these jobs count each item once despite duplicate items, orders or users.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double, ratio, total
from tallyshop.functions.times import month_from_number, month_number
from tallyshop.incremental.items import ItemStore
from tallyshop.operators import model
from tallyshop.operators.cleaning import add_order_month, filter_min_volume
from tallyshop.operators.returns import return_rate_columns
from tallyshop.operators.revenue import filter_dated_sales
from tallyshop.operators.rfm import add_recency
from tallyshop.operators.traffic import distinct_user_ids
from tallyshop.primitives.frames import alias_columns, union_by_name
from tallyshop.primitives.skew import skew_aware_join
from tallyshop.schemas import (
    COUNT,
    DATE,
    ID,
    INTEGER,
    MONEY_SUM,
    TEXT,
    TIME,
    build_schema,
)
from tallyshop.shop import Shop
from tallyshop.sources.versioned import INITIAL_BATCH, KeyedTable, SnapshotTable
from tallyshop.streaming.job import StreamJob, update_running_totals, deduplicate_stream
from tallyshop.workspace import materialize, short_lived_tables

_ITEM_COUNTS = dict(total_items=COUNT, returned_items=COUNT)
_ORDER_KEY = build_schema(order_id=ID)
_MONTHLY_BUYER_KEY = build_schema(month=INTEGER, user_id=ID)
_MONTH_SCHEMA = build_schema(
    order_month=DATE, revenue=MONEY_SUM, orders=COUNT, users=COUNT, **_ITEM_COUNTS
)
_BUYER_SCHEMA = build_schema(
    user_id=ID,
    last_order_at=TIME,
    frequency=COUNT,
    monetary=MONEY_SUM,
    total_items=COUNT,
    return_items=COUNT,
)
_CATEGORY_SCHEMA = build_schema(product_category=TEXT, **_ITEM_COUNTS)


class _SalesJob(StreamJob):
    """Base class for jobs that join items to the static orders, products and users tables."""

    @cached_property
    def _headers(self) -> DataFrame:
        """Deduplicated order headers of known users, materialized once for all batches."""
        orders = model.order_headers(self.shop.orders).drop("order_status").distinct()
        users = distinct_user_ids(self.shop.users).toDF("user_id")
        return materialize(
            add_order_month(skew_aware_join(orders, users, "user_id", "left_semi"))
        )

    def _sold(self, items: DataFrame) -> DataFrame:
        enriched_items = items.join(
            model.dim_products(self.shop.products), "product_id"
        )
        return enriched_items.join(self._headers, "order_id")


class _NewItemsJob(_SalesJob):
    """Base class for jobs on the order item stream. Tracks which orders are already counted."""

    inputs = ("order_items",)

    def __init__(self, shop: Shop, folder: str):
        super().__init__(shop, folder)
        self.orders = KeyedTable(
            self.spark, f"{folder}/orders", _ORDER_KEY, _ORDER_KEY.names
        )

    def prepare(self, items: DataFrame) -> DataFrame:
        is_returned = F.isnotnull("returned_at").alias("is_returned")
        return deduplicate_stream(
            items.select("id", "order_id", "product_id", is_returned)
        )

    def apply(self, batch_id: int, rows: DataFrame) -> None:
        grouped_by_order = self._sold(rows).groupBy(
            "order_id", "user_id", "order_created_at", "order_month"
        )
        totals = grouped_by_order.agg(
            total("product_retail_price").alias("revenue"),
            F.count("*").alias("total_items"),
            F.count_if("is_returned").alias("returned_items"),
        )
        with short_lived_tables(self.spark) as materialize_temp:
            totals = materialize_temp(totals)
            new_order_ids = self.orders.add_new(batch_id, totals.select("order_id"))
            self._add(
                batch_id, totals, totals.join(new_order_ids, "order_id", "left_semi")
            )

    @abstractmethod
    def _add(self, batch_id: int, orders: DataFrame, new_orders: DataFrame) -> None:
        """Apply a batch's per-order totals. ``new_orders`` is the subset not seen before."""


class MonthlyRevenue(_NewItemsJob):
    """Maintains monthly revenue, returns, and exact distinct counts of orders and buyers."""

    def __init__(self, shop: Shop, folder: str):
        super().__init__(shop, folder)
        self.months = SnapshotTable(
            self.spark, f"{folder}/revenue_by_month", _MONTH_SCHEMA
        )
        schema = _MONTHLY_BUYER_KEY
        self.buyers = KeyedTable(
            self.spark, f"{folder}/monthly_buyers", schema, schema.names
        )

    def _add(self, batch_id: int, orders: DataFrame, new_orders: DataFrame) -> None:
        orders = filter_dated_sales(orders)
        new_orders = filter_dated_sales(new_orders).select("order_month", "order_id")
        buyers = orders.select(
            month_number("order_month").alias("month"), "user_id"
        ).distinct()
        new_buyers = self.buyers.add_new(batch_id, buyers)
        new_buyers = new_buyers.withColumn(
            "order_month", month_from_number(F.col("month"))
        )
        combined_df = union_by_name(
            [orders.drop("order_id", "user_id"), new_orders, new_buyers]
        )
        increments = combined_df.groupBy("order_month").agg(
            *alias_columns(orders=F.count("order_id"), users=F.count("user_id")),
            *(F.sum(name).alias(name) for name in ("revenue", *_ITEM_COUNTS)),
        )
        totals = update_running_totals(
            self.months.read(before=batch_id), increments, ["order_month"]
        )
        self.months.replace(batch_id, totals)

    def result(self) -> DataFrame:
        return self.months.read().withColumns(
            {
                "revenue": as_double("revenue"),
                "return_rate": ratio("returned_items", "total_items"),
            }
        )


class CustomerTotals(_NewItemsJob):
    """Maintains each buyer's last order time, distinct order count and total spend.

    Each batch upserts only the buyers it affects.
    """

    def __init__(self, shop: Shop, folder: str):
        super().__init__(shop, folder)
        self.buyers = KeyedTable(
            self.spark, f"{folder}/buyers", _BUYER_SCHEMA, ["user_id"]
        )

    def _add(self, batch_id: int, orders: DataFrame, new_orders: DataFrame) -> None:
        new_orders = new_orders.select("user_id", "order_id")
        combined_df = union_by_name([orders.drop("order_id"), new_orders])
        increments = combined_df.groupBy("user_id").agg(
            F.max("order_created_at").alias("last_order_at"),
            F.count("order_id").alias("frequency"),
            F.sum("revenue").alias("monetary"),
            F.sum("total_items").alias("total_items"),
            F.sum("returned_items").alias("return_items"),
        )
        existing_df = self.buyers.matching(
            orders.select("user_id").distinct(), before=batch_id
        )
        self.buyers.merge(
            batch_id,
            update_running_totals(
                existing_df, increments, ["user_id"], latest=["last_order_at"]
            ),
        )

    def result(self) -> DataFrame:
        # A new order can change every buyer's recency, so compute it at read time.
        return add_recency(self.buyers.read()).select(
            "user_id",
            "last_order_at",
            "recency",
            "frequency",
            as_double("monetary").alias("monetary"),
            "total_items",
            "return_items",
        )


class CategoryReturns(_SalesJob):
    """Maintains return rates by category. An update retracts the item's previous contribution.

    The tables are initialized from the shop's items the first time the job is created in a folder.
    """

    inputs = ("order_item_updates",)

    def __init__(self, shop: Shop, folder: str):
        super().__init__(shop, folder)
        self.items = ItemStore(self.spark, f"{folder}/order_items")
        self.categories = SnapshotTable(
            self.spark, f"{folder}/category_returns", _CATEGORY_SCHEMA
        )
        self.items.load(shop.items)
        self._count(INITIAL_BATCH, self.items.read().withColumn("sign", F.lit(1)))

    def prepare(self, updates: DataFrame) -> DataFrame:
        return updates

    def apply(self, batch_id: int, rows: DataFrame) -> None:
        self.items.apply(batch_id, rows)
        self._count(batch_id, self.items.sale_changes(batch_id))

    def _count(self, batch_id: int, signed_changes: DataFrame) -> None:
        returned_delta = F.when(F.isnotnull("returned_at"), F.col("sign"))
        increments = (
            self._sold(signed_changes)
            .where(F.isnotnull("product_category"))
            .groupBy("product_category")
            .agg(
                *alias_columns(
                    total_items=F.sum("sign"), returned_items=total(returned_delta)
                )
            )
        )
        totals = update_running_totals(
            self.categories.read(before=batch_id), increments, ["product_category"]
        )
        self.categories.replace(batch_id, totals)

    def result(self) -> DataFrame:
        return filter_min_volume(self.categories.read()).withColumns(
            return_rate_columns()
        )
