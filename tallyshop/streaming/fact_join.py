"""Builds the order item fact table by joining the order and item streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyshop.operators import model
from tallyshop.primitives.frames import union_by_name
from tallyshop.schemas import FACT_SCHEMA, build_schema
from tallyshop.shop import Shop
from tallyshop.sources.versioned import AppendTable, SnapshotTable
from tallyshop.streaming.job import StreamJob, aggregate_with_state


def _select_fact_schema(*columns: str) -> StructType:
    return build_schema(**{name: FACT_SCHEMA[name].dataType for name in columns})


_ITEM_COLUMNS = ("order_item_id", "product_id", "item_status", "is_returned")
_PENDING_ITEMS_SCHEMA = _select_fact_schema("order_id", *_ITEM_COLUMNS)
_STREAMED_FACT_SCHEMA = _select_fact_schema(
    "order_item_id",
    "order_id",
    "user_id",
    "product_id",
    "order_created_at",
    "status",
    "revenue",
    "gross_margin",
    "is_returned",
)


class FactJoin(StreamJob):
    """Appends each item to the fact table once its order arrives, no matter how late.

    A stream-stream join would keep all items of an order in one state partition indefinitely.
    Instead, state is keyed by item, and each item also emits a lookup row for its order header.
    Partial aggregation combines an order's lookups before the shuffle, and the stateful aggregation
    emits the header if it has arrived.
    """

    inputs = ("shop_orders", "order_items")

    def __init__(self, shop: Shop, folder: str):
        super().__init__(shop, folder)
        self.fact = AppendTable(
            self.spark, f"{folder}/fact_order_items", _STREAMED_FACT_SCHEMA
        )
        self.waiting = SnapshotTable(
            self.spark, f"{folder}/waiting_items", _PENDING_ITEMS_SCHEMA
        )

    def prepare(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        header = F.struct("user_id", "order_created_at", "order_status").alias("header")
        line_and_lookup = F.explode(
            F.array(F.struct(*_ITEM_COLUMNS), F.lit(None))
        ).alias("line")
        valid_items = items.dropna(subset=["order_id", "product_id"])
        lines = model.with_fulfilment_flags(model.order_lines(valid_items))
        combined_df = union_by_name(
            [
                model.order_headers(orders).select("order_id", header),
                lines.select("order_id", line_and_lookup),
            ]
        )
        return aggregate_with_state(
            combined_df, ["order_id", "line"], F.max("header").alias("header")
        )

    def apply(self, batch_id: int, rows: DataFrame) -> None:
        headers = rows.where(F.isnotnull("header")).select("order_id", "header.*")
        new_lines = rows.where(F.isnotnull("line") & F.col("is_new")).select(
            "order_id", "line.*"
        )
        lines = self.waiting.read(before=batch_id).unionByName(new_lines)
        products = model.dim_products(self.shop.products)
        joined_df = lines.join(headers, "order_id").join(products, "product_id")
        self.fact.append(
            batch_id, model.with_item_measures(model.resolve_status(joined_df))
        )
        self.waiting.replace(batch_id, lines.join(headers, "order_id", "left_anti"))

    def result(self) -> DataFrame:
        return self.fact.read()
