"""Monthly revenue and returns mart, refreshed only for the months affected by item changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double
from tallyshop.incremental.items import ItemStore
from tallyshop.operators import model
from tallyshop.operators.cleaning import add_order_month
from tallyshop.operators.returns import return_rate_columns
from tallyshop.operators.revenue import add_trend, filter_dated_sales, monthly_totals
from tallyshop.schemas import (
    COUNT,
    DATE,
    ID,
    INTEGER,
    MONEY,
    MONEY_SUM,
    REAL,
    TIME,
    build_schema,
)
from tallyshop.shop import Shop
from tallyshop.sources.versioned import INITIAL_BATCH, PartitionedTable, SnapshotTable
from tallyshop.workspace import short_lived_tables

_SALES_SCHEMA = build_schema(
    order_item_id=ID,
    order_id=ID,
    user_id=ID,
    order_created_at=TIME,
    order_month=DATE,
    revenue=MONEY,
    is_returned=INTEGER,
)
_MART_SCHEMA = build_schema(
    order_month=DATE,
    revenue=MONEY_SUM,
    orders=COUNT,
    users=COUNT,
    revenue_ma3=REAL,
    mom_growth_pct=REAL,
    returned_items=COUNT,
    total_items=COUNT,
    return_rate=REAL,
)


class MonthlyMart:
    """Maintains three tables in ``tables_dir``: items, sales partitioned by month, and the mart.

    Each batch is committed to the tables in that order. If a run is interrupted between commits,
    reapplying the batch completes it.
    """

    def __init__(self, shop: Shop, tables_dir: str):
        self._shop = shop
        self.items = ItemStore(shop.spark, f"{tables_dir}/order_items")
        self.sales = PartitionedTable(
            shop.spark, f"{tables_dir}/sales", _SALES_SCHEMA, "order_month"
        )
        self.mart = SnapshotTable(
            shop.spark, f"{tables_dir}/monthly_mart", _MART_SCHEMA
        )

    def _sales_of(
        self, items: DataFrame, orders: DataFrame, *extra_columns: str
    ) -> DataFrame:
        sales = model.sales(items, orders, self._shop.products, self._shop.users)
        return add_order_month(filter_dated_sales(sales)).select(
            *_SALES_SCHEMA.names, *extra_columns
        )

    def _store_mart(self, batch_id: int, totals: DataFrame) -> None:
        self.mart.replace(
            batch_id, add_trend(totals).withColumns(return_rate_columns())
        )

    def build(self) -> None:
        """Run the initial load of all three tables from the shop's items, if not already done."""
        self.items.load(self._shop.items)
        sales = self._sales_of(self.items.read(), self._shop.orders)
        self.sales.replace_partitions(INITIAL_BATCH, [], sales)
        self._store_mart(INITIAL_BATCH, monthly_totals(self.sales.read()))

    def refresh(self, batch_id: int, updates: DataFrame) -> None:
        """Apply one batch of changes and recompute the affected months."""
        if self.mart.has(batch_id):
            return
        self.items.apply(batch_id, updates)
        with short_lived_tables(self._shop.spark) as materialize_temp:
            item_changes = self.items.sale_changes(batch_id)
            orders = self._shop.orders.join(item_changes, "order_id", "left_semi")
            affected_months = self._update_sales(
                batch_id, materialize_temp(self._sales_of(item_changes, orders, "sign"))
            )
        unchanged = self.mart.read().where(
            ~F.col("order_month").cast("string").isin(affected_months)
        )
        recomputed = monthly_totals(self.sales.read_partitions(affected_months))
        self._store_mart(
            batch_id, unchanged.select(recomputed.columns).union(recomputed)
        )

    def _update_sales(self, batch_id: int, changes: DataFrame) -> list[str]:
        """Overwrite the partitions affected by the signed changes and return their months."""
        affected_months = [
            str(month)
            for (month,) in changes.select("order_month").distinct().collect()
        ]
        existing = self.sales.read_partitions(affected_months, before=batch_id)
        unchanged = existing.join(changes, "order_item_id", "left_anti")
        additions = changes.where(F.col("sign") > 0).drop("sign")
        self.sales.replace_partitions(
            batch_id, affected_months, unchanged.unionByName(additions)
        )
        return affected_months

    def read(self) -> DataFrame:
        """Return the current mart snapshot."""
        return self.mart.read().withColumn("revenue", as_double("revenue"))
