"""Access to the shop's source tables in a folder and the data model built on them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyshop.folders import Folder
from tallyshop.operators import cleaning, model
from tallyshop.schemas import RAW_SCHEMAS
from tallyshop.session import apply_job_settings
from tallyshop.sources.tables import scan_table
from tallyshop.sources.versioned import CommitLog


def _lazy_table_property(name: str) -> cached_property:
    return cached_property(lambda shop: scan_table(shop.spark, shop.folder, name))


def _get_snapshot_log(spark: SparkSession, folder: str) -> CommitLog:
    return CommitLog(spark, f"{folder}/_snapshots")


class Shop:
    """Lazy access to the Parquet tables in ``folder``. No rows are read until an action runs.

    ``folder`` may also be the output of ``snapshot``. In that case, the pre-joined sales are read
    from the snapshot and the other tables from its source folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_job_settings(spark)
        self._snapshot = _get_snapshot_log(spark, folder).last_record()
        self.folder = self._snapshot.get("source", folder)

    users = _lazy_table_property("shop_users")
    orders = _lazy_table_property("shop_orders")
    items = _lazy_table_property("order_items")
    products = _lazy_table_property("products")
    inventory = _lazy_table_property("inventory_items")
    events = _lazy_table_property("web_events")
    centers = _lazy_table_property("distribution_centers")
    item_updates = _lazy_table_property("order_item_updates")
    csv_lines = _lazy_table_property("sales_csv_lines")

    @cached_property
    def raw_tables(self) -> dict[str, DataFrame]:
        """The seven raw tables, keyed by name."""
        return {name: scan_table(self.spark, self.folder, name) for name in RAW_SCHEMAS}

    @cached_property
    def fact(self) -> DataFrame:
        """The 22-column fact table of units sold."""
        return model.fact_order_items(self.items, self.orders, self.products)

    @cached_property
    def sales(self) -> DataFrame:
        """Units sold, joined with user and product attributes. Nulls are not filled."""
        if self._snapshot:
            schema = StructType.fromJson(self._snapshot["schema"])
            return self.spark.read.schema(schema).parquet(self._snapshot["sales"])
        return model.sales(self.items, self.orders, self.products, self.users)

    @cached_property
    def fact_and_sales(self) -> DataFrame:
        """Fact and sales rows from a single join, for jobs that need both."""
        return model.fact_and_sales(self.items, self.orders, self.products, self.users)

    @cached_property
    def clean_sales(self) -> DataFrame:
        """``sales`` with missing labels filled and an ``order_month`` column."""
        filled = cleaning.fill_missing(self.sales)
        # Snapshots are already partitioned by month; reusing that column allows partition pruning.
        return filled if self._snapshot else cleaning.add_order_month(filled)

    @cached_property
    def sales_view(self) -> DataFrame:
        """The 38-column sales view. Nulls are not filled."""
        return model.sales_view(self.sales, self.centers)

    @cached_property
    def star_schema(self) -> dict[str, DataFrame]:
        """The three dimension tables, the fact table and the sales view, keyed by SQL name."""
        return {
            "dim_users": model.dim_users(self.users),
            "dim_products": model.dim_products(self.products),
            "dim_distribution_centers": model.dim_distribution_centers(self.centers),
            "fact_order_items": self.fact,
            "sales_view": self.sales_view,
        }

    def snapshot(self, folder: str) -> Shop:
        """Write the joined sales to ``folder``, partitioned by month, so jobs can share one join."""
        sales = cleaning.add_order_month(self.sales)
        path = Folder(self.spark, folder).unused_path("sales")
        sales.hint("rebalance", "order_month").write.partitionBy("order_month").parquet(
            path
        )
        record = {
            "source": self.folder,
            "sales": path,
            "schema": sales.schema.jsonValue(),
        }
        _get_snapshot_log(self.spark, folder).append(record)
        return Shop(self.spark, folder)
