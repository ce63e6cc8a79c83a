"""Data quality jobs for the raw tables and the sales view. Failed checks are non-blocking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import audit, repair, revenue
from tallyshop.schemas import FOREIGN_KEYS
from tallyshop.shop import Shop
from tallyshop.sources.tables import store_table, write_tables
from tallyshop.workspace import run_concurrently, resolve_output_folder


def raw_data_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit report on row counts, duplicate keys, orphans, order timestamps and prices."""
    report = audit.build_audit_report(Shop(spark, data_dir).raw_tables)
    return store_table(
        report, resolve_output_folder(spark, output_dir, "audit"), "audit"
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table as a quick check that a load is complete."""
    return audit.count_table_rows(Shop(spark, data_dir).raw_tables)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with duplicate keys in each raw table, which would cause join fan-out."""
    return audit.duplicate_keys(Shop(spark, data_dir).raw_tables)


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows for each foreign key, which an inner join would drop."""
    return audit.count_orphans(Shop(spark, data_dir).raw_tables)


def orphan_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List orphaned foreign key values and copy their rows to quarantine."""
    target_dir = resolve_output_folder(spark, output_dir, "orphans")
    tables = Shop(spark, data_dir).raw_tables
    missing_keys = store_table(audit.orphan_keys(tables), target_dir, "orphan_keys")

    def quarantine_orphans(child_table: str) -> None:
        foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child == child_table]
        store_table(
            audit.find_orphan_rows(tables[child_table], foreign_keys, missing_keys),
            f"{target_dir}/quarantine",
            child_table,
        )

    run_concurrently(spark, quarantine_orphans, {fk.child for fk in FOREIGN_KEYS})
    return missing_keys


def invalid_time_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with invalid timestamps, and the rules that each one violates."""
    return audit.find_invalid_time_orders(Shop(spark, data_dir).orders)


def price_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products whose cost or price is invalid for revenue and margin calculations."""
    return audit.count_invalid_prices(Shop(spark, data_dir).products)


def sales_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the sales view: row count vs. the fact table, totals, status mix and top categories."""
    return revenue.sanity_report(Shop(spark, data_dir).fact_and_sales)


def sales_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items dropped or duplicated by the sales view's joins, with the reason for each."""
    shop = Shop(spark, data_dir)
    return audit.find_join_mismatches(
        shop.items, shop.orders, shop.products, shop.users
    )


def item_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose buyer, month or status differs from the order's, or whose unit sold twice."""
    shop = Shop(spark, data_dir)
    return audit.find_item_conflicts(shop.items, shop.orders)


def raw_tables_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tables without duplicates, unusable orphans or spelling variants; return a summary."""
    target_dir = resolve_output_folder(spark, output_dir, "repaired")
    if target_dir == data_dir.rstrip("/"):
        raise ValueError(
            "The repaired tables need a folder other than that of the raw ones."
        )
    tables = Shop(spark, data_dir).raw_tables
    repaired = repair.repair_tables(tables)
    quarantine_tables = {
        f"quarantined_{name}": df for name, df in repaired.quarantine.items()
    }
    outputs = (
        repaired.tables
        | quarantine_tables
        | {"replaced_spellings": repaired.replacements}
    )
    return repair.receipt(
        tables, write_tables(spark, outputs, target_dir), repaired.counts
    )
