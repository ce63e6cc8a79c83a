"""Data quality checks for the raw tables and the data model. Checks report but never drop rows.

Functions that take ``tables`` expect a mapping from table name to DataFrame, each with its primary
key as the first column.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.numbers import total
from tallyshop.functions.times import month_start
from tallyshop.primitives.frames import (
    union_with_label,
    alias_columns,
    union_by_name,
    fill_missing_labels,
)
from tallyshop.primitives.portions import in_portions
from tallyshop.primitives.skew import skew_aware_join
from tallyshop.schemas import FOREIGN_KEYS, ForeignKey
from tallyshop.workspace import materialize

Tables = Mapping[str, DataFrame]

# A task needs about 100 MB to group this many distinct keys.
KEYS_PER_TASK = 1_000_000

# Order timestamp rules, each as (timestamp column, column that it must not precede).
TIME_RULES = {
    "shipped_before_created": ("shipped_at", "created_at"),
    "delivered_before_shipped": ("delivered_at", "shipped_at"),
    "returned_before_created": ("returned_at", "created_at"),
}


def _union_keys(dfs: Sequence[DataFrame]) -> tuple[DataFrame, list[str]]:
    """Return the union of ``dfs`` and its key column names, one per data type of ``key``.

    The ``place`` column holds the index of each row's source DataFrame.

    Spark coalesces partitions by compressed size, which is tiny for keys, and divides the cores
    among the shuffles of a union. Grouping each DataFrame separately would put all keys of a large
    table in one or two tasks. Unioning first gives a single shuffle that uses all cores.
    """
    key_cols = [f"key_{df.schema['key'].dataType.typeName()}" for df in dfs]
    union_df = union_by_name(
        df.withColumnRenamed("key", key_col).withColumn("place", F.lit(index))
        for index, (df, key_col) in enumerate(zip(dfs, key_cols))
    )
    return union_df, list(dict.fromkeys(key_cols))


def _label_by_index(labels: Iterable[str]) -> Column:
    return F.lit(list(labels))[F.col("place")]


def _primary_keys(df: DataFrame) -> DataFrame:
    return df.select(F.col(df.columns[0]).alias("key")).where(F.isnotnull("key"))


def _sum_weights_by_table(rows: Tables, name: str) -> DataFrame:
    """Sum ``weight`` for each table, returning 0 for empty tables."""
    sums = (
        union_with_label(rows, "table_name")
        .groupBy("table_name")
        .agg(F.sum("weight").alias(name))
    )
    return fill_missing_labels(sums, "table_name", rows, [name])


def _select_constant_weight(rows: DataFrame, weight: int) -> DataFrame:
    return rows.select(F.lit(weight).alias("weight"))


def count_table_rows(tables: Tables) -> DataFrame:
    """Return the row count ``n`` of each table."""
    return _sum_weights_by_table(
        {name: _select_constant_weight(df, 1) for name, df in tables.items()}, "n"
    )


def duplicate_keys(tables: Tables) -> DataFrame:
    """Return ``dup_pk`` per table: row count minus distinct non-null keys, so null keys count too."""
    keys_df, _ = _union_keys([_primary_keys(df) for df in tables.values()])
    with in_portions(keys_df, KEYS_PER_TASK) as partitioned_df:
        counts = materialize(
            partitioned_df.distinct().groupBy("place").agg(F.count("*").alias("keys"))
        )
    distinct_counts = counts.select(_label_by_index(tables).alias("table_name"), "keys")
    duplicate_count = F.sum(F.coalesce("n", -F.col("keys"))).alias("dup_pk")
    return (
        union_by_name([count_table_rows(tables), distinct_counts])
        .groupBy("table_name")
        .agg(duplicate_count)
    )


def orphan_keys(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return each foreign key value without a parent, including null, with its child row count.

    Child and parent keys are aggregated together, so each task shuffles a hot or null key only once.
    """

    def union_child_and_parent_keys(fk: ForeignKey) -> DataFrame:
        child_keys = tables[fk.child].select(
            *alias_columns(key=F.col(fk.column), is_parent=F.lit(False))
        )
        return child_keys.union(
            _primary_keys(tables[fk.parent]).withColumn("is_parent", F.lit(True))
        )

    keys_df, key_cols = _union_keys(
        [union_child_and_parent_keys(fk) for fk in foreign_keys]
    )
    agg_exprs = alias_columns(
        child_rows=F.count("*"), has_parent=F.bool_or("is_parent")
    )
    with in_portions(keys_df, KEYS_PER_TASK) as partitioned_df:
        key_stats = partitioned_df.groupBy("place", *key_cols).agg(*agg_exprs)
        missing_keys = materialize(key_stats.where(~F.col("has_parent")))
    return missing_keys.select(
        _label_by_index(fk.child for fk in foreign_keys).alias("child_table"),
        _label_by_index(fk.column for fk in foreign_keys).alias("child_column"),
        F.coalesce(*key_cols).alias("missing_key"),
        "child_rows",
    )


def count_orphans(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count child rows without a parent for each ``foreign_key``, formatted as ``table.column``."""
    counts = (
        orphan_keys(tables, foreign_keys)
        .groupBy(F.concat_ws(".", "child_table", "child_column").alias("foreign_key"))
        .agg(F.sum("child_rows").alias("orphans"))
    )
    fk_names = [f"{fk.child}.{fk.column}" for fk in foreign_keys]
    return fill_missing_labels(counts, "foreign_key", fk_names, ["orphans"])


def find_orphan_rows(
    child_df: DataFrame, foreign_keys: Sequence[ForeignKey], missing_keys: DataFrame
) -> DataFrame:
    """Return a child table's orphan rows, once per violated foreign key (``broken_column``).

    ``missing_keys`` is the result of ``orphan_keys``. It is usually far smaller than the parent
    tables, which avoids shuffling the wide child rows.
    """
    flagged_df, violations = child_df, []
    for fk in foreign_keys:
        flag_col = f"_missing_{fk.column}"
        keys_df = missing_keys.where(
            (F.col("child_table") == fk.child) & (F.col("child_column") == fk.column)
        ).select(F.col("missing_key").alias(fk.column), F.lit(True).alias(flag_col))
        flagged_df = flagged_df.join(keys_df, fk.column, "left")
        violations.append(F.when(F.isnull(fk.column) | F.col(flag_col), fk.column))
    broken_column = F.explode(F.array(*violations)).alias("broken_column")
    return flagged_df.select(*child_df.columns, broken_column).where(
        F.isnotnull("broken_column")
    )


def _time_rule_violations() -> dict[str, Column]:
    return {
        rule: (F.col(later_col) < F.col(earlier_col)).eqNullSafe(True)
        for rule, (later_col, earlier_col) in TIME_RULES.items()
    }


def _filter_invalid_times(orders: DataFrame) -> DataFrame:
    return orders.where(
        functools.reduce(operator.or_, _time_rule_violations().values())
    )


def invalid_time_logic(orders: DataFrame) -> DataFrame:
    """Count order rows that violate any of ``TIME_RULES``. Null timestamps are not violations."""
    return _filter_invalid_times(orders).agg(F.count("*").alias("invalid_time_logic"))


def find_invalid_time_orders(orders: DataFrame) -> DataFrame:
    """Return orders with invalid timestamps, with a flag per rule and a row count in ``copies``."""
    invalid_orders = _filter_invalid_times(orders).groupBy(
        "order_id", *alias_columns(**_time_rule_violations())
    )
    return invalid_orders.agg(F.count("*").alias("copies"))


def count_invalid_prices(products: DataFrame) -> DataFrame:
    """Count products with a negative cost, a negative price or a price of zero."""
    price = F.col("retail_price")
    return products.agg(
        F.count_if(F.col("cost") < 0).alias("negative_cost"),
        F.count_if(price < 0).alias("negative_retail_price"),
        F.count_if(price == 0).alias("zero_retail_price"),
    )


def build_audit_report(tables: Tables) -> DataFrame:
    """Report all checks on the seven raw tables as ``(check_name, subject, n)``, including zeros."""
    by_check = {
        "row_count": count_table_rows(tables),
        "duplicate_keys": duplicate_keys(tables),
        "orphans": count_orphans(tables),
    }
    by_subject = {
        "shop_orders": invalid_time_logic(tables["shop_orders"]),
        "products": count_invalid_prices(tables["products"]),
    }
    key_checks = {check: df.toDF("subject", "n") for check, df in by_check.items()}
    value_checks = {
        subject: df.unpivot([], None, "check_name", "n")
        for subject, df in by_subject.items()
    }
    return union_with_label(key_checks, "check_name").unionByName(
        union_with_label(value_checks, "subject")
    )


def reconcile_counts(
    fact_and_sales: DataFrame, items: Column | None = None
) -> DataFrame:
    """Return ``n_fact`` and ``n_sales_view``, which differ if the user join drops or fans out rows.

    ``fact_and_sales`` comes from ``model.fact_and_sales``. If it is pre-aggregated, ``items`` is
    the number of source rows that each row represents.
    """
    weight = F.lit(1) if items is None else items
    fact_count, sales_count = (
        total(F.when(F.col(flag_col), weight)) for flag_col in ("in_fact", "in_sales")
    )
    return fact_and_sales.agg(
        *alias_columns(n_fact=fact_count, n_sales_view=sales_count)
    )


def find_join_mismatches(
    items: DataFrame, orders: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Return order items missing from or duplicated in the sales view, with the first cause found.

    Join fan-out is computed by multiplying per-key row counts, without materializing the rows.
    """

    def count_by_key(df: DataFrame, name: str, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias(name))

    user_counts = count_by_key(users, "user_rows", F.col("id").alias("user_id"))
    order_counts = skew_aware_join(
        count_by_key(orders, "order_rows", "order_id", "user_id"),
        user_counts,
        "user_id",
        "left",
    )
    product_keys = products.select(
        F.col("id").alias("product_id"), F.lit(1).alias("product_rows")
    )
    match_counts = (
        count_by_key(
            items,
            "item_rows",
            F.col("id").alias("order_item_id"),
            "order_id",
            "product_id",
        )
        .join(product_keys, "product_id", "left")
        .join(order_counts, "order_id", "left")
        .fillna(0, subset=["order_rows", "product_rows", "user_rows"])
    )
    item_rows = F.col("item_rows")
    order_rows = F.col("order_rows")
    product_rows = F.col("product_rows")
    user_rows = F.col("user_rows")
    reason = (
        F.when(order_rows == 0, "no_order")
        .when(product_rows == 0, "no_product")
        .when(user_rows == 0, "no_user")
        .when(item_rows > 1, "repeated_item")
        .when(order_rows > 1, "repeated_order")
        .otherwise("repeated_user")
    )
    fact_rows = item_rows * order_rows * product_rows
    output_cols = alias_columns(
        fact_rows=fact_rows, view_rows=fact_rows * user_rows, reason=reason
    )
    return match_counts.select("order_item_id", "item_rows", *output_cols).where(
        F.col("view_rows") != 1
    )


def find_item_conflicts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order items that conflict with their order or share an inventory unit with another.

    The model takes user and month from the order and status from the item, so these are the items
    affected by that precedence. Null values are not treated as conflicts.
    """

    def select_attributes(df: DataFrame, alias: str, *keys: str) -> DataFrame:
        month = month_start("created_at")
        status = F.lower("status")
        attributes = F.struct(
            *alias_columns(user=F.col("user_id"), month=month, status=status)
        )
        return df.select(*keys, attributes.alias(alias)).distinct()

    item_attributes = select_attributes(
        items, "item", "id", "order_id", "inventory_item_id"
    )
    sales_per_unit = items.groupBy("inventory_item_id").agg(
        F.count_distinct("id").alias("sales_of_unit")
    )
    shared_units = sales_per_unit.where(F.col("sales_of_unit") > 1)
    joined_df = skew_aware_join(
        item_attributes,
        select_attributes(orders, "header", "order_id"),
        "order_id",
        "left",
    )
    joined_df = skew_aware_join(joined_df, shared_units, "inventory_item_id", "left")
    conflicts = {
        f"other_{field}": (
            F.col(f"item.{field}") != F.col(f"header.{field}")
        ).eqNullSafe(True)
        for field in ("user", "month", "status")
    }
    conflicts["shared_unit"] = F.isnotnull("sales_of_unit")
    flagged_df = joined_df.select(
        F.col("id").alias("order_item_id"), *alias_columns(**conflicts)
    )
    return flagged_df.where(F.greatest(*conflicts))
