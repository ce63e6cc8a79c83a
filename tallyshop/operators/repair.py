"""Repair audit findings in the raw tables: deduplicate, quarantine orphans and normalize labels.

After repair, the fact table and the sales view contain every item exactly once. Data quality issues
that do not drop sales, such as anonymous events or price anomalies, are left unchanged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.operators.audit import Tables, count_table_rows
from tallyshop.operators.profiling import label_variants
from tallyshop.primitives.frames import union_with_label, alias_columns
from tallyshop.workspace import run_concurrently, materialize

# Foreign keys that must resolve for a row to be usable, each mapped to its parent table.
REQUIRED_FOREIGN_KEYS = {
    "shop_orders": {"user_id": "shop_users"},
    "order_items": {"order_id": "shop_orders", "product_id": "products"},
    "inventory_items": {"product_id": "products"},
}
LABEL_COLUMNS = {
    "products": ("brand", "category"),
    "shop_users": ("city",),
    "shop_orders": ("status",),
    "order_items": ("status",),
}


class RepairResult(NamedTuple):
    """The repaired ``tables``, the ``quarantine`` rows with their first unmatched foreign key in
    ``broken_column``, label ``replacements``, and ``counts`` of quarantined and relabelled rows.
    """

    tables: dict[str, DataFrame]
    quarantine: dict[str, DataFrame]
    replacements: DataFrame
    counts: DataFrame


def _filter_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.isnull("broken_column")).drop("broken_column")


def _deduplicate_and_validate(tables: Tables) -> dict[str, DataFrame]:
    """Deduplicate by primary key and record the first unmatched foreign key in ``broken_column``.

    Parent tables are validated before their children.
    """
    validated: dict[str, DataFrame] = {}

    def validate_table(name: str) -> DataFrame:
        table = tables[name]
        df = table.dropDuplicates(table.columns[:1])
        violations = [F.lit(None).cast("string")]
        for foreign_key, parent in REQUIRED_FOREIGN_KEYS.get(name, {}).items():
            parent_keys = _filter_valid_rows(validated[parent]).select(
                tables[parent].columns[0], F.lit(True)
            )
            df = df.join(
                parent_keys.toDF(foreign_key, f"_has_{foreign_key}"),
                foreign_key,
                "left",
            )
            violations.append(F.when(F.isnull(f"_has_{foreign_key}"), foreign_key))
        df = df.select(*table.columns, F.coalesce(*violations).alias("broken_column"))
        return materialize(df) if name in REQUIRED_FOREIGN_KEYS | LABEL_COLUMNS else df

    while pending := [name for name in tables if name not in validated]:
        ready = [
            n
            for n in pending
            if set(REQUIRED_FOREIGN_KEYS.get(n, {}).values()).isdisjoint(pending)
        ]
        validated |= run_concurrently(
            tables[ready[0]].sparkSession, validate_table, ready
        )
    return validated


def _normalize_labels(
    table: DataFrame, label_cols: tuple[str, ...], variants: DataFrame
) -> DataFrame:
    """Replace label variants with their canonical form and flag changed rows in ``_relabelled``."""
    df = table.withColumn("_relabelled", F.lit(False))
    for name in label_cols:
        lookup = variants.where(F.col("column_name") == name).select(
            "value_text", "usual_text"
        )
        is_relabelled = F.col("_relabelled") | F.isnotnull("_usual")
        df = df.join(lookup.toDF(name, "_usual"), name, "left")
        df = df.withColumns(
            {name: F.coalesce("_usual", name), "_relabelled": is_relabelled}
        )
        df = df.select(*table.columns, "_relabelled")
    return df


def repair_tables(tables: Tables) -> RepairResult:
    """Repair the seven raw tables. The operation is idempotent."""
    validated = _deduplicate_and_validate(tables)
    repaired = {name: _filter_valid_rows(validated[name]) for name in tables}
    quarantine = {
        name: validated[name].dropna(subset="broken_column")
        for name in REQUIRED_FOREIGN_KEYS
    }

    def find_variants(name: str) -> DataFrame:
        return materialize(label_variants(repaired[name].select(*LABEL_COLUMNS[name])))

    variants = run_concurrently(
        tables["products"].sparkSession, find_variants, LABEL_COLUMNS
    )
    normalized = {
        name: _normalize_labels(repaired[name], label_cols, variants[name])
        for name, label_cols in LABEL_COLUMNS.items()
    }
    relabelled = {name: df.where("_relabelled") for name, df in normalized.items()}
    affected_rows = {
        action: union_with_label(
            {name: df.select() for name, df in by_table.items()}, "table_name"
        )
        for action, by_table in (
            ("quarantined", quarantine),
            ("relabelled", relabelled),
        )
    }
    agg_exprs = alias_columns(
        **{action: F.count_if(F.col("fate") == action) for action in affected_rows}
    )
    return RepairResult(
        repaired | {name: df.drop("_relabelled") for name, df in normalized.items()},
        quarantine,
        union_with_label(variants, "table_name"),
        union_with_label(affected_rows, "fate").groupBy("table_name").agg(*agg_exprs),
    )


def receipt(raw: Tables, stored: Tables, repair_counts: DataFrame) -> DataFrame:
    """Reconcile input and output row counts for each raw table using ``repair_counts``."""
    input_counts = count_table_rows(raw).toDF("table_name", "rows_in")
    output_counts = count_table_rows({name: stored[name] for name in raw}).toDF(
        "table_name", "rows_out"
    )
    counts = (
        input_counts.join(output_counts, "table_name")
        .join(repair_counts, "table_name", "left")
        .fillna(0)
    )
    duplicates_expr = "rows_in - quarantined - rows_out AS repeats_removed"
    return counts.selectExpr(
        *input_counts.columns, duplicates_expr, "quarantined", "rows_out", "relabelled"
    )
