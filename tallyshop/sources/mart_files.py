"""Read and write data marts, each as one rounded, sorted CSV file at ``<folder>/<name>.csv``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyshop.folders import Folder
from tallyshop.functions.numbers import as_double
from tallyshop.operators.cleaning import parse_columns, round_for_bi
from tallyshop.primitives.frames import union_with_label, to_long
from tallyshop.schemas import COUNT, DATE, REAL, TEXT, build_schema
from tallyshop.sources.csv_files import csv_reader, csv_writer
from tallyshop.workspace import run_concurrently

# Rounding precision by column; all other floating-point columns use two decimal places.
DECIMAL_PLACES = {"return_rate": 4, "avg_return_rate": 4, "avg_recency": 1}


@dataclass(frozen=True)
class MartLayout:
    """Output schema, sort order and number format of a mart. The first column is its key."""

    schema: StructType
    highest_first: str | None = None
    printed_places: int = 4

    @property
    def order(self) -> list[Column]:
        """The sort order, with ties broken by ascending key."""
        primary_sort = [F.desc(self.highest_first)] if self.highest_first else []
        return [*primary_sort, F.asc(self.schema.names[0])]

    @property
    def fractions(self) -> list[str]:
        """The floating-point columns, which are rounded and formatted with fixed decimal places."""
        return [field.name for field in self.schema if field.dataType == REAL]


_CUSTOMER_METRIC_FIELDS = dict(
    total_revenue=REAL, avg_return_rate=REAL, avg_frequency=REAL, avg_recency=REAL
)

LAYOUTS = {
    "revenue_by_month": MartLayout(
        build_schema(
            order_month=DATE,
            revenue=REAL,
            orders=COUNT,
            users=COUNT,
            revenue_ma3=REAL,
            mom_growth_pct=REAL,
        ),
        printed_places=2,
    ),
    "mom_revenue_growth": MartLayout(
        build_schema(order_month=DATE, mom_growth_pct=REAL), printed_places=2
    ),
    "return_rate_by_month": MartLayout(
        build_schema(
            order_month=DATE,
            return_rate=REAL,
            returned_items=COUNT,
            total_items=COUNT,
            return_rate_pct=REAL,
        )
    ),
    "return_rate_by_category": MartLayout(
        build_schema(
            product_category=TEXT,
            return_rate=REAL,
            total_items=COUNT,
            return_rate_pct=REAL,
        ),
        highest_first="return_rate",
    ),
    "return_rate_by_brand": MartLayout(
        build_schema(
            product_brand=TEXT,
            return_rate=REAL,
            total_items=COUNT,
            revenue=REAL,
            return_rate_pct=REAL,
        ),
        highest_first="return_rate",
    ),
    "customer_segment_summary": MartLayout(
        build_schema(
            segment=TEXT,
            customers=COUNT,
            avg_revenue_per_user=REAL,
            **_CUSTOMER_METRIC_FIELDS,
        ),
        highest_first="total_revenue",
    ),
    "rfm_summary": MartLayout(
        build_schema(rfm_code=TEXT, customers=COUNT, **_CUSTOMER_METRIC_FIELDS),
        highest_first="total_revenue",
    ),
}


def _format_decimal(name: str, decimal_places: int) -> Column:
    """Format a column with fixed decimal places. Adding zero normalizes a rounded -0.0 to 0.0."""
    return F.when(
        F.isnotnull(name), F.format_string(f"%.{decimal_places}f", F.col(name) + 0.0)
    )


def write_mart(mart: DataFrame, folder: str, name: str) -> None:
    """Sort, round and publish one mart. Readers never see a partially written file."""
    layout = LAYOUTS[name]
    ordered = (
        mart.select(layout.schema.names)
        .repartition(1)
        .sortWithinPartitions(layout.order)
    )
    rounded = round_for_bi(
        ordered, {c: DECIMAL_PLACES.get(c, 2) for c in layout.fractions}
    )
    formatted = rounded.withColumns(
        {c: _format_decimal(c, layout.printed_places) for c in layout.fractions}
    )
    target = Folder(mart.sparkSession, folder)
    with target.staging() as staging:
        csv_writer(formatted).option("maxRecordsPerFile", 0).mode("append").save(
            staging.path
        )
        [part_file] = [entry for entry in staging.names() if entry.startswith("part-")]
        staging.publish(part_file, target, f"{name}.csv")


def export_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], folder: str
) -> None:
    """Publish the given marts concurrently."""
    run_concurrently(spark, lambda name: write_mart(marts[name], folder, name), marts)


def read_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a mart, resolving columns by header name because the file may have been edited by hand.

    Unparseable dates and numbers become null, missing columns are not added and labels stay strings.
    """
    raw = csv_reader(spark).load(f"{folder.rstrip('/')}/{name}.csv")
    data_types = {field.name: field.dataType for field in LAYOUTS[name].schema}
    # A spreadsheet may have saved a count as 12.0, so parse counts as doubles first.
    with_numeric_counts = parse_columns(
        raw, {c: REAL for c, data_type in data_types.items() if data_type == COUNT}
    )
    return parse_columns(with_numeric_counts, data_types)


def read_marts(
    spark: SparkSession, folder: str, names: Iterable[str] = tuple(LAYOUTS)
) -> dict[str, DataFrame]:
    """Read the named marts, by default all seven."""
    return run_concurrently(spark, lambda name: read_mart(spark, folder, name), names)


def read_unpivoted_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all marts and unpivot them to ``(mart, row_no, row_key, measure, amount)`` rows."""

    def unpivot_mart(mart: DataFrame) -> DataFrame:
        key, *measures = mart.columns
        # Each mart file is read by a single task, so the generated IDs are consecutive in file order.
        row_number = (F.monotonically_increasing_id() + 1).cast("int")
        rows = mart.withColumns(
            {"row_no": row_number, "row_key": F.col(key).cast("string")}
        )
        unpivoted = to_long(
            rows, {name: as_double(name) for name in measures}, ["row_no", "row_key"]
        )
        return unpivoted.withColumnsRenamed(
            {"column_name": "measure", "value": "amount"}
        )

    return union_with_label(
        {name: unpivot_mart(mart) for name, mart in read_marts(spark, folder).items()},
        "mart",
    )
