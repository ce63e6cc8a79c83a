"""Streaming ingestion of sales CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyshop.functions.numbers import as_double, total
from tallyshop.operators import sales_csv
from tallyshop.primitives.frames import union_with_label
from tallyshop.schemas import (
    COUNT,
    DATE,
    ID,
    MONEY_SUM,
    SALES_SCHEMA,
    SCHEMAS,
    TEXT,
    build_schema,
)
from tallyshop.shop import Shop
from tallyshop.sources.versioned import AppendTable, KeyedTable
from tallyshop.streaming.job import StreamJob, update_running_totals

_LINE_SCHEMA = SCHEMAS["sales_csv_lines"]
_CLEAN_SCHEMA = StructType(
    [
        *build_schema(line_id=ID, file_name=TEXT),
        *SALES_SCHEMA,
        *build_schema(order_month=DATE),
    ]
)
_LEDGER_SCHEMA = build_schema(
    file_name=TEXT,
    total_lines=COUNT,
    accepted_lines=COUNT,
    rejected_lines=COUNT,
    undated_lines=COUNT,
    returned_items=COUNT,
    revenue=MONEY_SUM,
)


class CsvIngest(StreamJob):
    """Appends valid sales, quarantines invalid lines and tracks per-file metrics in a ledger.

    Redelivered lines are deduplicated.
    """

    inputs = ("sales_csv_lines",)

    def __init__(self, shop: Shop, folder: str):
        super().__init__(shop, folder)
        self.clean = AppendTable(self.spark, f"{folder}/clean_sales", _CLEAN_SCHEMA)
        self.quarantine = AppendTable(self.spark, f"{folder}/quarantine", _LINE_SCHEMA)
        self.ledger = KeyedTable(
            self.spark, f"{folder}/ledger", _LEDGER_SCHEMA, ["file_name"]
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        # Include a text hash in the deduplication key to keep different lines that share an ID.
        hashed_df = lines.withColumn("_text_hash", F.xxhash64("line_text"))
        deduplicated_df = hashed_df.dropDuplicates(["line_id", "_text_hash"]).drop(
            "_text_hash"
        )
        return sales_csv.classify_lines(deduplicated_df)

    def apply(self, batch_id: int, rows: DataFrame) -> None:
        lines_by_metric = {
            "total_lines": rows,
            "accepted_lines": self.clean.append(batch_id, sales_csv.clean_lines(rows)),
            "rejected_lines": self.quarantine.append(
                batch_id, sales_csv.rejected_lines(rows)
            ),
        }
        counted_as = F.col("counted_as")
        is_undated = (counted_as == "accepted_lines") & F.isnull("order_month")
        grouped_by_file = union_with_label(lines_by_metric, "counted_as").groupBy(
            "file_name"
        )
        increments = grouped_by_file.agg(
            *(F.count_if(counted_as == name).alias(name) for name in lines_by_metric),
            F.count_if(is_undated).alias("undated_lines"),
            total("is_returned").alias("returned_items"),
            total("revenue").alias("revenue"),
        )
        existing_df = self.ledger.matching(
            rows.select("file_name").distinct(), before=batch_id
        )
        self.ledger.merge(
            batch_id, update_running_totals(existing_df, increments, self.ledger.key)
        )

    def result(self) -> DataFrame:
        return self.ledger.read().withColumn("revenue", as_double("revenue"))
