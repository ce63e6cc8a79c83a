"""Maintain the order item table from a CDC log with late, duplicate and out-of-order changes."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tallyshop.functions.times import timestamp_literal
from tallyshop.schemas import ID, RAW_SCHEMAS, TIME, build_schema
from tallyshop.sources.versioned import INITIAL_BATCH, CommitLog, KeyedTable

ITEM_SCHEMA = RAW_SCHEMAS["order_items"]

# The item columns that revenue and return metrics depend on.
SALE_FACT_COLUMNS = ("id", "order_id", "product_id", "returned_at")

# Deleted items are kept as versioned tombstones so that older changes cannot restore them.
# ``replaced`` holds the sale fact columns of the previous live row, if any.
_CHANGE_METADATA_SCHEMA = build_schema(
    changed_at=TIME,
    update_id=ID,
    is_live=BooleanType(),
    replaced=StructType([ITEM_SCHEMA[name] for name in SALE_FACT_COLUMNS]),
)


def iter_weekly_batches(
    updates: DataFrame, tables_dir: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield pending ``(batch_id, updates)`` pairs for ``tables_dir``, by calendar week received.

    Each batch is logged with its week's row count and checksum before it is yielded. A later run
    replays the last logged batch, which may be incomplete, and then yields every week that is new
    or has changed since it was logged.
    """
    received_at = F.col("received_at")

    def filter_week(week: str) -> DataFrame:
        week_start = timestamp_literal(date.fromisoformat(week))
        return updates.where(
            (received_at >= week_start)
            & (received_at < week_start + timedelta(weeks=1))
        )

    log = CommitLog(updates.sparkSession, f"{tables_dir}/_weeks")
    if last_record := log.last_record():
        yield log.last_number(), filter_week(last_record["week"])
    fingerprints = last_record.get("contents", {})
    checksum = F.sum(F.xxhash64(*updates.columns).cast("decimal(20, 0)")).cast("string")
    weekly_stats = updates.groupBy(F.trunc(received_at, "week").cast("string")).agg(
        F.count("*"), checksum
    )
    for week, *fingerprint in sorted(weekly_stats.collect()):
        if fingerprints.get(week) != fingerprint:
            fingerprints[week] = fingerprint
            log.append({"week": week, "contents": fingerprints})
            yield log.last_number(), filter_week(week)


def _live(df: DataFrame) -> DataFrame:
    return df.where("is_live").select(ITEM_SCHEMA.names)


class ItemStore:
    """Stores the latest version of each order item, ordered by change time and then update id."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType(ITEM_SCHEMA.fields + _CHANGE_METADATA_SCHEMA.fields)
        self.table = KeyedTable(spark, path, schema, key=["id"])

    def load(self, items: DataFrame) -> None:
        """Load the initial snapshot if it has not been loaded yet."""
        self.table.merge(
            INITIAL_BATCH, items.distinct().withColumn("is_live", F.lit(True))
        )

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert each item's latest change in the batch if it is newer than the stored version."""
        if self.table.has(batch_id):
            return
        is_live = (F.col("change_type") != "delete").alias("is_live")
        change = F.struct("changed_at", "update_id", is_live, *ITEM_SCHEMA.names[1:])
        by_item = updates.groupBy(F.col("item_id").alias("id"))
        latest = by_item.agg(F.max(change).alias("change")).select("id", "change.*")

        version = F.struct("changed_at", "update_id")
        replaced = F.when(F.col("is_live"), F.struct(*SALE_FACT_COLUMNS)).alias(
            "replaced"
        )
        existing = self.table.matching(updates.select(F.col("item_id").alias("id")))
        joined = latest.join(
            existing.select("id", version.alias("stored"), replaced), "id", "left"
        )
        is_newer = F.isnull("stored") | (version > F.col("stored"))
        self.table.merge(batch_id, joined.where(is_newer))

    def read(self) -> DataFrame:
        """Return the current items, excluding tombstones."""
        return _live(self.table.read())

    def sale_changes(self, batch_id: int) -> DataFrame:
        """Return the item rows that an applied batch retracted (``sign`` -1) and added (+1).

        Only ``SALE_FACT_COLUMNS`` are populated, so a change such as shipping an item cancels out.
        """
        upserts = self.table.upserts_of(batch_id)
        retractions = upserts.where(F.isnotnull("replaced")).select(
            "replaced.*", F.lit(-1).alias("sign")
        )
        additions = _live(upserts).select(*SALE_FACT_COLUMNS, F.lit(1).alias("sign"))
        deltas = (
            retractions.union(additions)
            .groupBy(*SALE_FACT_COLUMNS)
            .agg(F.sum("sign").alias("sign"))
        )
        return deltas.where(F.col("sign") != 0).to(
            StructType([*ITEM_SCHEMA, deltas.schema["sign"]])
        )
