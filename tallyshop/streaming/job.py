"""Base class and shared helpers for streaming jobs.

Late data is never dropped, so there are no watermarks, and results do not depend on micro-batch
boundaries. Spark's state store tracks previously seen rows. Joins and aggregations run on each
micro-batch as batch queries with adaptive query execution (AQE), which can split skewed keys.
Results are committed to versioned tables under the batch ID, so replays are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyshop.schemas import SCHEMAS
from tallyshop.shop import Shop
from tallyshop.workspace import short_lived_tables

# Maximum files per input table in each micro-batch while a job catches up.
FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession, inbox: str, name: str, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(recursiveFileLookup=True, **options).parquet(inbox)


def aggregate_with_state(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key in each batch, with its running aggregates and an ``is_new`` flag.

    ``dropDuplicates`` would send all duplicates of a key to one task, whereas partial aggregation
    combines them before the shuffle. In a streaming query, ``current_timestamp`` is the batch
    timestamp and is deterministic on replay.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(is_new, *aggregates)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears."""
    return aggregate_with_state(stream, stream.columns).where("is_new").drop("is_new")


def update_running_totals(
    totals: DataFrame,
    increments: DataFrame,
    key: Sequence[str],
    latest: Sequence[str] = (),
) -> DataFrame:
    """Add ``increments`` to ``totals`` by key. Columns in ``latest`` take the maximum instead."""
    aggregates = [
        (F.max(name) if name in latest else F.sum(name)).alias(name)
        for name in totals.columns
        if name not in key
    ]
    return totals.unionByName(increments).groupBy(*key).agg(*aggregates)


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint in ``folder``.

    ``shop`` provides the static tables.
    """

    inputs: tuple[str, ...]

    def __init__(self, shop: Shop, folder: str):
        self.shop = shop
        self.spark = shop.spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformations, given one stream per table in ``inputs``."""

    @abstractmethod
    def apply(self, batch_id: int, rows: DataFrame) -> None:
        """Apply one prepared micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        ``every`` is a trigger interval such as "1 minute". If omitted, the query processes all
        available data and stops.
        """

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            # AQE is disabled in the streaming session, so move the batch to the job's session.
            with short_lived_tables(self.spark) as materialize_temp:
                self.apply(batch_id, materialize_temp(rows))

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Ingest all unprocessed files from the shop's input tables and return the result."""

        def read_stream(name: str) -> DataFrame:
            # Spark can stream a single-file table only if its path is a glob pattern.
            pattern = f"{self.shop.folder}/{{{name}.parquet}}"
            return read_table_stream(
                self.spark, pattern, name, maxFilesPerTrigger=str(FILES_PER_BATCH)
            )

        self.start(*map(read_stream, self.inputs)).awaitTermination()
        return self.result()
