"""Versioned Parquet tables with atomic, exactly-once commits keyed by batch ID.

A batch writes new data folders and then adds one small commit file that lists the table's folders.
Readers use the latest commit, so they never see a partial batch. Batches that are already committed
are skipped, and ``before=`` reads the table as it was before a batch, so replays are idempotent.

Each table supports one writer at a time. Superseded folders are retained for in-flight readers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect, bisect_left
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tallyshop.folders import Folder
from tallyshop.primitives.frames import single_row_df, union_by_name
from tallyshop.primitives.ordering import search_sorted

# Batch ID of a table's initial load. Streaming batch IDs start at 0.
INITIAL_BATCH = -1

# Sets the granularity of data skipping, since lookups prune whole files.
ROWS_PER_FILE = 1_000_000
_RANGES = "_ranges.json"


class CommitLog:
    """An append-only log of numbered, immutable JSON records, each written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last_number(self, before: int | None = None) -> int | None:
        """Return the highest commit number, or the highest below ``before`` if given."""
        file_names = [name for name in self._folder.names() if name.endswith(".json")]
        numbers = [int(name.removesuffix(".json")) for name in file_names]
        return max((n for n in numbers if before is None or n < before), default=None)

    def last_record(self, before: int | None = None) -> dict:
        """Return the record at ``last_number``, or an empty dict if there is none."""
        number = self.last_number(before)
        return (
            {}
            if number is None
            else json.loads(self._folder.read_text(f"{number}.json"))
        )

    def add(self, number: int, record: dict) -> None:
        """Write a record under the given commit number, which must be unused."""
        self._folder.write_text(f"{number}.json", json.dumps(record))

    def append(self, record: dict) -> None:
        """Write a record under the next commit number."""
        self.add((self.last_number() or 0) + 1, record)


class VersionedTable:
    """Base class for versioned tables. Each commit maps part names to their data folders."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._log = CommitLog(spark, f"{path}/_commits")

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self._log.last_number()
        return last_batch_id is not None and last_batch_id >= batch_id

    def parts(self, before: int | None = None) -> dict[str, str]:
        """Return each part's folder from the latest commit, or the last one before a batch."""
        return self._log.last_record(before)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version of the table, or the version before the given batch."""
        return self._scan(self.parts(before).values(), self.schema)

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return single_row_df(self.spark).where(F.lit(False)).to(schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        writer = rows.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        return folder


class AppendTable(VersionedTable):
    """An append-only table."""

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append the rows unless the batch is already committed, and return its stored rows."""
        if not self.has(batch_id):
            self._log.add(
                batch_id,
                self.parts() | {str(batch_id): self._write(rows.to(self.schema))},
            )
        return self._scan([self.parts()[str(batch_id)]], self.schema)


class SnapshotTable(VersionedTable):
    """A table that each batch fully overwrites, suitable for aggregates and queues."""

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` unless the batch is already committed."""
        if not self.has(batch_id):
            self._log.add(batch_id, {"all": self._write(rows.to(self.schema))})


class PartitionedTable(VersionedTable):
    """A table in which a batch overwrites selected partitions without rewriting the others.

    The partition column holds non-null dates or integers, whose string values name the partitions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, column: str):
        super().__init__(spark, path, schema)
        self.column = column

    def read_partitions(
        self, partitions: Collection[str], before: int | None = None
    ) -> DataFrame:
        """Read the named partitions."""
        folders = [
            folder for name, folder in self.parts(before).items() if name in partitions
        ]
        return self._scan(folders, self.schema)

    def replace_partitions(
        self, batch_id: int, partitions: Collection[str], rows: DataFrame
    ) -> None:
        """Drop ``partitions`` and overwrite those in ``rows``, unless the batch is committed."""
        if self.has(batch_id):
            return
        tagged_df = rows.to(self.schema).withColumn("part", F.col(self.column))
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        root = self._write(tagged_df.hint("rebalance", "part"), "part")
        written = {
            entry.removeprefix("part="): f"{root}/{entry}"
            for entry in Folder(self.spark, f"{self.path}/{root}").names()
            if entry.startswith("part=")
        }
        retained = {
            name: folder
            for name, folder in self.parts().items()
            if name not in partitions
        }
        self._log.add(batch_id, retained | written)


class KeyedTable(VersionedTable):
    """A merge-on-read table with a unique, non-null key that supports upserts and deletes.

    Each batch writes only a delta, which readers merge with the base (the first part). Once
    ``max_changes`` deltas accumulate, they are compacted into one, or into the base if they total
    at least a quarter of its size. Every part is sorted by the first key column and stores min/max
    statistics per file, so lookups skip files that cannot contain the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_changes: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._folder = Folder(spark, path)
        self._max_changes = max_changes
        metadata_fields = [
            StructField("_batch", LongType()),
            StructField("_deleted", BooleanType()),
        ]
        self._stored_schema = StructType(schema.fields + metadata_fields)

    def _stored(self, folders: Iterable[str]) -> DataFrame:
        return self._scan(folders, self._stored_schema)

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        """Return the latest row per key. Each window partition has at most one row per part."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_batch"))
        )
        return (
            stored_df.withColumn("_age", row_number)
            .where(F.col("_age") == 1)
            .drop("_age")
        )

    def _current(self, folders: Sequence[str]) -> DataFrame:
        base_df = self._stored(folders[:1])
        changes_df = self._stored(folders[1:])
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        return unchanged_df.unionByName(self._newest(changes_df)).where(
            ~F.col("_deleted")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version of the table, or the version before the given batch."""
        return self._current(list(self.parts(before).values())).select(
            self.schema.names
        )

    def _reach(self) -> tuple[Column, Column]:
        """Return the lower and upper bounds of a row's lookup range (integers or strings)."""
        return F.col(self.key[0]), F.col(self.key[0])

    def _write_sorted(self, rows: DataFrame) -> str:
        low, high = self._reach()
        sort_cols = [low, *self.key]
        folder = self._write(
            rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        )
        stats = (
            self._stored([folder])
            .groupBy("_metadata.file_name")
            .agg(F.min(low), F.max(high))
        )
        Folder(self.spark, f"{self.path}/{folder}").write_text(
            _RANGES, json.dumps(stats.collect())
        )
        return folder

    def _files_reaching(self, lookup_df: DataFrame, before: int | None) -> list[str]:
        """Return the files whose min/max range contains a value of the single-column ``lookup_df``.

        Values are bucketed by the range boundaries. A bucket's minimum is enough to select its
        files, so only the minimums are collected to the driver.
        """
        ranges = [
            (f"{folder}/{file}", low, high)
            for folder in self.parts(before).values()
            for file, low, high in json.loads(
                self._folder.read_text(f"{folder}/{_RANGES}")
            )
        ]
        if not ranges:
            return []
        boundaries = sorted({bound for _, *bounds in ranges for bound in bounds})
        bucket = search_sorted(lookup_df[0], boundaries, lookup_df.schema[0].dataType)
        bucket_mins_df = lookup_df.dropna().groupBy(bucket).agg(F.min(lookup_df[0]))
        mins = sorted(value for _, value in bucket_mins_df.collect())
        return [
            file
            for file, low, high in ranges
            if bisect_left(mins, low) < bisect(mins, high)
        ]

    def _live(self, stored_df: DataFrame) -> DataFrame:
        return (
            self._newest(stored_df).where(~F.col("_deleted")).select(self.schema.names)
        )

    def matching(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``, which must include at least the first key column."""
        stored_df = self._stored(self._files_reaching(keys.select(self.key[0]), before))
        return self._live(stored_df.join(keys, keys.columns, "left_semi"))

    def merge(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply ``upserts`` and ``deletes`` by key, unless the batch is already committed.

        Each key may appear at most once across both inputs.
        """
        if self.has(batch_id):
            return
        change_dfs = [upserts.withColumn("_deleted", F.lit(False))]
        if deletes is not None:
            change_dfs.append(deletes.withColumn("_deleted", F.lit(True)))
        rows = (
            union_by_name(change_dfs)
            .withColumn("_batch", F.lit(batch_id))
            .to(self._stored_schema)
        )
        self._log.add(
            batch_id,
            self._compacted_parts() | {str(batch_id): self._write_sorted(rows)},
        )

    def add_new(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Insert and return the rows whose keys did not exist before this batch."""
        existing_df = self.matching(rows.select(self.key), before=batch_id)
        self.merge(batch_id, rows.join(existing_df, self.key, "left_anti"))
        return self.upserts_of(batch_id)

    def upserts_of(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        stored_df = self._stored([self.parts(before=batch_id + 1)[str(batch_id)]])
        return stored_df.where(~F.col("_deleted")).select(self.schema.names)

    def _compacted_parts(self) -> dict[str, str]:
        parts = self.parts()
        if len(parts) <= self._max_changes:
            return parts
        base, *deltas = parts.values()
        if 4 * sum(map(self._folder.size, deltas)) >= self._folder.size(base):
            return {"base": self._write_sorted(self._current([base, *deltas]))}
        return {
            "base": base,
            "changes": self._write_sorted(self._newest(self._stored(deltas))),
        }


class IntervalTable(KeyedTable):
    """A keyed table whose rows are stored and looked up by the inclusive integer range from
    ``first_slot`` to ``last_slot``.

    An update or delete must cover every slot of the row it supersedes.
    """

    def _reach(self) -> tuple[Column, Column]:
        return F.col("first_slot"), F.col("last_slot")

    def matching(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that cover the ``slot`` of a ``keys`` row and match its other columns."""
        stored_df = self._stored(self._files_reaching(keys.select("slot"), before))
        exploded_df = stored_df.withColumn(
            "slot", F.explode(F.sequence(*self._reach()))
        )
        return self._live(exploded_df.join(keys, keys.columns, "left_semi"))
