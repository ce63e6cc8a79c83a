"""Helpers for intermediate tables, default output folders and concurrent Spark actions.

Everything is stored under ``spark.checkpoint.dir``, which is shared by all nodes, so intermediate
results survive executor loss.
"""

from __future__ import annotations

import functools
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyshop.folders import Folder
from tallyshop.session import temporary_settings

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Concurrent file writers let a task skip sorting its rows by the partition columns.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyshop-"))
    return sc.getCheckpointDir()


@functools.cache
def _create_scratch_folder(spark: SparkSession, shared: str) -> Folder:
    return Folder(spark, shared).new_temporary_child("tallyshop-scratch")


def _get_scratch_folder(spark: SparkSession) -> Folder:
    """Return this session's scratch folder, which is deleted when the application exits."""
    return _create_scratch_folder(spark, get_shared_folder(spark))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path for temporary data that is deleted when the application exits."""
    return _get_scratch_folder(spark).unused_path(label)


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, job_name: str
) -> str:
    """Return ``output_folder`` if given, otherwise a unique path under the shared folder."""
    folder = (
        output_folder
        or f"{get_shared_folder(spark)}/tallyshop-output/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder.rstrip("/")


def _materialize_in(
    folder: Folder, df: DataFrame, rows_per_file: int | None = None
) -> DataFrame:
    path = folder.unused_path("table")
    write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    df.write.options(**write_options).parquet(path)
    return folder.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, avoids recomputation across consumers, and gives the planner
    accurate size statistics, so the result is broadcast only if it is actually small.
    """
    return _materialize_in(_get_scratch_folder(df.sparkSession), df, rows_per_file)


def materialize_partitioned(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Materialize ``df`` partitioned by ``partition_cols``, which should have low cardinality.

    Filters on these columns benefit from partition pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    with temporary_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        df.write.partitionBy(*partition_cols).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose tables are bound to ``spark`` and deleted on exit.

    Jobs that process many batches use this to keep their scratch space bounded.
    """
    with _get_scratch_folder(spark).staging() as folder:
        yield functools.partial(_materialize_in, folder)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> dict[Item, Result]:
    """Run a Spark action for each item concurrently, so small jobs make full use of the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
