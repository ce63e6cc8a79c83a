"""Partition sizing by row count, for joins and high-cardinality aggregations.

Spark sizes tasks by compressed bytes. A key takes a few bytes at most in a file or shuffle but
about a hundred in a hash table, so the default input splits and shuffle partitions are too large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.session import get_shuffle_partitions, temporary_settings
from tallyshop.workspace import materialize

# The file open cost equals the maximum split size, so no task reads more than one file.
_SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "16m",
}


def sized_shuffle_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> AbstractContextManager[None]:
    """Return a context in which shuffles use at least ``row_count / rows_per_task`` partitions.

    AQE coalesces only very small partitions. ``repartition`` could also set the task count, but
    would send all rows with a hot or null key to a single task.
    """
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(row_count / rows_per_task)
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    }
    return temporary_settings(spark, settings)


@contextmanager
def in_portions(df: DataFrame, rows_per_task: int) -> Iterator[DataFrame]:
    """Yield ``df`` with scans and shuffles sized to ``rows_per_task`` for actions in the context.

    A task cannot read less than a Parquet row group, so if any partition has too many rows, the
    data is rewritten to smaller files. ``df`` is read twice, so materialize it first if it is
    expensive to compute.
    """
    spark = df.sparkSession
    with temporary_settings(spark, _SMALL_SPLITS):
        split_sizes = df.groupBy(F.spark_partition_id()).count()
        row_count, max_split_rows = (
            n or 0 for n in split_sizes.agg(F.sum("count"), F.max("count")).first()
        )
        if max_split_rows > rows_per_task:
            df = materialize(df, rows_per_file=rows_per_task)
        with sized_shuffle_partitions(spark, row_count, rows_per_task):
            yield df
