"""Per-key time series operators that tolerate heavily skewed keys.

A window partitioned by key would sort a hot key's events in one task. These operators either use a
distributed sort or pre-aggregate to one row per time bucket, so the time range bounds the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshop.functions.times import time_bucket
from tallyshop.primitives.frames import union_by_name
from tallyshop.primitives.ordering import SortedPartitions

# Wider buckets combine more rows before the shuffle, but produce more false positives.
WINDOWS_PER_BUCKET = 5


def find_burst_candidate_keys(
    df: DataFrame, key: str, time_col: str, window: timedelta, rows: int
) -> DataFrame:
    """Return a cheap superset of the keys that have at least ``rows`` rows within one ``window``.

    Each row also counts in the bucket its window extends into, so every window is fully counted in
    at least one bucket.
    """
    bucket_size = window * WINDOWS_PER_BUCKET
    buckets = F.sequence(
        time_bucket(F.col(time_col), bucket_size),
        time_bucket(F.col(time_col) + window, bucket_size),
    )
    counts = (
        df.select(key, F.explode(buckets).alias("_slot")).groupBy(key, "_slot").count()
    )
    return counts.where(F.col("count") >= rows).select(key).distinct()


def sliding_sum(
    df: DataFrame,
    key: str,
    time_col: str,
    weight_col: str,
    window: timedelta,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the per-key sum of weights over the ``window`` ending at each row's time.

    ``df`` must have one row per key and time, and is read twice. The window includes its end but
    not its start: each weight is added to a running sum at its time and subtracted one window later.
    """
    additions = df.withColumn("_is_entry", F.lit(True))
    expirations = df.select(
        key,
        (F.col(time_col) + window).alias(time_col),
        (-F.col(weight_col)).alias(weight_col),
    )
    deltas = SortedPartitions(
        union_by_name([additions, expirations]), [time_col, "_is_entry"], by=[key]
    )
    return (
        deltas.running_sums({output_col: F.col(weight_col)})
        .where("_is_entry")
        .select(*df.columns, output_col)
    )


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, summing ``sum_cols``.

    Intervals that start in the same bucket of width ``max_gap`` always merge, so they are
    pre-aggregated before the window function runs.
    """
    aggregates = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(c).alias(c) for c in sum_cols),
    ]
    buckets = intervals.groupBy(key, time_bucket(F.col(start_col), max_gap)).agg(
        *aggregates
    )
    window_spec = Window.partitionBy(key).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_opens", F.col(start_col) > max_previous_end + max_gap)
        .withColumn("_run", F.count_if("_opens").over(window_spec))
        .groupBy(key, "_run")
        .agg(*aggregates)
        .drop("_run")
    )
