"""Joins and row generators that stay parallel on heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.primitives.frames import alias_columns, global_aggregates
from tallyshop.session import get_shuffle_partitions
from tallyshop.workspace import materialize

ROWS_PER_CHUNK = 4096


def skew_aware_join(
    df: DataFrame, aggregated_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table that was just aggregated or deduplicated by the join key.

    Adaptive query execution splits a hot key across tasks only if both sides of the join come
    directly from a shuffle. An aggregate is already partitioned by its key, so Spark would skip
    that shuffle and process the hot key in one task. Recomputing the key makes Spark discard the
    known partitioning. If ``aggregated_df`` turns out to be small, it is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        aggregated_df.withColumn(keys[0], F.greatest(keys[0], keys[0])), keys, how
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], few_groups: bool = False, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window's shuffle of each group to one task.

    If ``by`` is empty, the aggregates cover the whole table. Keys must not be null. ``df`` is read
    twice, so materialize it first if it is expensive. With ``few_groups``, the aggregates are
    materialized before the join, so Spark knows their size in time to avoid shuffling ``df``.
    """
    if not by:
        overall = global_aggregates(df, **aggregates)
        return df.withColumns({name: overall[name] for name in aggregates})
    aggregated_df = df.groupBy(*by).agg(*alias_columns(**aggregates))
    return (
        df.join(materialize(aggregated_df), list(by))
        if few_groups
        else skew_aware_join(df, aggregated_df, by)
    )


def repeat_rows(
    df: DataFrame, repeat_count: Column, index_col: str, is_reused: bool = False
) -> DataFrame:
    """Repeat each row ``repeat_count`` times, numbering the copies from 1 in ``index_col``.

    The count is first split into chunks, which are repartitioned so that a row with billions of
    copies is not exploded by a single task. Set ``is_reused`` to materialize the repartitioned
    chunks, which take less space than the exploded rows.
    """
    counted = df.withColumn("_times", repeat_count.cast("long")).where(
        F.col("_times") > 0
    )
    chunk_starts = F.sequence(F.lit(1).cast("long"), "_times", F.lit(ROWS_PER_CHUNK))
    chunks = counted.withColumn("_start", F.explode(chunk_starts))
    chunk_end = F.least(F.col("_start") + (ROWS_PER_CHUNK - 1), F.col("_times"))
    repartitioned = chunks.repartition(get_shuffle_partitions(df.sparkSession))
    if is_reused:
        repartitioned = materialize(repartitioned)
    return repartitioned.withColumn(
        index_col, F.explode(F.sequence("_start", chunk_end))
    ).drop("_times", "_start")
