"""Hash-based sampling that is deterministic across reruns, task retries and repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.primitives.skew import with_group_aggregates

_HASH_BITS = 53


def lot(keys: Sequence[str], seed: int) -> Column:
    """Hash the key columns and seed to a deterministic pseudorandom value in [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 64 - _HASH_BITS)
        / 2**_HASH_BITS
    )


def prefilter_sample_candidates(
    df: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    seed: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``lot`` column and keep rows that may be among the ``sample_size`` lowest per group.

    Sampling by sorting all rows would gather ``sample_size`` rows from every task in one place.
    """
    with_counts = with_group_aggregates(
        df, by, few_groups=True, group_rows=F.count("*")
    )
    hashed = with_counts.withColumn("lot", lot(keys, seed))
    return hashed.where(F.col("lot") * F.col("group_rows") < 2 * sample_size + 30).drop(
        "group_rows"
    )
