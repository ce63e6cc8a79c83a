"""Tests that hot keys are distributed across tasks."""

import pytest
from pyspark.sql import functions as F

from tallyshop.operators.profiling import duplicate_rows
from tallyshop.primitives.skew import (
    ROWS_PER_CHUNK,
    skew_aware_join,
    repeat_rows,
    with_group_aggregates,
)
from tests.support import assert_rows_equal, get_executed_plan


@pytest.fixture
def hot_rows(wide_spark):
    """Lower the AQE size thresholds and return a DataFrame where a third of rows share a key."""
    wide_spark.conf.set("spark.sql.shuffle.partitions", "24")
    wide_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    wide_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return wide_spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) key"
    )


def test_skew_aware_join_splits_hot_key_unlike_plain_join(hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(hot_rows.join(counts_df, "key"))
    assert "skew=true" in get_executed_plan(skew_aware_join(hot_rows, counts_df, "key"))


def test_hot_key_is_split_when_followed_by_aggregation_on_join_key(hot_rows):
    joined_df = skew_aware_join(hot_rows, hot_rows.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").sum("id", "count"))


@pytest.mark.parametrize("few_groups", [False, True])
def test_group_aggregates_are_added_to_every_row(spark, few_groups):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", 2)], "g string, x int")
    result_df = with_group_aggregates(df, ["g"], few_groups, top=F.max("x"))
    assert_rows_equal(result_df, [("a", 1, 5), ("a", 5, 5), ("b", 2, 2)])


def test_repeat_rows_numbers_copies_across_chunks(spark):
    counts = [None, -1, 0, 1, ROWS_PER_CHUNK, ROWS_PER_CHUNK + 1]
    repeated_df = repeat_rows(
        spark.createDataFrame(zip(counts), "n int"), F.col("n"), "copy"
    )
    assert_rows_equal(repeated_df, [(n, i + 1) for n in counts if n for i in range(n)])


def test_duplicates_of_one_row_are_spread_across_partitions(spark):
    duplicates_df = duplicate_rows(
        spark.range(200_001).select(F.lit("same").alias("x"))
    )
    partition_sizes = [
        row["count"]
        for row in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 40_000
