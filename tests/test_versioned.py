"""Tests for versioned tables: atomic batches, replays and compaction."""

import random

import pytest

from tallyshop.schemas import ID, build_schema
from tallyshop.sources import versioned
from tallyshop.sources.versioned import (
    AppendTable,
    CommitLog,
    KeyedTable,
    PartitionedTable,
)
from tests.support import assert_rows_equal

SCHEMA = build_schema(key=ID, value=ID)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, SCHEMA).coalesce(1)


def test_commit_log_orders_records_numerically_and_rejects_overwrites(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for batch_id in (-1, 9, 10):
        log.add(batch_id, {"number": batch_id})
    assert (log.last_record(), log.last_record(before=9)) == (
        {"number": 10},
        {"number": -1},
    )
    with pytest.raises(FileExistsError):
        log.add(10, {})


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(0, rows((1, 1)))
    table.append(1, rows((2, 2)))
    assert_rows_equal(table.append(1, rows((2, 2))), [(2, 2)])
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])
    assert_rows_equal(table.read(before=1), [(1, 1)])


def test_failed_batch_is_not_visible_to_readers(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(0, rows((1, 1)))
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id < 7, 0, raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(1, failing_df)
    assert_rows_equal(table.read(), [(1, 1)])
    table.merge(1, rows((1, 2)))
    assert_rows_equal(table.read(), [(1, 2)])


def test_only_specified_partitions_are_replaced(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "key")
    table.replace_partitions(0, [], rows((1, 1), (2, 2), (3, 3)))
    original_partition = table.parts()["1"]
    table.replace_partitions(1, ["2", "3"], rows((2, 5), (4, 4)))
    assert_rows_equal(table.read(), [(1, 1), (2, 5), (4, 4)])
    assert table.parts()["1"] == original_partition


@pytest.mark.parametrize(
    "base_rows", [5, 20_000], ids=["into the base", "into one part"]
)
def test_compaction_preserves_table_contents(spark, tmp_path, rows, base_rows):
    rng = random.Random(6)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    expected = {key: key for key in range(base_rows)}
    table.merge(0, rows(*expected.items()))
    for batch_id in range(1, 7):
        *upsert_keys, delete_key = rng.sample(range(8), 3)
        table.merge(
            batch_id,
            rows(*((key, batch_id) for key in upsert_keys)),
            deletes=rows((delete_key, None)),
        )
        expected |= dict.fromkeys(upsert_keys, batch_id)
        expected.pop(delete_key, None)
        assert len(table.parts()) <= 3
    assert_rows_equal(table.read(), expected.items())
    keys_df = spark.range(8).toDF("key")
    assert_rows_equal(
        table.matching(keys_df), [row for row in expected.items() if row[0] < 8]
    )


def test_lookup_prunes_files_by_key(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 100)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(0, spark.range(3000).selectExpr("id * 7 % 3000 AS key", "0 AS value"))
    table.merge(1, rows((2999, 1)), deletes=rows((2998, None)))
    keys_df = rows(*((key, None) for key in (-5, 100, 199, 2998, 2999, None))).select(
        "key"
    )
    matched_df = table.matching(keys_df)
    assert_rows_equal(matched_df, [(100, 0), (199, 0), (2999, 1)])
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (3, 31)


def test_lookup_returns_intervals_covering_slot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 10)
    intervals_df = spark.range(100).selectExpr(
        "id", "id AS first_slot", "id + 1 AS last_slot"
    )
    table = versioned.IntervalTable(
        spark, str(tmp_path), intervals_df.schema.toNullable(), ["id"]
    )
    table.merge(0, intervals_df)
    table.merge(
        1,
        intervals_df.where("id = 3").replace(4, 60),
        deletes=intervals_df.where("id = 55"),
    )
    matched_df = table.matching(spark.range(55, 56).toDF("slot"))
    assert_rows_equal(matched_df, [(3, 3, 60), (54, 54, 55)])
    assert len(matched_df.inputFiles()) == 2
