"""Test the shard lookup table's balance and stability, shard assignment and partitioned writes."""

from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyshop.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples


def test_shards_differ_by_at_most_one_slot():
    assert set(Counter(ShardTable.numbered(64).owners).values()) == {1024, 1025}


def test_slot_assignment_is_independent_of_shard_order():
    assert (
        ShardTable(["b", "a", "c"], 101).owners
        == ShardTable(["a", "b", "c"], 101).owners
    )


def test_adding_shard_causes_near_minimal_slot_reassignment():
    before = ShardTable.numbered(20)
    after = ShardTable.numbered(21)
    num_reassigned = sum(old != new for old, new in zip(before.owners, after.owners))
    assert num_reassigned < 1.1 * after.slots / 21


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), (["a", "a"], 7), (["a"], 9), ([*"abc"], 2)]
)
def test_rejects_invalid_shard_table(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_assigns_shards_by_key_hash_without_shuffle(wide_spark):
    table = ShardTable.numbered(5, 503)
    sharded_df = assign_shards(wide_spark.range(300), table, key="id")
    slots = [xxhash.xxh64_digest(str(key).encode(), seed=42) for key in range(300)]
    slots = [int.from_bytes(digest, signed=True) % 503 for digest in slots]
    assert_rows_equal(
        sharded_df, [(key, slot, table.owners[slot]) for key, slot in enumerate(slots)]
    )
    assert "hashpartitioning" not in get_executed_plan(sharded_df)


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS, doc_id=[None, None, 1, 1, *range(6)])
    conflicting_df = docs.withColumns({"shard": F.lit(0), "slot": F.lit("own")})
    written_df = write_shards(
        conflicting_df, ShardTable.numbered(3, 101), str(tmp_path), "docs"
    )
    assert_rows_equal(written_df.select(docs.columns), collect_tuples(docs))
    assert written_df.select("doc_id", "shard").distinct().count() == 7
    partition_dirs = {path.name for path in tmp_path.glob("docs.parquet/shard=*")}
    assert partition_dirs == {
        f"shard={shard}" for (shard,) in collect_tuples(written_df.select("shard"))
    }
