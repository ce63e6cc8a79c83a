"""Tests that key integrity checks distribute a large table's keys across tasks."""

import pytest

from tallyshop.operators import audit
from tallyshop.plans import audits
from tallyshop.plans.refresh import RefreshPipeline
from tallyshop.schemas import ForeignKey
from tests.support import assert_rows_equal, max_task_shuffle_read_rows, write_shop

UNITS = 20_000


@pytest.fixture
def largest_share(spark, tmp_path):
    """Run a job as if on four cores; return the largest fraction of inventory rows in one task."""
    inventory = [{"id": n, "product_id": n % 500} for n in range(UNITS)]
    data_dir = write_shop(
        tmp_path / "shop", products=[{"id": 1}], inventory_items=inventory
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return (
        lambda job: max_task_shuffle_read_rows(session, lambda: job(session, data_dir))
        / UNITS
    )


@pytest.fixture
def mixed_keys(spark):
    return {
        "codes": spark.createDataFrame(
            [("1", 1), ("01", 2), ("x", None)], "code string, id long"
        ),
        "things": spark.createDataFrame(
            [(1, "x"), (1, "+1"), (None, "1")], "id long, code string"
        ),
    }


def test_orphan_keys_distributes_rows_across_tasks(largest_share):
    assert largest_share(audits.orphan_keys) < 0.5


def test_orphan_counts_distributes_rows_across_tasks(largest_share):
    assert largest_share(lambda *args: audits.orphan_counts(*args).collect()) < 0.5


def test_count_orphans_compares_keys_in_their_native_type(mixed_keys):
    foreign_keys = [
        ForeignKey("things", "code", "codes"),
        ForeignKey("codes", "id", "things"),
    ]
    assert_rows_equal(
        audit.count_orphans(mixed_keys, foreign_keys),
        [("things.code", 1), ("codes.id", 2)],
    )


def test_raw_data_audit_distributes_rows_across_tasks(largest_share):
    assert largest_share(audits.raw_data_audit) < 0.5


def test_duplicate_keys_compares_keys_in_their_native_type(mixed_keys):
    assert_rows_equal(audit.duplicate_keys(mixed_keys), [("codes", 0), ("things", 2)])


def test_refresh_distributes_rows_across_tasks(largest_share, tmp_path):
    assert (
        largest_share(lambda *args: RefreshPipeline(*args, str(tmp_path / "out")).run())
        < 0.5
    )
