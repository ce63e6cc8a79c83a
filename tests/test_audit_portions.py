"""Tests that key integrity checks scale by adding tasks, keeping rows per task bounded."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyshop.plans import audits
from tallyshop.plans.refresh import RefreshPipeline
from tallyshop.session import temporary_settings
from tallyshop.sources.tables import table_path
from tests.support import collect_task_metrics, write_shop

UNITS = 1_500_000
CHUNK_SIZE = 1_000_000


@pytest.fixture(scope="module")
def stocked_shop(tmp_path_factory) -> str:
    """Write a dataset with more inventory rows than the per-task limit, all for one product."""
    data_dir = write_shop(tmp_path_factory.mktemp("stocked_shop"), products=[{"id": 1}])
    inventory = {
        "id": range(UNITS),
        "product_id": pa.repeat(1, UNITS),
        "cost": pa.repeat(1.0, UNITS),
    }
    write_options = {
        "compression": "none",
        "use_dictionary": False,
        "row_group_size": 100_000,
    }
    pq.write_table(
        pa.table(inventory), table_path(data_dir, "inventory_items"), **write_options
    )
    return data_dir


@pytest.fixture
def busiest_task(spark, stocked_shop):
    """Run a job as if on one core; return the most shuffle records any task wrote or read."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")

    def get_max_shuffle_rows(job) -> int:
        tasks = collect_task_metrics(session, lambda: job(session, stocked_shop))
        rows_written = [task.shuffleWriteMetrics().recordsWritten() for task in tasks]
        return max(
            rows_written + [task.shuffleReadMetrics().recordsRead() for task in tasks]
        )

    return get_max_shuffle_rows


def test_temporary_settings_restores_config_after_failure(spark):
    session = spark.newSession()
    preset_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(preset_key, "3")
    with pytest.raises(RuntimeError), temporary_settings(
        session, {preset_key: "5", unset_key: "1m"}
    ):
        assert (session.conf.get(preset_key), session.conf.get(unset_key)) == (
            "5",
            "1m",
        )
        raise RuntimeError
    assert (session.conf.get(preset_key), session.conf.get(unset_key, None)) == (
        "3",
        None,
    )


def test_orphan_keys_limits_rows_per_task(busiest_task):
    assert busiest_task(audits.orphan_keys) <= CHUNK_SIZE


def test_orphan_counts_limits_rows_per_task(busiest_task):
    assert (
        busiest_task(lambda *args: audits.orphan_counts(*args).collect()) <= CHUNK_SIZE
    )


def test_raw_data_audit_limits_rows_per_task(busiest_task):
    assert busiest_task(audits.raw_data_audit) <= CHUNK_SIZE


def test_refresh_limits_rows_per_task(busiest_task, tmp_path):
    assert (
        busiest_task(lambda *args: RefreshPipeline(*args, str(tmp_path)).run())
        <= CHUNK_SIZE
    )
