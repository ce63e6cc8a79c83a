"""A task groups a bounded number of rows, however the files are laid out."""

import pytest

from tallyshop.operators import audit, model
from tallyshop.plans import audits
from tallyshop.plans.refresh import RefreshPipeline
from tests.support import (
    assert_matches_sql,
    at,
    max_task_shuffle_read_rows,
    get_reference_sql,
    collect_task_metrics,
    write_shop,
)

CHUNK_SIZE = 1_000


@pytest.fixture(scope="module")
def packed_shop(tmp_path_factory) -> str:
    """A shop with five portions of stock in one row group, with repeats, orphans and nulls."""
    stock = [
        {"id": n // 10 * 9 + n % 10, "product_id": n % 3 or None}
        for n in range(5 * CHUNK_SIZE)
    ]
    folder = tmp_path_factory.mktemp("packed_shop")
    return write_shop(folder, products=[{"id": 1}], inventory_items=stock)


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory) -> str:
    """A shop with four portions of sales, each with an order and a buyer of its own."""
    ids, day = range(4 * CHUNK_SIZE), at("2023-04-05")
    return write_shop(
        tmp_path_factory.mktemp("busy_shop"),
        products=[{"id": n, "cost": 1, "retail_price": 2 + n % 7} for n in ids],
        shop_users=[{"id": n} for n in ids],
        shop_orders=[{"order_id": n, "user_id": n, "created_at": day} for n in ids],
        order_items=[{"id": n, "order_id": n, "product_id": n} for n in ids],
    )


def max_task_shuffle_write_rows(spark, action) -> int:
    return max(
        task.shuffleWriteMetrics().recordsWritten()
        for task in collect_task_metrics(spark, action)
    )


@pytest.mark.parametrize("job", [audits.orphan_counts, audits.duplicate_keys])
def test_the_keys_of_a_large_row_group_are_shared_out(
    spark, packed_shop, monkeypatch, job
):
    monkeypatch.setattr(audit, "KEYS_PER_TASK", CHUNK_SIZE)

    def run() -> None:
        assert_matches_sql(
            job(spark, packed_shop), get_reference_sql(job.__name__), packed_shop
        )

    assert max_task_shuffle_write_rows(spark, run) <= CHUNK_SIZE


def test_a_refresh_joins_and_groups_sales_in_portions(
    spark, busy_shop, monkeypatch, tmp_path
):
    monkeypatch.setattr(audit, "KEYS_PER_TASK", CHUNK_SIZE)
    monkeypatch.setattr(model, "SALES_PER_TASK", CHUNK_SIZE)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    # As in a large shop, only the distribution centers are small enough to broadcast.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    refresh = RefreshPipeline(session, busy_shop, str(tmp_path))
    # A task of a join gets about one portion from each side.
    assert max_task_shuffle_read_rows(session, refresh.run) <= 2.5 * CHUNK_SIZE
    assert_matches_sql(
        refresh.receipt(), get_reference_sql("end_to_end_refresh"), busy_shop
    )
