"""Tests for streaming job results between micro-batches, with input files added manually."""

import itertools

import pytest

from tallyshop.shop import Shop
from tallyshop.streaming.csv_ingest import CsvIngest
from tallyshop.streaming.fact_join import FactJoin
from tallyshop.streaming.job import read_table_stream
from tallyshop.streaming.sales import CustomerTotals
from tallyshop.streaming.traffic import HourlyTraffic, UserVisits
from tests.support import assert_rows_equal, at, write_rows, write_shop


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds input files, runs a new job instance and returns its result."""
    static_shop_dir = write_shop(
        tmp_path / "shop",
        shop_users=[{"id": 1}, {"id": 1}],
        products=[{"id": 1, "retail_price": 10}],
        shop_orders=[{"order_id": 1, "user_id": 1}] * 2,
    )
    file_counter = itertools.count()

    def run_job(job_class, every=None, **rows_by_table):
        for name in job_class.inputs:
            (tmp_path / name).mkdir(exist_ok=True)
        for name, rows in rows_by_table.items():
            write_rows(tmp_path / name / f"{next(file_counter)}.parquet", name, rows)
        job = job_class(Shop(spark, static_shop_dir), str(tmp_path / "job"))
        streams = [
            read_table_stream(spark, str(tmp_path / name), name) for name in job.inputs
        ]
        query = job.start(*streams, every=every)
        query.processAllAvailable()
        query.stop()
        return job.result()

    return run_job


def make_event(event_id, timestamp):
    return {"id": event_id, "user_id": 1, "created_at": at(timestamp)}


def test_fact_join_matches_items_arriving_before_and_after_their_order(deliver):
    first_item, second_item = (
        {"id": n, "order_id": 7, "product_id": 1} for n in (1, 2)
    )
    order = {"order_id": 7, "status": "Shipped"}
    assert deliver(FactJoin, order_items=[first_item]).isEmpty()
    assert deliver(FactJoin, shop_orders=[order, order]).count() == 1
    fact_df = deliver(FactJoin, order_items=[first_item, second_item])
    assert_rows_equal(
        fact_df.select("order_item_id", "status"), [(1, "shipped"), (2, "shipped")]
    )


def test_order_split_across_batches_is_counted_once(deliver):
    first_item, second_item = (
        {"id": n, "order_id": 1, "product_id": 1} for n in (1, 2)
    )
    deliver(CustomerTotals, order_items=[first_item])
    totals_df = deliver(
        CustomerTotals, order_items=[first_item, second_item, second_item]
    )
    assert_rows_equal(totals_df, [(1, None, None, 1, 20.0, 2, 0)])


def test_late_event_merges_two_visits(deliver):
    start = "2023-01-01 10:00"
    end = "2023-01-01 11:00"
    assert (
        deliver(
            UserVisits, web_events=[make_event(1, start), make_event(2, end)]
        ).count()
        == 2
    )
    visits_df = deliver(
        UserVisits, web_events=[make_event(3, "2023-01-01 10:30"), make_event(1, start)]
    )
    assert_rows_equal(visits_df, [(1, at(start), at(end), 3, 0)])


def test_running_job_counts_event_arriving_years_late(deliver):
    deliver(HourlyTraffic, web_events=[make_event(1, "2024-01-01 10:59")])
    hourly_df = deliver(
        HourlyTraffic, every="1 second", web_events=[make_event(2, "2020-01-01 10:00")]
    )
    expected = [
        (at(f"{year}-01-01 10:00"), "registered", 1, 0, 0) for year in (2020, 2024)
    ]
    assert_rows_equal(hourly_df, expected)


def test_csv_ingest_deduplicates_redelivered_lines(deliver):
    first_line, second_line = (
        {"line_id": n, "file_name": "a.csv", "line_text": "," * 37} for n in (1, 2)
    )
    deliver(CsvIngest, sales_csv_lines=[first_line, first_line])
    file_stats_df = deliver(CsvIngest, sales_csv_lines=[first_line, second_line])
    assert_rows_equal(file_stats_df, [("a.csv", 2, 2, 0, 2, 0, 0.0)])
