"""Tests that interrupted jobs produce correct results after a restart."""

import itertools

import pytest

from tallyshop.incremental.items import ItemStore, iter_weekly_batches
from tallyshop.incremental.monthly_mart import MonthlyMart
from tallyshop.plans import refresh
from tallyshop.plans.catalog import JOBS
from tallyshop.shop import Shop
from tallyshop.sources.versioned import CommitLog
from tallyshop.streaming import job as stream_job
from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_table_df,
    simulate_executor_loss,
    get_reference_sql,
    write_rows,
    write_shop,
)


@pytest.fixture(scope="module")
def shop_in_parts(tmp_path_factory) -> str:
    """Write each edge-case table as a directory of three Parquet files."""
    shop_dir = tmp_path_factory.mktemp("shop_in_parts")
    for name, rows in generate_edge_case_tables(seed=1).items():
        (shop_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            write_rows(
                shop_dir / f"{name}.parquet" / f"{part}.parquet", name, rows[part::3]
            )
    return str(shop_dir)


@pytest.mark.parametrize(
    ("job", "fatal_commits"),
    [
        ("order_items_upsert", {2, 3}),
        ("incremental_mart_refresh", {2, 4, 5, 10}),
        ("stream_sales_csv_ingest", {4, 6}),
        ("stream_revenue_by_month", {4, 5, 6}),
        ("stream_fact_join", {3, 4}),
        ("stream_category_returns", {1, 5, 6}),
        ("stream_customer_rfm", {3, 4}),
        ("stream_event_traffic", {2}),
        ("stream_user_visits", {2}),
    ],
)
def test_crash_after_commit_does_not_lose_or_duplicate_data(
    spark, odd_shop, shop_in_parts, tmp_path, monkeypatch, job, fatal_commits
):
    original_add = CommitLog.add
    commit_counter = itertools.count(1)

    def add_and_crash(log, batch_id, record):
        original_add(log, batch_id, record)
        if next(commit_counter) in fatal_commits:
            raise RuntimeError("staged crash")

    monkeypatch.setattr(CommitLog, "add", add_and_crash)
    monkeypatch.setattr(stream_job, "FILES_PER_BATCH", 1)
    for _ in fatal_commits:
        with pytest.raises(Exception, match="staged crash"):
            JOBS[job](spark, shop_in_parts, str(tmp_path))
    assert_matches_sql(
        JOBS[job](spark, shop_in_parts, str(tmp_path)), get_reference_sql(job), odd_shop
    )


@pytest.mark.parametrize(
    "job", ["rfm_scores", "order_attribution", "identity_stitching"]
)
def test_result_is_recomputed_after_executor_loss(wide_spark, odd_shop, job):
    result_df = JOBS[job](wide_spark, odd_shop)
    result_df.collect()
    simulate_executor_loss(wide_spark)
    assert_matches_sql(result_df, get_reference_sql(job), odd_shop)


def change(update_id, change_type, changed, received="2025-01-06", **fields):
    timestamps = {"changed_at": at(changed), "received_at": at(received)}
    return {
        "update_id": update_id,
        "item_id": 1,
        "change_type": change_type,
        **timestamps,
        **fields,
    }


def test_only_newer_upsert_restores_deleted_item(spark, tmp_path):
    store = ItemStore(spark, str(tmp_path))
    store.load(make_table_df(spark, "order_items", {"id": 1}, {"id": 1}))
    steps = [
        (change(5, "delete", "2025-01-03"), []),
        (change(9, "upsert", "2025-01-02", status="older"), []),
        (change(4, "upsert", "2025-01-03", status="lower id"), []),
        (change(6, "upsert", "2025-01-03", status="newer"), [("newer",)]),
    ]
    for batch_id, (update, expected_statuses) in enumerate(steps):
        store.apply(batch_id, make_table_df(spark, "order_item_updates", update))
        assert_rows_equal(store.read().select("status"), expected_statuses)


def test_week_with_new_updates_becomes_new_batch(spark, tmp_path):
    days = ["2024-12-29", "2025-01-05 23:59:59.999999", "2025-01-06", "2025-01-01"]
    change_log = [change(n, "upsert", day, received=day) for n, day in enumerate(days)]

    def get_batch_sizes(rows):
        batches = iter_weekly_batches(
            make_table_df(spark, "order_item_updates", *rows), str(tmp_path)
        )
        return [(batch_id, updates_df.count()) for batch_id, updates_df in batches]

    assert get_batch_sizes(change_log[:3]) == [(1, 1), (2, 1), (3, 1)]
    assert get_batch_sizes(change_log) == [(3, 1), (4, 2)]


@pytest.mark.parametrize("job", ["order_items_upsert", "incremental_mart_refresh"])
def test_resume_after_change_log_grows_matches_fresh_run(spark, tmp_path, job):
    change_log = [
        change(
            n,
            "upsert",
            "2025-01-01",
            f"2025-01-{day:02}",
            item_id=n,
            order_id=1,
            product_id=1,
        )
        for n, day in enumerate([7, 14, 8, 14])
    ]
    order = {"order_id": 1, "user_id": 1, "created_at": at("2024-01-01")}
    static_tables = dict(
        shop_users=[{"id": 1}], products=[{"id": 1}], shop_orders=[order]
    )
    for length in (2, 4):
        shop_dir = write_shop(
            tmp_path / f"shop{length}",
            order_item_updates=change_log[:length],
            **static_tables,
        )
        assert_matches_sql(
            JOBS[job](spark, shop_dir, f"{tmp_path}/out"),
            get_reference_sql(job),
            shop_dir,
        )


def test_refresh_rewrites_only_months_with_changed_sales(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path / "shop",
        shop_users=[{"id": 1}],
        products=[{"id": 1, "retail_price": 10}],
        shop_orders=[
            {"order_id": n, "user_id": 1, "created_at": at(f"2023-0{n}-01")}
            for n in (1, 2, 3)
        ],
        order_items=[{"id": n, "order_id": n, "product_id": 1} for n in (1, 2, 3)],
    )
    mart = MonthlyMart(Shop(spark, shop_dir), str(tmp_path / "mart"))
    mart.build()
    february_partition = mart.sales.parts()["2023-02-01"]
    order_update = change(1, "upsert", "2025-01-01", order_id=3, product_id=1)
    shipping_update = change(
        2, "upsert", "2025-01-01", item_id=2, order_id=2, product_id=1
    )
    shipping_update["shipped_at"] = at("2025-01-01")
    mart.refresh(
        0, make_table_df(spark, "order_item_updates", order_update, shipping_update)
    )
    assert mart.sales.parts()["2023-02-01"] == february_partition
    metrics_df = mart.read().selectExpr(
        "month(order_month)", "revenue", "mom_growth_pct"
    )
    assert_rows_equal(metrics_df, [(2, 10.0, None), (3, 20.0, 100.0)])


def test_refresh_skips_completed_stages_and_reruns_failed_stage(
    spark, tmp_path, monkeypatch
):
    executed_stages = []

    def make_stage(number):
        def run(*_):
            executed_stages.append(number)
            if executed_stages == [1, 2, 3]:
                raise RuntimeError("staged crash")

        return run

    monkeypatch.setattr(
        refresh, "STAGES", [make_stage(number) for number in (1, 2, 3, 4)]
    )
    with pytest.raises(RuntimeError):
        refresh.RefreshPipeline(spark, "input", str(tmp_path)).run()
    refresh.RefreshPipeline(spark, "input", str(tmp_path)).run()
    refresh.RefreshPipeline(spark, "input", str(tmp_path)).run(stop_after=2)
    refresh.RefreshPipeline(spark, "other input", str(tmp_path)).run(stop_after=1)
    assert executed_stages == [1, 2, 3, 3, 4, 1, 2, 1]


def test_partial_export_is_not_treated_as_complete(spark, small_shop, tmp_path):
    refresh.RefreshPipeline(spark, small_shop, str(tmp_path)).run(stop_after=1)
    # Simulate an interrupted export with a truncated file.
    (tmp_path / "sales_view").mkdir()
    (tmp_path / "sales_view" / "part-0.csv").write_text("order_item_id,ord")
    resumed_pipeline = refresh.RefreshPipeline(spark, small_shop, str(tmp_path))
    resumed_pipeline.run()
    assert_matches_sql(
        resumed_pipeline.receipt(), get_reference_sql("end_to_end_refresh"), small_shop
    )
