"""End-to-end job tests on boundary values, with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from tallyshop.plans.catalog import JOBS, TOOLS
from tallyshop.shop import Shop
from tests.support import assert_rows_equal, at, collect_tuples, write_shop

TICK = timedelta(microseconds=1)


def make_shop(tmp_path, sales, **overrides):
    """Write a dataset with one order, item and product per ``(user, time, price)``, ids from 0."""
    indexed_sales = list(enumerate(sales))
    tables = {
        "shop_users": [
            {"id": user_id} for user_id in {user_id for user_id, _, _ in sales}
        ],
        "shop_orders": [
            {"order_id": n, "user_id": s[0], "created_at": s[1]}
            for n, s in indexed_sales
        ],
        "order_items": [
            {"id": n, "order_id": n, "product_id": n} for n, _ in indexed_sales
        ],
        "products": [
            {"id": n, "retail_price": s[2], "category": "Knits"}
            for n, s in indexed_sales
        ],
    }
    return write_shop(tmp_path / "shop", **tables | overrides)


def test_inventory_aging_uses_midnight_snapshot_and_exclusive_90_day_threshold(
    spark, tmp_path
):
    snapshot = at("2023-04-01")
    threshold = timedelta(days=90)
    in_stock = [
        (snapshot, None),
        (snapshot - threshold, snapshot + TICK),
        (snapshot - threshold - TICK, None),
    ]
    not_in_stock = [
        (snapshot + TICK, None),
        (snapshot - threshold, snapshot),
        (snapshot - TICK, snapshot - threshold),
    ]
    inventory = [
        {"id": n, "product_id": 1, "created_at": created_at, "sold_at": sold_at}
        for n, (created_at, sold_at) in enumerate(in_stock + not_in_stock)
    ]
    product = {"id": 1, "category": "Knits", "cost": 5}
    data_dir = write_shop(tmp_path, inventory_items=inventory * 2, products=[product])
    aging_df = JOBS["inventory_aging"](
        spark, data_dir, snapshot.date(), snapshot.date()
    )
    assert_rows_equal(aging_df, [("Knits", snapshot.date(), 3, 15.0, 60.0, 1)])


def test_net_revenue_excludes_sales_with_return_status_or_timestamp(spark, tmp_path):
    day = at("2023-01-05")
    item_states = [
        ("Complete", None),
        (" Returned", None),
        ("Complete", day),
        ("Cancelled", day),
    ]
    items = [
        {
            "id": n,
            "order_id": n,
            "product_id": n,
            "status": status,
            "returned_at": returned_at,
        }
        for n, (status, returned_at) in enumerate(item_states)
    ]
    data_dir = make_shop(
        tmp_path, [(1, day, price) for price in (1, 2, 4, 8)], order_items=items
    )
    expected = [(date(2023, 1, 1), 15.0, 8.0, 6.0, 1.0, 0.0, 1 / 15)]
    assert_rows_equal(JOBS["net_revenue_by_month"](spark, data_dir), expected)


def test_funnel_requires_steps_in_order_and_breaks_ties_by_id(spark, tmp_path):
    sessions = [
        "product CART purchase",
        "cart product purchase",
        "purchase product cart",
        "cart",
    ]
    steps = [
        (session_id, event_type)
        for session_id in sessions
        for event_type in session_id.split()
    ]
    events = [
        {
            "id": n,
            "session_id": session_id,
            "event_type": event_type,
            "created_at": at("2023-01-31 23:59:59"),
        }
        for n, (session_id, event_type) in enumerate(steps)
    ]
    funnel_df = JOBS["session_funnel"](
        spark, write_shop(tmp_path, web_events=events[::-1])
    )
    assert_rows_equal(
        funnel_df, [(date(2023, 1, 1), "anonymous", "Unknown", 4, 3, 2, 1, 0.25)]
    )


def test_attribution_lookback_window_is_720_hours_inclusive(spark, tmp_path):
    ordered_at = at("2023-03-31")
    lookback = timedelta(hours=720)
    event_times = [
        ordered_at - lookback,
        ordered_at,
        ordered_at - lookback - TICK,
        ordered_at + TICK,
    ]
    events = [
        {
            "id": user_id + id_offset,
            "user_id": user_id,
            "created_at": event_time,
            "traffic_source": "Email",
        }
        for user_id, event_time in enumerate(event_times)
        for id_offset in (10, 20)
    ]
    data_dir = make_shop(
        tmp_path, [(user_id, ordered_at, 1) for user_id in range(4)], web_events=events
    )
    attribution_df = JOBS["order_attribution"](spark, data_dir).select(
        "user_id", "event_id"
    )
    assert_rows_equal(attribution_df, [(0, 20), (1, 21), (2, None), (3, None)])


def test_cohorts_use_calendar_months_and_include_inactive_months(spark, tmp_path):
    february = at("2023-02-01")
    sales = [(1, february - TICK, 1), (2, at("2023-01-01"), 2), (1, february, 4)]
    data_dir = make_shop(tmp_path, [*sales, (3, at("2023-03-09"), 8)])
    cohorts_df = JOBS["cohort_retention"](spark, data_dir)
    january_rows = [(0, 2, 2, 1.0, 3.0), (1, 2, 1, 0.5, 4.0), (2, 2, 0, 0.0, 0.0)]
    march_row = (date(2023, 3, 1), 0, 1, 1, 1.0, 8.0)
    assert_rows_equal(
        cohorts_df, [*((date(2023, 1, 1), *row) for row in january_rows), march_row]
    )


def test_seasonal_index_requires_13_months_with_half_weighted_endpoints(
    spark, tmp_path
):
    sales = [
        (1, at("2022-01-01"), 12),
        (1, at("2022-07-01"), 30),
        (1, at("2023-01-31"), 24),
    ]
    seasonality_df = JOBS["category_seasonality"](spark, make_shop(tmp_path, sales))
    assert_rows_equal(seasonality_df, [("Knits", 7, 1, 30 / ((6 + 30 + 12) / 12))])


def test_order_at_year_boundary_counts_toward_next_migration_period(spark, tmp_path):
    cutoff = at("2024-01-01")
    data_dir = make_shop(tmp_path, [(1, cutoff - TICK, 5), (2, cutoff, 9)])
    # As the only buyer, user 1 has RFM scores 4, 1 and 1. In the next period, user 2 ties on
    # recency and ranks higher on frequency and monetary value.
    assert_rows_equal(
        JOBS["rfm_segment_migration"](spark, data_dir),
        [
            (date(2024, 1, 1), "New", "Low Value", 1, 5.0),
            (date(2025, 1, 1), "Low Value", "Low Value", 1, 0.0),
            (date(2025, 1, 1), "New", "High Value", 1, 9.0),
        ],
    )


def test_return_drivers_finds_no_association_for_equal_return_rates(spark, tmp_path):
    sales = [(n % 3, at(f"2023-0{1 + n // 3}-01"), 1) for n in range(9)]
    items = [
        {
            "id": n,
            "order_id": n,
            "product_id": n,
            "returned_at": None if n % 3 else sales[n][1],
        }
        for n in range(9)
    ]
    drivers_df = JOBS["return_drivers"](
        spark, make_shop(tmp_path, sales, order_items=items)
    )
    stats = {row[0]: row[1:] for row in collect_tuples(drivers_df)}
    assert stats["order_month"] == (9, 3, 0, 0, 0)
    assert stats["product_brand"] == (9, 1, None, None, None)
    assert stats["rfm_code"] == pytest.approx((9, 3, 9, 1, 0.75**0.5))


def test_item_history_adds_version_only_on_change_or_reinsert(spark, tmp_path):
    changes = [(1, "new"), (2, "lost"), (2, "sent"), (3, None), (4, None), (5, "sent")]
    updates = [
        {
            "update_id": n,
            "item_id": 1,
            "changed_at": at(f"2025-01-0{day}"),
            "status": status,
        }
        | {"change_type": "upsert" if status else "delete"}
        for n, (day, status) in enumerate(changes)
    ]
    items = [{"id": 1, "status": "new"}]
    data_dir = write_shop(
        tmp_path / "shop", order_items=items, order_item_updates=updates
    )
    history_df = JOBS["order_item_history"](spark, data_dir, str(tmp_path))
    versions_df = history_df.selectExpr(
        "version_no", "status", "day(valid_from)", "day(valid_to)"
    )
    assert_rows_equal(
        versions_df, [(1, "new", None, 2), (2, "sent", 2, 3), (3, "sent", 5, None)]
    )
    for as_of, statuses in {
        "2020-01-01": ["new"],
        "2025-01-02": ["sent"],
        "2025-01-03": [],
    }.items():
        items = TOOLS["items_as_of"](spark, str(tmp_path), as_of)
        assert_rows_equal(items.select("status"), zip(statuses))


def test_repair_reconciles_row_counts_and_is_idempotent(spark, odd_shop, tmp_path):
    summary_df = JOBS["raw_tables_repair"](spark, odd_shop, str(tmp_path))
    [(*_, quarantined_count, valid_count, _)] = collect_tuples(
        summary_df.where("table_name = 'order_items'")
    )
    shop = Shop(spark, str(tmp_path))
    assert shop.fact.count() == shop.sales_view.distinct().count() == valid_count > 0
    assert (
        spark.read.parquet(f"{tmp_path}/quarantined_order_items.parquet").count()
        == quarantined_count
    )
    rerun_df = JOBS["raw_tables_repair"](spark, str(tmp_path))
    assert_rows_equal(
        rerun_df.select("repeats_removed", "quarantined", "relabelled"), [(0, 0, 0)] * 7
    )
    with pytest.raises(ValueError):
        JOBS["raw_tables_repair"](spark, odd_shop, odd_shop)
