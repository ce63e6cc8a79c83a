"""Tests for the star schema and its data quality audits, using handcrafted rows."""

from decimal import Decimal

import pytest

from tallyshop.operators import audit, model, traffic
from tallyshop.plans import audits, modelling
from tallyshop.schemas import FACT_SCHEMA
from tallyshop.shop import Shop
from tallyshop.sources.csv_files import read_csv
from tests.support import (
    assert_rows_equal,
    at,
    make_table_df,
    collect_dicts,
    collect_tuples,
    write_shop,
)


@pytest.fixture
def folder(tmp_path):
    """Write two items: one ordered by an unknown user, one cancelled with no distribution center."""
    return write_shop(
        tmp_path / "shop",
        shop_users=[{"id": 2}],
        shop_orders=[
            {"order_id": 1, "user_id": 2, "status": "Cancelled"},
            {"order_id": 2, "user_id": 9},
        ],
        products=[{"id": 1, "cost": Decimal(20), "retail_price": Decimal(50)}],
        order_items=[
            {"id": n, "order_id": n, "user_id": n, "product_id": 1} for n in (1, 2)
        ],
    )


def test_gender_is_trimmed_only_for_blank_check(spark):
    labels = {"M": "Male", "female": "Female", " m ": " m ", "\t": "\t", "x": "x"}
    labels |= dict.fromkeys(["", "  ", None], "Unknown")
    users_df = model.dim_users(
        make_table_df(spark, "shop_users", *({"gender": g} for g in labels))
    )
    assert [row["gender"] for row in collect_dicts(users_df)] == list(labels.values())


def test_sales_view_uses_order_user_id_and_includes_cancelled_orders(spark, folder):
    columns = (
        "user_id",
        "status",
        "revenue",
        "gross_margin",
        "distribution_center_name",
    )
    assert_rows_equal(
        Shop(spark, folder).sales_view.select(*columns),
        [(2, "cancelled", 50, 30, None)],
    )


def test_build_publishes_views_exports_and_counts_and_can_be_rerun(
    spark, folder, tmp_path, odd_shop
):
    modelling.star_schema_build(spark, odd_shop, str(tmp_path))
    assert modelling.star_schema_build(spark, folder, str(tmp_path)).count() == 1
    views = Shop(spark, folder).star_schema
    assert [spark.sql(f"SELECT * FROM {name}").count() for name in views] == [
        1,
        1,
        0,
        2,
        1,
    ]
    exported_df = read_csv(spark, f"{tmp_path}/fact_order_items", FACT_SCHEMA)
    assert_rows_equal(exported_df, collect_tuples(Shop(spark, folder).fact))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/reconciliation.parquet"), [(2, 1)]
    )


def test_null_key_counts_as_duplicate(spark):
    keys_df = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    assert_rows_equal(audit.duplicate_keys({"keys": keys_df}), [("keys", 2)])


def test_order_with_multiple_timestamp_violations_counts_once(spark):
    day = {n: at(f"2023-01-0{n}") for n in range(1, 5)}
    two_violations = {
        "created_at": day[3],
        "shipped_at": day[2],
        "delivered_at": day[1],
    }
    returned_early = {
        "created_at": day[1],
        "returned_at": day[2],
        "delivered_at": day[4],
    }
    orders_df = make_table_df(spark, "shop_orders", two_violations, returned_early)
    assert_rows_equal(audit.invalid_time_logic(orders_df), [(1,)])


def test_orphans_are_quarantined_once_per_foreign_key_violation(
    spark, folder, tmp_path
):
    audits.orphan_keys(spark, folder, str(tmp_path))
    items_df = spark.read.parquet(f"{tmp_path}/quarantine/order_items.parquet")
    expected_violations = [
        (1, "user_id"),
        (1, "inventory_item_id"),
        (2, "inventory_item_id"),
    ]
    assert_rows_equal(items_df.select("id", "broken_column"), expected_violations)
    orders_df = spark.read.parquet(f"{tmp_path}/quarantine/shop_orders.parquet")
    assert_rows_equal(
        orders_df.select("order_id", "user_id", "broken_column"), [(2, 9, "user_id")]
    )


def test_duplicate_users_fan_out_events(spark):
    events_df = make_table_df(
        spark, "web_events", {"user_id": 1}, {"user_id": 9}, {"user_id": None}
    )
    tagged_df = traffic.tag_event_users(
        events_df, make_table_df(spark, "shop_users", {"id": 1}, {"id": 1})
    )
    expected = [
        (1, "registered"),
        (1, "registered"),
        (9, "anonymous"),
        (None, "anonymous"),
    ]
    assert_rows_equal(tagged_df.select("user_id", "user_type"), expected)
