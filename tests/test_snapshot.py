"""Tests that jobs return the same results from a sales snapshot without repeating its joins."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyshop.plans.catalog import JOBS, TOOLS
from tallyshop.shop import Shop
from tests.support import assert_matches_sql, get_executed_plan, get_reference_sql


@pytest.fixture(scope="module")
def snapshot(spark, odd_shop, tmp_path_factory):
    snapshot_dir = str(tmp_path_factory.mktemp("snapshot"))
    TOOLS["snapshot"](spark, odd_shop, snapshot_dir)
    return snapshot_dir


@pytest.mark.parametrize(
    "job", ["revenue_by_month", "order_attribution", "star_schema_build"]
)
def test_snapshot_results_match_reference_sql(spark, snapshot, odd_shop, job):
    assert_matches_sql(JOBS[job](spark, snapshot), get_reference_sql(job), odd_shop)


def test_month_filter_prunes_partitions_without_join(spark, snapshot):
    month_df = Shop(spark, snapshot).clean_sales.where(
        F.col("order_month") == date(2020, 1, 1)
    )
    plan = get_executed_plan(month_df.select("revenue"))
    assert "Join" not in plan
    assert "PartitionFilters: [isnotnull(order_month" in plan


def test_snapshot_is_empty_for_shop_without_sales(spark, empty_shop, tmp_path):
    assert Shop(spark, empty_shop).snapshot(str(tmp_path)).sales_view.isEmpty()
