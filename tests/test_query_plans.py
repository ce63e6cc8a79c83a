"""Tests for physical query plans: which data is scanned and which operators are avoided."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyshop.operators.distributions import density_curve
from tallyshop.operators.statistics import ColumnDistributions
from tallyshop.plans.catalog import JOBS
from tests.support import get_executed_plan


def scanned_columns(plan: str) -> set[frozenset[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return {frozenset(re.findall(r"(\w+)#", columns)) for columns in scans}


def test_monthly_revenue_prunes_columns_and_pushes_down_filters(wide_spark, small_shop):
    wide_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(JOBS["revenue_by_month"](wide_spark, small_shop))
    expected = [
        "order_id product_id",
        "id retail_price",
        "order_id user_id created_at",
        "id",
    ]
    assert scanned_columns(plan) == {frozenset(columns.split()) for columns in expected}
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(created_at\)", plan)


@pytest.mark.parametrize(
    "job", ["fact_order_items", "tag_event_users", "sales_join_losses"]
)
def test_unbounded_tables_are_never_broadcast(wide_spark, small_shop, job):
    assert "Broadcast" not in get_executed_plan(JOBS[job](wide_spark, small_shop))


@pytest.mark.parametrize(
    "job",
    ["cap_upper", "percent_repair", "rfm_scores", "density_curve", "shipping_distance"],
)
def test_global_aggregates_avoid_cross_joins_and_python_udfs(spark, small_shop, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_executed_plan(JOBS[job](spark, small_shop))
    )


def test_top_values_applies_group_limit_before_shuffle(wide_spark, small_shop):
    plan = get_executed_plan(JOBS["top_values"](wide_spark, small_shop))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_monthly_revenue_counts_orders_and_buyers_without_expand(
    wide_spark, small_shop
):
    assert "Expand" not in get_executed_plan(
        JOBS["revenue_by_month"](wide_spark, small_shop)
    )


def test_density_curve_aggregates_on_numeric_keys_in_single_scan(wide_spark):
    df = wide_spark.range(50).selectExpr("id", "sqrt(id) AS root")
    plan = get_executed_plan(density_curve(ColumnDistributions(df))).partition(
        "Initial Plan"
    )[0]
    assert not re.search(r"HashAggregate\(keys=\[column_name", plan)
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bvalue#", plan)) == 1


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written during the test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


@pytest.mark.parametrize(
    "job",
    ["star_schema_build", "sales_sanity_report", "histogram", "sales_profile_report"],
)
def test_order_items_are_joined_once(spark, small_shop, written, job):
    result_df = JOBS[job](spark, small_shop)
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in [*written, result_df]
    ]
    assert len(re.findall(r"Relation \[id#\d+L,order_id#", "".join(plans))) == 1


def test_scoring_writes_full_customer_table_once(spark, small_shop, written):
    JOBS["customer_segment_summary"](spark, small_shop)
    assert sum("total_items" in df.columns for df in written) == 1


def test_distribution_report_computes_value_counts_once_per_column(
    spark, small_shop, written
):
    summary_df = JOBS["distribution_report"](spark, small_shop)
    assert sum("order_item_id" in df.columns for df in written) == 1
    value_types = [dict(df.dtypes)["value"] for df in written if "_slice" in df.columns]
    assert sorted(value_types) == ["decimal(31,12)", "double"]
    assert not any("normal_qq" in file for file in summary_df.inputFiles())
