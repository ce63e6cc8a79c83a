"""Tests for revenue trends, top brands and RFM scores, using hand-written rows."""

import random
from datetime import date
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tallyshop.operators import returns, revenue, rfm
from tallyshop.schemas import SALES_SCHEMA
from tests.support import assert_rows_equal, at, collect_tuples


def make_sales_df(spark, *rows):
    return spark.createDataFrame(list(rows), SALES_SCHEMA)


def test_trend_window_uses_rows_not_calendar_months(spark):
    amounts = {1: 100, 2: 200, 4: 0, 5: 40}
    rows = [
        (date(2023, month, 1), Decimal(amount)) for month, amount in amounts.items()
    ]
    trend_df = revenue.add_trend(
        spark.createDataFrame(rows, "order_month date, revenue decimal")
    )
    expected = [(None, None), (None, 100.0), (100.0, -100.0), (80.0, None)]
    assert collect_tuples(trend_df.select("revenue_ma3", "mom_growth_pct")) == expected


def test_mom_growth_uses_full_decimal_precision(spark):
    rows = [(date(2023, month, 1), month * Decimal("1e-12")) for month in (1, 2)]
    monthly_df = spark.createDataFrame(
        rows, "order_month date, revenue decimal(38, 12)"
    )
    assert_rows_equal(
        revenue.mom_revenue_growth(monthly_df), [(date(2023, 2, 1), 100.0)]
    )


def test_filters_sales_to_top_brands_by_item_count(spark):
    sales_df = make_sales_df(
        spark, *({"order_item_id": 1, "product_brand": brand} for brand in "bbaacdd")
    )
    assert_rows_equal(
        returns.filter_to_top_brands(sales_df, k=2).select("product_brand"), zip("aabb")
    )


def test_recency_counts_full_24_hour_periods(spark):
    timestamps = ["2023-01-01 23:00", "2023-01-02 01:00", "2023-01-01 01:00"]
    rows = [
        {"user_id": n, "order_created_at": at(ts)} for n, ts in enumerate(timestamps)
    ]
    rfm_df = rfm.rfm_base(make_sales_df(spark, *rows, {"user_id": 3}))
    assert_rows_equal(
        rfm_df.select("user_id", "recency"), [(0, 1), (1, 1), (2, 2), (3, None)]
    )


def test_sale_with_null_user_advances_snapshot_but_adds_no_customer(spark):
    sale_with_user = {"user_id": 1, "order_created_at": at("2023-01-01")}
    sales_df = make_sales_df(
        spark, sale_with_user, {"order_created_at": at("2023-01-11")}
    )
    assert_rows_equal(rfm.rfm_base(sales_df).select("user_id", "recency"), [(1, 11)])


def test_rank_quartiles_match_pandas_across_population_sizes(spark):
    sizes = range(2, 60)
    ranks_df = spark.createDataFrame(
        [(n, r + 1) for n in sizes for r in range(n)], "n long, r long"
    )
    expected = [
        (n, rank + 1, int(quartile) + 1)
        for n in sizes
        for rank, quartile in enumerate(pd.qcut(range(n), 4, labels=False))
    ]
    assert_rows_equal(
        ranks_df.withColumn("score", rfm.quartile_by_rank(F.col("r"), F.col("n"))),
        expected,
    )


def test_value_quartiles_match_pandas_and_score_nulls_lowest(spark):
    rng = random.Random(4)
    groups = {n: [rng.randrange(25) for _ in range(n)] for n in range(30, 38)}
    expected = [(30, None, 1)] + [
        (n, value, 4 - int(quartile))
        for n, values in groups.items()
        for value, quartile in zip(values, pd.qcut(values, 4, labels=False))
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "n int, days int")
    assert_rows_equal(rfm.quartile_by_value(df, "days", "score", by=["n"]), expected)


def test_segment_thresholds_are_seven_and_ten(spark):
    expected = [
        (6, "Low Value"),
        (7, "Mid Value"),
        (9, "Mid Value"),
        (10, "High Value"),
    ]
    scores_df = spark.createDataFrame([row[:1] for row in expected], "score int")
    assert_rows_equal(
        scores_df.withColumn("segment", rfm.rfm_segment(F.col("score"))), expected
    )
