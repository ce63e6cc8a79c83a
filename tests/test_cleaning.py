"""Tests for the cleaning and filtering operators, using synthetic rows and invalid values."""

import math
from datetime import date

import pytest

from tallyshop.operators import cleaning
from tests.support import assert_rows_equal, at, collect_tuples


def make_double_df(spark, *values):
    return spark.createDataFrame(zip(values), "x double")


def collect_column(df, column="x"):
    return [value for (value,) in collect_tuples(df.select(column))]


def test_casts_return_null_for_invalid_strings_and_skip_missing_columns(spark):
    rows = [("2023-01-01 10:00:00+00:00", "1.5", 3), ("junk", "NaN", 4)]
    df = spark.createDataFrame(rows, "time string, amount string, count int")
    converted_df = cleaning.to_numeric(
        cleaning.to_datetime(df, ["time", "gone"]), ["amount", "count"]
    )
    assert collect_tuples(converted_df) == [
        (at("2023-01-01 10:00"), 1.5, 3.0),
        (None, None, 4.0),
    ]


def test_fill_missing_replaces_nulls_but_not_empty_strings(spark):
    brands_df = spark.createDataFrame([(None,), ("",)], "product_brand string")
    assert collect_tuples(cleaning.fill_missing(brands_df)) == [("Unbranded",), ("",)]


def test_drop_missing_treats_nan_as_null(spark):
    assert collect_column(
        cleaning.drop_missing(make_double_df(spark, 1.0, None, math.nan), ["x"])
    ) == [1.0]


def test_derives_is_returned_from_status_only_when_column_is_missing(spark):
    status_df = spark.createDataFrame(
        zip(["RETURNED", " returned", None]), "status string"
    )
    assert collect_column(cleaning.derive_is_returned(status_df), "is_returned") == [
        1,
        0,
        0,
    ]
    flagged_df = status_df.selectExpr("status", "0 AS is_returned")
    assert cleaning.derive_is_returned(flagged_df) is flagged_df


@pytest.mark.parametrize(
    ("name", "start", "end", "months"),
    [
        ("x", date(2023, 1, 15), date(2023, 3, 1), [2, 3]),
        ("x", date(2023, 1, 15), None, [1, 2, 3]),
        ("x", None, date(2023, 1, 15), [1, 2, 3]),
        ("absent", date(2023, 1, 15), date(2023, 3, 1), [1, 2, 3]),
    ],
)
def test_date_filter_applies_only_with_column_and_both_bounds(
    spark, name, start, end, months
):
    df = spark.createDataFrame(
        [(date(2023, month, 1),) for month in (1, 2, 3)], "x date"
    )
    assert [
        day.month for day in collect_column(cleaning.filter_date(df, name, start, end))
    ] == months


def test_min_volume_threshold_is_inclusive(spark):
    report_df = spark.createDataFrame([(199,), (200,)], "total_items long")
    assert collect_tuples(cleaning.filter_min_volume(report_df)) == [(200,)]


@pytest.mark.parametrize(
    ("given", "repaired"),
    [
        ([0.1, 0.2, 0.5, None], [10, 20, 50, None]),
        ([0.1, 0.2, None], [0.1, 0.2, None]),
        ([0.5] * 7 + [2.0] * 3, [0.5] * 7 + [2.0] * 3),
        ([0.0, 0.5, 1.0, 2.0], [0, 50, 100, None]),
        ([-5.0, 50.0, 100.0, 150.0, math.nan], [None, 50, 100, None, None]),
        ([None, None], [None, None]),
    ],
)
def test_normalize_percentages_applies_one_scale_per_column(spark, given, repaired):
    assert (
        collect_column(
            cleaning.normalize_percentages(make_double_df(spark, *given), {"x": None})
        )
        == repaired
    )


def test_missing_percentage_column_uses_fallback_or_null(spark):
    normalized_df = cleaning.normalize_percentages(
        make_double_df(spark, 0.25), {"a": "x", "b": "absent"}
    )
    assert collect_tuples(normalized_df) == [(0.25, 25.0, None)]


def test_round_for_bi_rounds_the_scaled_double(spark):
    rounded_df = cleaning.round_for_bi(
        make_double_df(spark, 0.125, 1.015, 2.345, 0.575, None), {"x": 2}
    )
    assert collect_column(rounded_df) == [0.12, 1.01, 2.35, 0.57, None]


def test_cap_upper_preserves_nulls_and_values_below_cap(spark):
    capped_df = cleaning.cap_upper(
        make_double_df(spark, -5.0, 0.0, 100.0, None), ["x"], probability=0.75
    )
    assert_rows_equal(
        capped_df, [(-5.0, -5.0), (0.0, 0.0), (100.0, 50.0), (None, None)]
    )
