"""Tests that approximate aggregations match the exact results within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tallyshop.operators.model import MONEY_COLUMNS
from tallyshop.operators.sketches import PERCENTILES
from tallyshop.plans import estimates
from tallyshop.plans.modelling_sql import SALES
from tallyshop.plans.profiles_sql import SALES_PROFILE_REPORT
from tests.support import collect_dicts, run_sql, collect_tuples


@pytest.fixture(params=["large_shop", "odd_shop", "empty_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


def sales(data_dir, *columns):
    return collect_tuples(
        run_sql(f"WITH {SALES} SELECT {', '.join(columns)} FROM sales", data_dir)
    )


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    groups = defaultdict(list)
    for category, *amounts in sales(folder, "product_category", *MONEY_COLUMNS):
        for column, amount in zip(MONEY_COLUMNS, amounts):
            for group in {category, None} if amount is not None else ():
                groups[group, column].append(float(amount))
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(estimates.approx_quantile_table(spark, folder))
    }
    assert len(actual) == len(groups) * len(PERCENTILES)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert (actual[*key, 0], actual[*key, 100]) == ((n, values[0]), (n, values[-1]))
        for percentile in PERCENTILES:
            min_rank = max(math.floor((percentile / 100 - 0.002) * n), 1)
            max_rank = min(math.ceil((percentile / 100 + 0.002) * n) + 1, n)
            assert (
                values[min_rank - 1]
                <= actual[*key, percentile][1]
                <= values[max_rank - 1]
            )


def test_distinct_counts_are_within_five_percent(spark, folder):
    actual = {
        column: counts
        for column, *counts in collect_tuples(
            estimates.approx_distinct_profile(spark, folder)
        )
    }
    for exact in collect_dicts(run_sql(SALES_PROFILE_REPORT, folder)):
        non_null, estimate = actual.pop(exact["column_name"])
        assert estimate <= non_null == exact["non_null"]
        assert is_within_tolerance(estimate, exact["distinct_values"])
    assert not actual


def test_rolling_buyers_are_within_five_percent(spark, folder):
    buyers = defaultdict(list)
    for category, month, user_id in sales(
        folder, "product_category", "order_month", "user_id"
    ):
        if category is not None and month is not None:
            buyers[category, month.year * 12 + month.month].append(user_id)
    actual = collect_tuples(estimates.approx_rolling_buyers(spark, folder))
    assert len(actual) == len(buyers)
    for category, month, item_count, *buyer_counts in actual:
        month_index = month.year * 12 + month.month
        assert item_count == len(buyers[category, month_index])
        for window_months, estimate in zip((1, 3, 12), buyer_counts):
            exact = set().union(
                *(buyers[category, month_index - lag] for lag in range(window_months))
            )
            assert is_within_tolerance(estimate, len(exact))


def test_reports_frequent_values_and_excludes_rare_values(spark, folder):
    actual = collect_tuples(estimates.approx_frequent_values(spark, folder))
    events = run_sql(
        "SELECT user_id, device_id, product_id, uri FROM web_events", folder
    )
    for name, values in events.to_pydict().items():
        exact_counts = Counter(str(value) for value in values if value is not None)
        total = exact_counts.total()
        reported = {
            value: (row_count, count)
            for column, value, row_count, count in actual
            if column == name
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, (non_null, estimate) in reported.items():
            assert non_null == total
            assert (
                exact_counts[value]
                >= 0.005 * total
                >= abs(estimate - exact_counts[value])
            )
