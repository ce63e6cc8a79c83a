"""Compare distributed ranks, running sums and quantiles against local reference implementations."""

import itertools
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyshop.primitives.ordering import SortedPartitions, ordinal_rank
from tallyshop.primitives.quantiles import QUARTILES, Distribution, tukey_fences
from tests.support import assert_rows_equal, get_executed_plan

GROUPS = ["hot"] * 6 + ["a", "b", "", None]


@pytest.fixture
def rows():
    rng = random.Random(5)
    values = [rng.choice([1, 1, rng.randint(-50, 400)]) for _ in range(900)]
    return [(rng.choice(GROUPS), value, row_id) for row_id, value in enumerate(values)]


@pytest.fixture(params=["spark", "wide_spark"])
def table(request, rows):
    return request.getfixturevalue(request.param).createDataFrame(
        rows, "g string, x int, id int"
    )


def group_and_sort_rows(rows):
    return {
        group: sorted(row[1:] for row in rows if row[0] == group)
        for group in set(GROUPS)
    }


def test_global_rank_orders_by_value_then_key(table, rows):
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    expected = [
        (*row, rank, len(rows)) for rank, row in enumerate(sorted_rows, start=1)
    ]
    assert_rows_equal(ordinal_rank(table, "rank", [F.desc("x"), "id"]), expected)


def test_global_rank_plan_has_no_window(table):
    assert "Window" not in get_executed_plan(ordinal_rank(table, "rank", ["x", "id"]))


def test_rank_restarts_for_each_group_including_null(table, rows):
    expected = [
        (group, *row, rank, len(group_rows))
        for group, group_rows in group_and_sort_rows(rows).items()
        for rank, row in enumerate(group_rows, start=1)
    ]
    assert_rows_equal(ordinal_rank(table, "rank", ["x", "id"], by=["g"]), expected)


def test_running_sums_carry_across_partitions(table, rows):
    expected = [
        (group, *row, running_sum, sum(x for x, _ in group_rows))
        for group, group_rows in group_and_sort_rows(rows).items()
        for row, running_sum in zip(
            group_rows, itertools.accumulate(x for x, _ in group_rows)
        )
    ]
    assert_rows_equal(
        SortedPartitions(table, ["x", "id"], ["g"]).running_sums({"sum": F.col("x")}),
        expected,
    )


def test_preceding_max_carries_across_all_null_partitions(table, rows):
    expected = []
    for group, group_rows in group_and_sort_rows(rows).items():
        for index, row in enumerate(group_rows):
            preceding_marks = [
                row_id for _, row_id in group_rows[:index] if row_id % 40 == 0
            ]
            expected.append((group, *row, max(preceding_marks, default=None)))
    marked_df = table.withColumn("mark", F.expr("if(id % 40 = 0, id, NULL)"))
    result_df = SortedPartitions(marked_df, ["x", "id"], ["g"]).greatest_before(
        "mark", "greatest"
    )
    assert_rows_equal(result_df.drop("mark"), expected)


def test_quantiles_are_exact(table, rows):
    probabilities = [0, 0.01, 0.25, 0.5, 0.7, 0.75, 0.875, 0.99, 1]
    expected = [
        (
            group,
            len(group_rows),
            *np.quantile([x for x, _ in group_rows], probabilities).tolist(),
        )
        for group, group_rows in group_and_sort_rows(rows).items()
    ]
    distribution = Distribution(
        table.withColumn("x", F.col("x").cast("double")), "x", ["g"]
    )
    assert_rows_equal(
        distribution.quantiles({f"q{n}": p for n, p in enumerate(probabilities)}),
        expected,
    )


def test_quantile_interpolates_across_partition_boundary(wide_spark):
    distribution = Distribution(wide_spark.range(4).selectExpr("double(id) AS x"), "x")
    assert_rows_equal(distribution.quantiles({"median": 0.5}), [(4, 1.5)])


def test_weighted_decimals_give_exact_tukey_fences(spark):
    rows = [(Decimal("10.1"), 2), (Decimal("20.1"), 2), (None, 9)]
    distribution = Distribution(
        spark.createDataFrame(rows, "x decimal(28, 12), w int"), "x", weight="w"
    )
    bounds_df = (
        distribution.quantiles(QUARTILES)
        .withColumns(tukey_fences())
        .select("lower_bound", "upper_bound")
    )
    assert_rows_equal(bounds_df, [(Decimal("-4.9"), Decimal("35.1"))])
