"""Tests for product pairs and category sets, including brute-force checks and very large baskets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyshop.operators import baskets as basket_operators
from tallyshop.operators.baskets import (
    find_cross_sell_pairs,
    find_frequent_category_sets,
)
from tests.support import assert_rows_equal


def make_sales_df(spark, baskets, item_ddl="product_id long"):
    rows = [
        (order_id, item) for order_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, f"order_id long, {item_ddl}")


@pytest.mark.parametrize(
    ("min_orders", "small_basket"), [(3, 4), (3, 0), (1, 4), (5, 2)]
)
def test_pair_counts_match_brute_force_with_large_baskets(
    spark, monkeypatch, min_orders, small_basket
):
    monkeypatch.setattr(basket_operators, "BLOCK_PRODUCTS", 5)
    rng = random.Random(8)
    baskets = [
        rng.choices(range(40), k=rng.choice([1, 2, 3, 4, 9, 30])) for _ in range(40)
    ]
    baskets += [[0, *rng.choices(range(30, 200), k=15)] for _ in range(40)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    pairs_df = find_cross_sell_pairs(
        make_sales_df(spark, baskets), min_orders, small_basket
    )
    assert_rows_equal(
        pairs_df.select("product_a", "product_b", "orders_both"),
        [(*pair, count) for pair, count in counts.items() if count >= min_orders],
    )


def test_avoids_pair_explosion_for_very_large_baskets(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "-1 - id % 2 AS order_id", "id div 2 AS product_id"
    )
    pairs_df = find_cross_sell_pairs(
        large_baskets_df.union(make_sales_df(spark, [[1, 2], [1]]))
    )
    assert_rows_equal(pairs_df, [(1, 2, 3, 4, 3, 0.75, 1.0, 1.0)])


def test_avoids_pair_explosion_for_many_large_baskets_with_no_shared_pairs(spark):
    row = "id div 400"
    column = "400 + id % 400"
    diagonal = "800 + (id div 400 + id) % 400"
    order_id_expr = f"explode(array({row}, {column}, {diagonal})) AS order_id"
    grid_df = spark.range(400 * 400).selectExpr(order_id_expr, "id AS product_id")
    assert find_cross_sell_pairs(grid_df).isEmpty()


def test_min_support_is_inclusive(spark):
    baskets = [["b", "a", "a"]] * 5 + [["a", "c"]] * 4 + [["rare"], [None]]
    itemsets_df = find_frequent_category_sets(
        make_sales_df(spark, baskets, "product_category string")
    )
    assert_rows_equal(
        itemsets_df, [(["a"], 1, 9, 0.9), (["b"], 1, 5, 0.5), (["a", "b"], 2, 5, 0.5)]
    )


def test_min_support_scales_with_basket_count(spark):
    sales_df = make_sales_df(
        spark, [["a"]] * 7 + [["b"]] * 6, "product_category string"
    )
    assert_rows_equal(
        find_frequent_category_sets(sales_df, one_in=2), [(["a"], 1, 7, 7 / 13)]
    )
