"""Market basket analysis: frequent product pairs and category itemsets."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double, ratio
from tallyshop.primitives.frames import (
    alias_columns,
    top_k_per_group,
    global_aggregates,
)
from tallyshop.primitives.skew import skew_aware_join, with_group_aggregates
from tallyshop.session import get_shuffle_partitions
from tallyshop.workspace import materialize

# Up to this basket size, enumerating all pairs is cheaper than pruning them.
SMALL_BASKET = 16
# Pair generation splits large baskets across tasks in blocks of about this many products.
BLOCK_PRODUCTS = 64


def _with_candidate_flag(
    prefix_lines: DataFrame, lines: DataFrame, min_orders: int, small_basket_size: int
) -> DataFrame:
    """Set ``has_prospects`` on large-basket lines whose product support is below the basket size.

    For these products, it is cheaper to count the other baskets in which they co-occur with another
    such product from this basket than to enumerate pairs. Two of them can form a frequent pair only
    if both counts reach ``min_orders - 1``. The flag is null for lines that are not checked.
    """
    needs_check = (F.col("size") > small_basket_size) & (
        F.col("support") < F.col("size")
    )
    lines_to_check = prefix_lines.where(needs_check).select("order_id", "product_id")
    occurrences = lines_to_check.join(
        lines.selectExpr("product_id", "order_id AS other"), "product_id"
    )
    overlaps = with_group_aggregates(
        occurrences, ["order_id", "other"], products=F.count("*")
    )
    # The join also matches each basket to itself, which counts as one of the shared baskets.
    candidate_flags = overlaps.groupBy("order_id", "product_id").agg(
        (F.count_if(F.col("products") > 1) >= min_orders).alias("has_prospects")
    )
    return prefix_lines.join(candidate_flags, ["order_id", "product_id"], "left")


def _generate_candidate_pairs(lines: DataFrame) -> DataFrame:
    """Generate the product pairs in each basket, except those pruned by ``has_prospects``.

    Lines flagged false pair only with unchecked (null) lines. All other lines pair with each other.
    """
    num_blocks = F.ceil(F.col("size") / BLOCK_PRODUCTS)
    is_pruned = F.col("is_apart")
    left_df = lines.select(
        "order_id",
        F.pmod(F.xxhash64("product_id"), num_blocks).alias("block"),
        F.expr("has_prospects IS FALSE").alias("is_apart"),
        F.col("product_id").alias("own"),
    )
    matching_flags = F.expr("IF(has_prospects, array(false), array(false, true))")
    right_df = (
        lines.where("has_prospects IS NOT FALSE")
        .withColumn("is_apart", F.explode(matching_flags))
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select("order_id", "block", "is_apart", F.col("product_id").alias("partner"))
    )
    join_keys = ["order_id", "block", "is_apart"]
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    joined_df = left_df.repartition(num_partitions, *join_keys).join(
        right_df.hint("shuffle_hash"), join_keys
    )
    pair_cols = alias_columns(
        product_a=F.least("own", "partner"), product_b=F.greatest("own", "partner")
    )
    return joined_df.where(is_pruned | (F.col("own") < F.col("partner"))).select(
        pair_cols
    )


def _count_pairs(
    lines: DataFrame, min_orders: int, small_basket_size: int
) -> DataFrame:
    """Return the exact basket count, ``orders_both``, of pairs in at least ``min_orders`` baskets.

    Enumerating all pairs in a huge basket is quadratic, so this uses prefix filtering (Chaudhuri,
    Ganti and Kaushik, 2006). Each product's ``min_orders - 1`` largest baskets form its suffix, and
    candidates are generated only from the remaining lines, the prefix. No frequent pair is missed,
    because its smallest shared basket is in both products' prefixes. Each candidate pair is then
    verified against its few suffix baskets.
    """
    sized_lines = materialize(
        with_group_aggregates(lines, ["order_id"], size=F.count("*"))
    )
    large_basket_lines = sized_lines.where(F.col("size") > small_basket_size)
    largest_baskets = top_k_per_group(
        large_basket_lines, ["product_id"], min_orders - 1, F.desc("size"), "order_id"
    )
    suffix_lines = materialize(largest_baskets.select("order_id", "product_id"))

    prefix_lines = sized_lines.join(
        suffix_lines, ["order_id", "product_id"], "left_anti"
    )
    prefix_lines = materialize(
        _with_candidate_flag(prefix_lines, lines, min_orders, small_basket_size)
    )
    pairs = _generate_candidate_pairs(prefix_lines)
    pairs = pairs.groupBy(pairs.columns).agg(F.count("*").alias("listed"))

    suffix_by_product = suffix_lines.groupBy("product_id").agg(
        F.collect_list("order_id")
    )
    for side in "ab":
        side_df = suffix_by_product.toDF(f"product_{side}", f"held_{side}")
        pairs = skew_aware_join(pairs, side_df, f"product_{side}", "left")
    suffix_orders = F.array_union(
        *(F.coalesce(f"held_{side}", F.array()) for side in "ab")
    )
    pairs_to_verify = pairs.where(
        F.col("listed") + F.size(suffix_orders) >= min_orders
    ).select(
        "product_a",
        "product_b",
        "listed",
        F.explode_outer(suffix_orders).alias("order_id"),
    )
    for side in "ab":
        side_df = large_basket_lines.select(
            "order_id", F.col("product_id").alias(f"product_{side}")
        )
        flagged_df = side_df.withColumn(f"has_{side}", F.lit(True))
        pairs_to_verify = pairs_to_verify.join(flagged_df, side_df.columns, "left")
    verified_count = F.count_if(F.col("has_a") & F.col("has_b"))
    return (
        pairs_to_verify.groupBy("product_a", "product_b")
        .agg((F.max("listed") + verified_count).alias("orders_both"))
        .where(F.col("orders_both") >= min_orders)
    )


def find_cross_sell_pairs(
    sales: DataFrame, min_orders: int = 3, small_basket_size: int = SMALL_BASKET
) -> DataFrame:
    """Return product pairs that share at least ``min_orders`` baskets, with confidence and lift."""
    lines = materialize(sales.select("order_id", "product_id").distinct())
    basket_count = global_aggregates(lines, n=F.count_distinct("order_id"))["n"]
    support = materialize(
        lines.groupBy("product_id").count().where(F.col("count") >= min_orders)
    )
    frequent_lines = materialize(
        lines.join(support.toDF("product_id", "support"), "product_id")
    )
    pairs = _count_pairs(frequent_lines, min_orders, small_basket_size)
    for side in "ab":
        pairs = pairs.join(
            support.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}"
        )
    orders_both = as_double("orders_both")
    return pairs.select(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        ratio(orders_both, "orders_a").alias("confidence_a_to_b"),
        ratio(orders_both, "orders_b").alias("confidence_b_to_a"),
        ratio(
            basket_count * orders_both, as_double("orders_a") * F.col("orders_b")
        ).alias("lift"),
    )


def find_frequent_category_sets(
    sales: DataFrame, min_orders: int = 5, one_in: int = 500
) -> DataFrame:
    """Return category sets in at least ``min_orders`` baskets and with support >= ``1 / one_in``.

    FP-growth finds them without enumerating the subsets of any basket. Infrequent categories are
    dropped before baskets are collected, which caps basket size at the number of frequent ones.
    """
    lines = materialize(
        sales.select("order_id", "product_category").dropna().distinct()
    )
    basket_count = lines.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(basket_count / one_in))
    frequent_categories = (
        lines.groupBy("product_category").count().where(F.col("count") >= min_count)
    )
    baskets = materialize(
        skew_aware_join(lines, frequent_categories, "product_category", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_list("product_category").alias("items"))
        .drop("order_id")
    )
    filtered_basket_count = baskets.count()
    if filtered_basket_count:
        # Subtract 0.5 so floating-point rounding cannot raise the minimum count by one.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / filtered_basket_count)
        itemsets = fp_growth.fit(baskets).freqItemsets
    else:
        itemsets = baskets.withColumn("freq", F.lit(0).cast("long"))
    return itemsets.select(
        F.sort_array("items").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("orders"),
        ratio("freq", F.lit(basket_count)).alias("support"),
    )
