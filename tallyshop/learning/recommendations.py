"""Product recommendations based on category affinity and product popularity.

Purchase probability is modelled as the customer's probability of choosing a category times the
product's share of that category. Affinity is the customer's purchase history smoothed with a global
prior of weight ``PRIOR_PURCHASES``, so new customers mostly get the overall best sellers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.times import timestamp_literal
from tallyshop.primitives.frames import (
    union_by_name,
    top_k_per_group,
    global_aggregates,
)
from tallyshop.primitives.ordering import SortedPartitions
from tallyshop.primitives.skew import skew_aware_join, repeat_rows
from tallyshop.workspace import materialize

PRIOR_PURCHASES = 10

# Ranks up to this threshold are hot keys, as nearly every customer joins on them. To avoid skew,
# they are joined separately using a table small enough for Spark to broadcast.
HOT_RANK_THRESHOLD = 100

# Products are ranked by buyer count within a scope (the ``shelf`` column): per category and global.
_GLOBAL_SCOPE = "shop"


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Rank products within each scope and compute their category and global purchase shares."""
    products = purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    ordered = SortedPartitions(products, [F.desc("buyers"), "product_id"], by=["shelf"])
    buyers = F.col("buyers")
    is_category = F.col("shelf") != _GLOBAL_SCOPE
    totals = global_aggregates(
        ordered.rows.where(~is_category), purchases=F.sum(buyers)
    )
    category_share = F.when(is_category, buyers / F.col("purchases_total")).otherwise(
        0.0
    )
    return ordered.running_sums({"rank": F.lit(1), "purchases": buyers}).select(
        "shelf",
        "rank",
        "product_id",
        category_share.alias("category_share"),
        (buyers / totals["purchases"]).alias("shop_share"),
    )


def recommend(sales: DataFrame, cutoff: date, k: int = 10) -> DataFrame:
    """Recommend the top ``k`` products that each customer had not purchased before ``cutoff``.

    The result is exact without scoring the full catalogue: if a customer has purchased n products
    in a scope, their top ``k`` in that scope are among its ``k + n`` highest-ranked products.
    """
    past_sales = sales.where(F.col("order_created_at") < timestamp_literal(cutoff))
    user_products = materialize(
        past_sales.select("user_id", "product_id", "product_category").distinct()
    )
    scopes = F.array(
        F.lit(_GLOBAL_SCOPE), F.concat(F.lit("category:"), "product_category")
    )
    purchases = user_products.withColumn("shelf", F.explode(scopes)).where(
        F.isnotnull("shelf")
    )

    affinities = materialize(
        purchases.groupBy("user_id", "shelf").agg(F.count("*").alias("bought"))
    )
    rank_limits = affinities.groupBy("shelf").agg((F.max("bought") + k).alias("depth"))
    rankings = materialize(
        skew_aware_join(_rank_products(purchases), rank_limits, "shelf").where(
            "rank <= depth"
        )
    )
    candidate_ranks = repeat_rows(affinities, F.col("bought") + k, "rank")
    is_hot_rank = F.col("rank") <= HOT_RANK_THRESHOLD
    score = F.col("bought") * F.col("category_share") + PRIOR_PURCHASES * F.col(
        "shop_share"
    )
    candidates = union_by_name(
        candidate_ranks.where(rank_filter).join(
            materialize(rankings.where(rank_filter)), ["shelf", "rank"]
        )
        for rank_filter in (is_hot_rank, ~is_hot_rank)
    ).select("user_id", "product_id", score.alias("score"))
    unpurchased = (
        union_by_name([candidates, user_products.select("user_id", "product_id")])
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .where(~F.col("is_owned"))
    )
    recommendations = top_k_per_group(
        unpurchased, ["user_id"], k, F.desc("score"), "product_id"
    )
    return recommendations.select("user_id", "place", "product_id")
