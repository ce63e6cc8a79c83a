"""Product performance: top products, price bands and price outliers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double, ratio, total, with_precision_headroom
from tallyshop.operators.cleaning import fill_missing
from tallyshop.operators.model import dim_products
from tallyshop.primitives.frames import (
    alias_columns,
    top_k_per_group,
    global_aggregates,
)
from tallyshop.primitives.ordering import SortedPartitions
from tallyshop.primitives.quantiles import QUARTILES, Distribution, tukey_fences
from tallyshop.primitives.skew import skew_aware_join
from tallyshop.workspace import materialize

PARETO_SHARE = Decimal("0.8")


def product_totals(sales: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
    """Aggregate item count, returns and exact revenue by product and ``extra_group_cols``."""
    return sales.groupBy("product_id", *extra_group_cols).agg(
        F.count("*").alias("total_items"),
        F.sum("is_returned").alias("returned_items"),
        total("revenue").alias("revenue"),
    )


def product_rates(sales: DataFrame) -> DataFrame:
    """Compute ``return_rate`` (a fraction) and ``margin_pct`` (a percentage) per sold product."""
    return product_totals(sales, "unit_price", "gross_margin").select(
        "product_id",
        ratio("returned_items", "total_items").alias("return_rate"),
        (100 * ratio("gross_margin", "unit_price")).alias("margin_pct"),
    )


def product_pareto(sales: DataFrame) -> DataFrame:
    """Rank sold products by descending revenue and flag those that make up the first 80% of it."""
    products = product_totals(sales).drop("returned_items")
    ranked = SortedPartitions(products, [F.desc("revenue"), "product_id"]).running_sums(
        {"place": F.lit(1), "earned": F.col("revenue")}
    )
    revenue = with_precision_headroom(F.col("revenue"))
    cumulative = with_precision_headroom(F.col("earned"))
    grand_total = with_precision_headroom(F.col("earned_total"))
    return ranked.select(
        "product_id",
        "total_items",
        as_double(revenue).alias("revenue"),
        "place",
        F.when(grand_total > 0, ratio(cumulative, grand_total)).alias(
            "cumulative_share"
        ),
        F.when(
            grand_total > 0, cumulative - revenue < grand_total * F.lit(PARETO_SHARE)
        ).alias("in_top_80"),
    )


def top_products_per_category(
    sales: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue for each non-null category and year.

    Product names can be long, so they are joined from ``products`` only after the top-k filter.
    """
    group_cols = ["product_category", "order_year"]
    dated_sales = sales.dropna(subset=["product_category", "order_created_at"])
    dated_sales = dated_sales.withColumn("order_year", F.year("order_created_at"))
    totals = materialize(
        product_totals(dated_sales, *group_cols).drop("returned_items")
    )
    group_totals = totals.groupBy(group_cols).agg(
        F.sum("revenue").alias("group_revenue")
    )
    product_names = fill_missing(dim_products(products)).select(
        "product_id", "product_name"
    )
    top_products = top_k_per_group(
        totals, group_cols, k, F.desc("revenue"), "product_id"
    )
    enriched = top_products.join(group_totals, group_cols).join(
        product_names, "product_id"
    )
    return enriched.select(
        *group_cols,
        "place",
        "product_id",
        "product_name",
        "total_items",
        as_double("revenue").alias("revenue"),
        ratio("revenue", "group_revenue").alias("revenue_share"),
    )


def find_category_price_outliers(sales: DataFrame) -> DataFrame:
    """Return sold products priced strictly outside their category's sales-weighted Tukey fences."""
    priced_sales = sales.dropna(subset=["product_category", "unit_price"])
    products = materialize(
        priced_sales.groupBy("product_id", "product_category", "unit_price").agg(
            F.count("*").alias("total_items")
        )
    )
    price_distribution = Distribution(
        products, "unit_price", ["product_category"], weight="total_items"
    )
    bounds = price_distribution.quantiles(QUARTILES).withColumns(tukey_fences())
    price = F.col("unit_price")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    outliers = skew_aware_join(products, bounds, "product_category").where(
        ~price.between(lower, upper)
    )
    return outliers.select(
        "product_id",
        "product_category",
        "unit_price",
        *alias_columns(lower_bound=as_double(lower), upper_bound=as_double(upper)),
        F.when(price < lower, "low").otherwise("high").alias("side"),
        "total_items",
    )


def price_band_summary(sales: DataFrame) -> DataFrame:
    """Summarize volume, margin and returns by category and price band.

    Thresholds are computed over all sales: ``low`` is at or below the first price quartile, and
    ``premium`` is above the upper Tukey fence.
    """
    price_points = materialize(
        sales.where(F.isnotnull("unit_price"))
        .groupBy("product_category", "unit_price", "gross_margin")
        .agg(
            F.count("*").alias("items"),
            F.sum("is_returned").alias("returns"),
            F.sum("revenue").alias("revenue"),
            F.sum("gross_margin").alias("margin"),
        )
    )
    quartiles = Distribution(price_points, "unit_price", weight="items").quantiles(
        QUARTILES
    )
    thresholds = global_aggregates(
        quartiles, low=F.max("q1"), premium=F.max(tukey_fences()["upper_bound"])
    )
    price = F.col("unit_price")
    band = F.when(price <= thresholds["low"], "low").when(
        price > thresholds["premium"], "premium"
    )
    categorized = price_points.where(F.isnotnull("product_category"))
    banded = materialize(categorized.withColumn("price_band", band.otherwise("mid")))

    group_cols = ["product_category", "price_band"]
    medians = Distribution(
        banded, "gross_margin", group_cols, weight="items"
    ).quantiles({"median": 0.5})
    agg_exprs = [
        F.sum(name).alias(name) for name in ("items", "returns", "revenue", "margin")
    ]
    band_stats = (
        banded.groupBy(group_cols).agg(*agg_exprs).join(medians, group_cols, "left")
    )
    return band_stats.select(
        *group_cols,
        F.col("items").alias("total_items"),
        as_double("revenue").alias("revenue"),
        ratio("margin", "n").alias("avg_margin"),
        as_double("median").alias("median_margin"),
        ratio("returns", "items").alias("return_rate"),
    )
