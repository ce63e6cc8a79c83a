"""Fulfilment and return rates. Denominators include all sales, even cancelled ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double, ratio, total
from tallyshop.functions.times import DAY, elapsed_time
from tallyshop.operators.cleaning import (
    MIN_ITEMS,
    filter_min_volume,
    derive_is_returned,
)
from tallyshop.operators.model import FLAG_TIMES
from tallyshop.operators.revenue import filter_dated_sales
from tallyshop.operators.rfm import customer_totals, score_customers
from tallyshop.primitives.frames import (
    alias_columns,
    union_by_name,
    to_long,
    top_k,
    fill_missing_labels,
)
from tallyshop.primitives.quantiles import Distribution
from tallyshop.primitives.skew import with_group_aggregates
from tallyshop.workspace import materialize

SALE_DIMENSIONS = ("product_category", "product_brand", "order_month")
BUYER_DIMENSIONS = ("segment", "rfm_code")


def return_rate_columns() -> dict[str, Column]:
    """Build return rate and percentage columns from ``returned_items`` and ``total_items``."""
    rate = ratio("returned_items", "total_items")
    return {"return_rate": rate, "return_rate_pct": 100 * rate}


def flag_rates(sales: DataFrame) -> DataFrame:
    """Compute the overall shipped, delivered and returned rates, plus the return percentage."""
    return sales.agg(
        F.count("*").alias("total_items"),
        F.avg("is_shipped").alias("shipped_rate"),
        F.avg("is_delivered").alias("delivered_rate"),
        F.avg("is_returned").alias("returned_rate"),
        (100 * F.avg("is_returned")).alias("overall_return_rate_pct"),
    )


def flag_combinations(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent combinations of the fulfilment flags."""
    counts = sales.groupBy(*FLAG_TIMES).agg(F.count("*").alias("n"))
    return top_k(counts, k, F.desc("n"), *FLAG_TIMES)


def return_rate_by_month(monthly: DataFrame) -> DataFrame:
    """Compute return rates by order month (not return month) from ``revenue.monthly_sums``."""
    return monthly.withColumns(return_rate_columns()).select(
        "order_month", "return_rate", "returned_items", "total_items", "return_rate_pct"
    )


def return_rate_by_category(sales: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Compute the return rate of each non-null category with at least ``min_items`` sales."""
    rates = (
        sales.where(F.isnotnull("product_category"))
        .groupBy("product_category")
        .agg(*alias_columns(return_rate=F.avg("is_returned"), total_items=F.count("*")))
    )
    return filter_min_volume(rates, min_items).withColumn(
        "return_rate_pct", 100 * F.col("return_rate")
    )


def top_brands(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` brands by count of non-null item IDs, with return rate and revenue."""
    brands = sales.groupBy("product_brand").agg(
        F.avg("is_returned").alias("return_rate"),
        F.count("order_item_id").alias("total_items"),
        as_double(total("revenue")).alias("revenue"),
    )
    return top_k(brands, k, F.desc("total_items"), "product_brand")


def filter_to_top_brands(sales: DataFrame, k: int = 10) -> DataFrame:
    """Filter sales to the brands in ``top_brands``."""
    brands = F.broadcast(top_brands(sales, k).select("product_brand"))
    return sales.join(brands, "product_brand", "left_semi").select(sales.columns)


def return_rate_by_brand(sales: DataFrame, k: int = 10) -> DataFrame:
    """Build the brand mart: ``top_brands`` plus the return rate as a percentage."""
    brands = top_brands(sales, k).drop("place")
    return brands.withColumn("return_rate_pct", 100 * F.col("return_rate"))


def top_brand_return_trend(sales: DataFrame, k: int = 10) -> DataFrame:
    """Compute the yearly return rate of each brand in ``top_brands``."""
    by_brand_year = filter_dated_sales(filter_to_top_brands(sales, k)).groupBy(
        "product_brand", F.year("order_created_at").alias("order_year")
    )
    counts = by_brand_year.agg(
        *alias_columns(total_items=F.count("*"), returned_items=F.sum("is_returned"))
    )
    return counts.withColumns(return_rate_columns())


def return_delay_by_category(sales: DataFrame) -> DataFrame:
    """Compute exact quantiles of delivery-to-return days by category, excluding negative delays."""
    days = elapsed_time(F.col("item_delivered_at"), F.col("item_returned_at"), DAY)
    valid_returns = sales.where(
        F.isnotnull("product_category") & (days >= 0)
    ).withColumn("days", days)
    probabilities = {"median_days": 0.5, "p90_days": 0.9, "max_days": 1}
    delays = Distribution(valid_returns, "days", ["product_category"]).quantiles(
        probabilities
    )
    return delays.withColumnRenamed("n", "timed_returns")


def compare_return_flags(sales: DataFrame) -> DataFrame:
    """Reconcile status-based and timestamp-based return flags by month."""
    flagged = derive_is_returned(
        filter_dated_sales(sales).withColumnRenamed("is_returned", "has_return_time")
    )
    by_status = F.col("is_returned") == 1
    by_time = F.col("has_return_time") == 1
    return flagged.groupBy("order_month").agg(
        F.count("*").alias("total_items"),
        F.count_if(by_status).alias("returned_by_status"),
        F.count_if(by_time).alias("returned_by_time"),
        F.count_if(by_status & ~by_time).alias("status_only"),
        F.count_if(by_time & ~by_status).alias("time_only"),
        F.avg("is_returned").alias("status_return_rate"),
    )


def brand_category_returns(sales: DataFrame) -> DataFrame:
    """Compare each brand's return rate with that of all other brands in the same category."""
    returned_revenue = total(F.when(F.col("is_returned") == 1, F.col("revenue")))
    brand_totals = materialize(
        sales.where(F.isnotnull("product_category"))
        .groupBy("product_brand", "product_category")
        .agg(
            F.count("*").alias("total_items"),
            F.sum("is_returned").alias("returned_items"),
            as_double(returned_revenue).alias("returned_revenue"),
        )
    )
    category_aggs = dict(
        all_items=F.sum("total_items"), all_returns=F.sum("returned_items")
    )
    brand_rate = ratio("returned_items", "total_items")
    other_brands_rate = ratio(
        F.col("all_returns") - F.col("returned_items"),
        F.col("all_items") - F.col("total_items"),
    )
    return with_group_aggregates(
        brand_totals, ["product_category"], **category_aggs
    ).select(
        "product_brand",
        "product_category",
        "total_items",
        brand_rate.alias("return_rate"),
        "returned_revenue",
        other_brands_rate.alias("others_return_rate"),
        ratio(brand_rate, other_brands_rate).alias("rate_ratio"),
    )


def _returns_by_dimension_value(sales: DataFrame) -> DataFrame:
    """Count sales (``m``) and returns (``r``) for each non-null value of each ``dimension``."""

    def unpivot(df: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
        string_cols = {name: F.col(name).cast("string") for name in dimensions}
        return to_long(df, string_cols, ["total_items", "return_items"]).where(
            F.isnotnull("value")
        )

    required_cols = (
        "user_id",
        "order_id",
        "order_created_at",
        "revenue",
        "is_returned",
    )
    sales = materialize(sales.select(*SALE_DIMENSIONS, *required_cols))
    items = sales.withColumns(
        {"total_items": F.lit(1), "return_items": F.col("is_returned")}
    )
    buyers = score_customers(customer_totals(sales))
    unpivoted = union_by_name(
        [unpivot(items, SALE_DIMENSIONS), unpivot(buyers, BUYER_DIMENSIONS)]
    )
    levels = unpivoted.groupBy(F.col("column_name").alias("dimension"), "value")
    return levels.agg(*alias_columns(m=F.sum("total_items"), r=F.sum("return_items")))


def return_drivers(sales: DataFrame) -> DataFrame:
    """Measure how returns are associated with category, brand, month, segment and RFM code.

    Reports Pearson's chi-square and Cramer's V per dimension. ``adjusted_v`` applies Bergsma's
    (2013) bias correction, which makes dimensions of very different cardinality comparable.
    """
    levels = materialize(_returns_by_dimension_value(sales))
    levels = with_group_aggregates(
        levels, ["dimension"], True, n=F.sum("m"), returned=F.sum("r")
    )
    n = F.col("n")
    returned = F.col("returned")
    num_levels = F.count("*")
    # Use integer arithmetic so that a level matching the overall rate has a deviation of exactly 0.
    deviation = (
        F.col("r").cast("decimal(19, 0)") * n
        - F.col("m").cast("decimal(19, 0)") * returned
    )
    denominator = as_double(returned) * (n - returned)
    chi_square = F.when(
        num_levels > 1,
        ratio(F.sum(as_double(deviation) ** 2 / F.col("m")), denominator),
    )
    corrected_phi_square = F.greatest(
        chi_square / n - ratio(num_levels - 1, n - 1), F.lit(0.0)
    )
    agg_exprs = alias_columns(
        levels=num_levels,
        chi_square=chi_square,
        cramers_v=F.sqrt(chi_square / n),
        adjusted_v=F.when(chi_square.isNotNull(), F.sqrt(corrected_phi_square)),
    )
    report = (
        levels.groupBy("dimension", "n", "returned").agg(*agg_exprs).drop("returned")
    )
    dimensions = SALE_DIMENSIONS + BUYER_DIMENSIONS
    return fill_missing_labels(report, "dimension", dimensions, ["n", "levels"])
