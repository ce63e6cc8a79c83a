"""Customer analytics: cohorts, repeat purchases, revenue concentration, geography and channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshop.functions.labels import normalize_gender, fill_unknown
from tallyshop.functions.numbers import as_double, ceil_div, ratio, total
from tallyshop.functions.times import DAY, elapsed_time, month_number, month_start
from tallyshop.operators.cleaning import add_order_month
from tallyshop.operators.revenue import filter_dated_sales
from tallyshop.primitives.frames import alias_columns, global_aggregates
from tallyshop.primitives.ordering import SortedPartitions, ordinal_rank
from tallyshop.primitives.quantiles import Distribution
from tallyshop.workspace import materialize

TOP_CUSTOMER_PERCENTS = (1, 10, 20)


def order_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per order, with its buyer, timestamp and exact revenue."""
    orders = sales.groupBy("order_id", "user_id", "order_created_at")
    return orders.agg(total("revenue").alias("revenue"))


def order_value_by_month(sales: DataFrame) -> DataFrame:
    """Compute monthly order count and mean order value, with exact quantiles to show skewness."""
    orders = add_order_month(order_totals(filter_dated_sales(sales)))
    distribution = Distribution(orders, "revenue", ["order_month"])
    weight = F.col("occurrences")
    means = distribution.counts.groupBy("order_month").agg(
        F.sum(weight).alias("orders"),
        ratio(F.sum(weight * as_double("value")), F.sum(weight)).alias("mean_value"),
    )
    probabilities = {"median_value": 0.5, "p90_value": 0.9}
    quantiles = distribution.quantiles(probabilities).withColumns(
        {name: as_double(name) for name in probabilities}
    )
    return means.join(quantiles.drop("n"), "order_month")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    spend = total("revenue").alias("spend")
    buyer_months = (
        filter_dated_sales(sales).groupBy("user_id", "order_month").agg(spend)
    )
    # Each window partition has only one row per month in which the user made a purchase.
    first_month = F.min("order_month").over(Window.partitionBy("user_id"))
    activity = materialize(
        buyer_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "order_month")
        .agg(
            *alias_columns(active_users=F.count("*"), revenue=as_double(F.sum("spend")))
        )
        .withColumn(
            "months_since", month_number("order_month") - month_number("cohort_month")
        )
    )
    last_month = global_aggregates(activity, month=F.max("order_month"))["month"]
    month_spine = (
        activity.where(F.col("months_since") == 0)
        .withColumn("age", month_number(last_month) - month_number("cohort_month"))
        .select(
            "cohort_month",
            F.explode(F.sequence(F.lit(0), "age")).alias("months_since"),
            F.col("active_users").alias("cohort_size"),
        )
    )
    retention = ratio("active_users", "cohort_size").alias("retention_rate")
    return (
        month_spine.join(activity, ["cohort_month", "months_since"], "left")
        .fillna(0, subset=["active_users", "revenue"])
        .select(*month_spine.columns, "active_users", retention, "revenue")
    )


def new_vs_returning(sales: DataFrame) -> DataFrame:
    """Compute monthly first and repeat order counts, revenue and median days between orders."""
    timestamp_col = "order_created_at"
    order_history = SortedPartitions(
        order_totals(filter_dated_sales(sales)),
        [timestamp_col, "order_id"],
        by=["user_id"],
    )
    orders = materialize(
        order_history.greatest_before(timestamp_col, "previous_at").select(
            month_start(timestamp_col).alias("order_month"),
            "user_id",
            "revenue",
            elapsed_time(F.col("previous_at"), F.col(timestamp_col), DAY).alias(
                "gap_days"
            ),
        )
    )
    is_repeat = F.isnotnull("gap_days")
    monthly_metrics = orders.groupBy("order_month").agg(
        F.count_if(~is_repeat).alias("first_orders"),
        F.count_if(is_repeat).alias("repeat_orders"),
        F.count_distinct(F.when(is_repeat, F.col("user_id"))).alias("returning_users"),
        as_double(total(F.when(~is_repeat, F.col("revenue")))).alias("first_revenue"),
        as_double(total(F.when(is_repeat, F.col("revenue")))).alias("repeat_revenue"),
    )
    medians = Distribution(orders, "gap_days", ["order_month"]).quantiles(
        {"median_gap_days": 0.5}
    )
    return monthly_metrics.join(medians.drop("n"), "order_month", "left")


def revenue_concentration(sales: DataFrame) -> DataFrame:
    """Compute the top customers' revenue share and the Gini coefficient for each year."""
    customer_spend = (
        filter_dated_sales(sales)
        .groupBy(F.year("order_created_at").alias("order_year"), "user_id")
        .agg(total("revenue").alias("spend"))
    )
    ranked = ordinal_rank(
        customer_spend, "rank", ["spend", "user_id"], by=["order_year"]
    )
    rank = F.col("rank")
    count = F.col("rank_total")
    spend = F.col("spend")

    def revenue_share(amount: Column) -> Column:
        return F.when(F.sum(spend) > 0, ratio(F.sum(amount), F.sum(spend)))

    top_shares = {
        f"top_{percent}_share": revenue_share(
            F.when(count - rank < ceil_div(count * percent, 100), spend)
        )
        for percent in TOP_CUSTOMER_PERCENTS
    }
    return ranked.groupBy("order_year").agg(
        F.count("*").alias("customers"),
        as_double(F.sum(spend)).alias("total_revenue"),
        *alias_columns(**top_shares),
        (revenue_share((2 * rank - count - 1) * as_double(spend)) / F.count("*")).alias(
            "gini"
        ),
    )


def geography_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by the buyer's country, state and city, with subtotals and a grand total.

    Each user has one location and each order has one user. After pre-aggregating by user, order
    and buyer counts are therefore additive, so the rollup needs no distinct counts.
    """
    geo_cols = {
        name: fill_unknown(f"user_{name}") for name in ("country", "state", "city")
    }
    buyers = sales.groupBy("user_id", *alias_columns(**geo_cols)).agg(
        F.count("*").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        total("revenue").alias("revenue"),
        F.sum("is_returned").alias("returns"),
    )
    metrics = dict(
        total_items=F.sum("items"),
        orders=F.sum("orders"),
        users=F.count("*"),
        revenue=as_double(F.sum("revenue")),
        return_rate=ratio(F.sum("returns"), F.sum("items")),
    )
    depth = len(geo_cols) - F.bit_count(F.grouping_id())
    rolled_up = buyers.rollup(*geo_cols).agg(*alias_columns(depth=depth, **metrics))
    return rolled_up.select("depth", *geo_cols, *metrics)


def channel_demographics(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Compute conversion, revenue and return rate over a cube of channel, gender and age band."""
    dimensions = dict(
        traffic_source=fill_unknown("traffic_source"),
        gender=normalize_gender(F.col("gender")),
        age_band=fill_unknown((F.floor(F.col("age") / 10) * 10).cast("string")),
    )
    accounts = users.select(
        F.col("id").alias("user_id"), *alias_columns(**dimensions)
    ).distinct()
    purchases = sales.groupBy("user_id").agg(
        *alias_columns(
            items=F.count("*"), returns=F.sum("is_returned"), revenue=F.sum("revenue")
        )
    )
    cube = accounts.join(purchases, "user_id", "left").cube(*dimensions)
    return cube.agg(
        F.count("*").alias("users"),
        F.count("items").alias("buyers"),
        ratio(F.count("items"), F.count("*")).alias("conversion_rate"),
        as_double(total("revenue")).alias("revenue"),
        ratio(F.sum("returns"), F.sum("items")).alias("return_rate"),
    )
