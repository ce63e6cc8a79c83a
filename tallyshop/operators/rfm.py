"""Customer scores by recency, frequency and monetary value (RFM).

Where a function takes ``by``, each group of those columns is scored independently, such as the
customers in one snapshot; the number of groups must be small. ``monetary`` stays an exact decimal
until the end, so that ranks do not depend on the order of summation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double, ceil_div, ratio, total
from tallyshop.functions.times import DAY, count_whole_periods
from tallyshop.operators.revenue import filter_dated_sales
from tallyshop.primitives.frames import alias_columns, top_k_per_group
from tallyshop.primitives.ordering import ordinal_rank
from tallyshop.primitives.skew import with_group_aggregates
from tallyshop.workspace import run_concurrently, materialize

# Minimum total RFM score for each segment, in descending order.
SEGMENT_THRESHOLDS = {"High Value": 10, "Mid Value": 7, "Low Value": 3}

# RFM codes of frequent, high-spending customers with the lowest recency score.
LAPSED_CODES = ("144", "134")


def customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate last order time, distinct orders, exact spend, items and returns per customer.

    Sales with a null ``user_id`` form their own row, which ``add_recency`` needs and then drops.
    """
    return sales.groupBy("user_id").agg(
        F.max("order_created_at").alias("last_order_at"),
        F.count_distinct("order_id").alias("frequency"),
        total("revenue").alias("monetary"),
        F.count("*").alias("total_items"),
        F.sum("is_returned").alias("return_items"),
    )


def add_recency(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``recency``: whole days from the last order to one day after the latest sale overall.

    ``customers`` is read twice, so materialize it first if it is expensive to compute.
    """
    days = count_whole_periods(F.col("last_order_at"), F.col("_latest"), DAY) + 1
    with_latest = with_group_aggregates(
        customers, by, few_groups=True, _latest=F.max("last_order_at")
    )
    buyers = with_latest.where(F.isnotnull("user_id"))
    return buyers.withColumn("recency", days.cast("int")).drop("_latest")


def rfm_base(sales: DataFrame) -> DataFrame:
    """Compute recency, frequency, spend and return rate for each customer."""
    return add_recency(materialize(customer_totals(sales))).select(
        "user_id",
        "recency",
        "frequency",
        as_double("monetary").alias("monetary"),
        "return_items",
        "total_items",
        ratio("return_items", "total_items").alias("return_rate"),
    )


def quartile_by_value(
    df: DataFrame, value_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a score from 4 (lowest quartile of ``value_col``) to 1 (highest). Nulls score 1.

    A value is at most the k-th quartile if and only if at most k(n - 1)/4 values are smaller. The
    window and the broadcast hold one row per distinct value, so this is meant for low-cardinality
    columns, such as day counts.
    """
    counts = df.where(F.isnotnull(value_col)).groupBy(*by, value_col).count()
    running_window = Window.partitionBy(*by).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_rank = F.sum("count").over(running_window) - F.col("count") + 1
    quartile = quartile_by_rank(min_rank, F.sum("count").over(full_window))
    scores = counts.select(*by, value_col, (5 - quartile).alias(score_col))
    return df.join(F.broadcast(scores), [*by, value_col], "left").fillna(
        1, subset=[score_col]
    )


def quartile_by_rank(rank: Column, count: Column) -> Column:
    """Return the quartile (1 to 4) of a rank among ``count`` rows. Six rows score 1, 1, 2, 3, 4, 4.

    Boundaries are the interpolated quartiles of the ranks. ``ntile`` would give 1, 1, 2, 2, 3, 4.
    """
    return (
        F.when(rank > 1, ceil_div(4 * (rank - 1), count - 1)).otherwise(1).cast("int")
    )


def rfm_segment(score: Column) -> Column:
    """Return the name of the highest segment whose threshold the total RFM score meets."""
    return F.coalesce(
        *(
            F.when(score >= min_score, name)
            for name, min_score in SEGMENT_THRESHOLDS.items()
        )
    )


def _add_quartile_from_boundaries(
    customers: DataFrame,
    ranked: DataFrame,
    value_col: str,
    score_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Add ``score_col`` by comparing each customer with the quartile boundaries in ``ranked``."""
    sort_key = F.struct(value_col, "user_id")
    min_keys = F.array(
        *(
            F.min(F.when(F.col(score_col) > quartile, sort_key))
            for quartile in (1, 2, 3)
        )
    )
    boundaries = ranked.groupBy(*by).agg(min_keys.alias("_cuts"))
    if by:
        with_boundaries = customers.join(F.broadcast(boundaries), list(by))
    else:
        with_boundaries = customers.withColumn("_cuts", boundaries.scalar())
    boundary_flags = (
        (F.col("_cuts")[i] <= sort_key).eqNullSafe(True) for i in range(3)
    )
    return with_boundaries.withColumn(
        score_col, 1 + sum(flag.cast("int") for flag in boundary_flags)
    ).drop("_cuts")


def score_customers(
    customers: DataFrame, by: Sequence[str] = (), with_ranks: bool = False
) -> DataFrame:
    """Add recency, RFM scores, code, segment and optionally ranks to ``customer_totals`` output.

    Ties in frequency or spend are broken by user id, which also avoids skew from the many one-time
    buyers. The two metrics are ranked concurrently, each sorting only the ids and that metric.
    """
    customers = add_recency(materialize(customers), by)
    metric_cols = {"f": "frequency", "m": "monetary"}

    def rank_by_metric(prefix: str) -> DataFrame:
        sort_cols = [metric_cols[prefix], "user_id"]
        rank_col = f"{prefix}_rank"
        ranked = ordinal_rank(
            customers.select(*by, *sort_cols), rank_col, sort_cols, by
        )
        score = quartile_by_rank(F.col(rank_col), F.col(f"{rank_col}_total"))
        return ranked.withColumn(f"{prefix}_score", score).drop(f"{rank_col}_total")

    scored = quartile_by_value(customers, "recency", "r_score", by)
    for prefix, ranked in run_concurrently(
        customers.sparkSession, rank_by_metric, metric_cols
    ).items():
        value_col = metric_cols[prefix]
        if with_ranks:
            scored = scored.join(ranked.drop(value_col), [*by, "user_id"])
        else:
            scored = _add_quartile_from_boundaries(
                scored, ranked, value_col, f"{prefix}_score", by
            )
    r = F.col("r_score")
    f = F.col("f_score")
    m = F.col("m_score")
    return scored.withColumns(
        {
            "rfm_score": r + f + m,
            "rfm_code": (100 * r + 10 * f + m).cast("string"),
            "segment": rfm_segment(r + f + m),
        }
    )


def _summarize_customers(scored: DataFrame, group_col: str) -> DataFrame:
    # Sum rates as decimals so that row order cannot affect later rounding.
    return_rate = F.col("return_items").cast("decimal(15, 0)") / F.col("total_items")
    return scored.groupBy(group_col).agg(
        F.count("*").alias("customers"),
        ratio(F.sum("monetary"), F.count("*")).alias("avg_revenue_per_user"),
        as_double(F.sum("monetary")).alias("total_revenue"),
        ratio(F.sum(return_rate), F.count("*")).alias("avg_return_rate"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("recency").alias("avg_recency"),
    )


def customer_segment_summary(scored: DataFrame) -> DataFrame:
    """Summarize size, revenue and purchase metrics per segment, weighting customers equally."""
    return _summarize_customers(scored, "segment")


def rfm_summary(scored: DataFrame) -> DataFrame:
    """Summarize size, revenue and purchase metrics per three-digit RFM code."""
    return _summarize_customers(scored, "rfm_code").drop("avg_revenue_per_user")


def segment_migration(sales: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Summarize year-over-year segment transitions as of 1 January of each year in the range.

    Sales are pre-aggregated by customer and year before being exploded across snapshot dates.
    """
    yearly_totals = (
        filter_dated_sales(sales)
        .withColumn("order_year", F.year("order_created_at"))
        .where(F.col("order_year") < last_year)
        .groupBy("user_id", "order_year")
        .agg(
            F.max("order_created_at").alias("last_order_at"),
            F.count_distinct("order_id").alias("frequency"),
            total("revenue").alias("monetary"),
        )
    )
    first_snapshot_year = F.greatest(F.col("order_year") + 1, F.lit(first_year - 1))
    is_previous_year = F.col("order_year") == F.col("year") - 1
    snapshots = (
        yearly_totals.withColumn(
            "year", F.explode(F.sequence(first_snapshot_year, F.lit(last_year)))
        )
        .groupBy("year", "user_id")
        .agg(
            F.max("last_order_at").alias("last_order_at"),
            F.sum("frequency").alias("frequency"),
            F.sum("monetary").alias("monetary"),
            total(F.when(is_previous_year, F.col("monetary"))).alias("revenue_in_year"),
        )
    )
    previous_segment = F.lag("segment", 1, "New").over(
        Window.partitionBy("user_id").orderBy("year")
    )
    transitions = score_customers(snapshots, by=["year"]).withColumn(
        "from_segment", previous_segment
    )
    as_of = F.make_date("year", F.lit(1), F.lit(1))
    return (
        transitions.where(F.col("year") >= first_year)
        .groupBy(
            as_of.alias("as_of"), "from_segment", F.col("segment").alias("to_segment")
        )
        .agg(
            *alias_columns(
                customers=F.count("*"),
                revenue_in_year=as_double(F.sum("revenue_in_year")),
            )
        )
    )


def reactivation_targets(
    sales: DataFrame, users: DataFrame, codes: Sequence[str] = LAPSED_CODES
) -> DataFrame:
    """Return customers matching the RFM codes, with their email and top category by spend."""
    targets = materialize(
        score_customers(customer_totals(sales))
        .where(F.col("rfm_code").isin(list(codes)))
        .select("user_id", "rfm_code", "recency", "monetary", "last_order_at")
    )
    category_spend = (
        sales.where(F.isnotnull("product_category"))
        .join(targets, "user_id", "left_semi")
        .groupBy("user_id", F.col("product_category").alias("top_category"))
        .agg(total("revenue").alias("revenue"))
    )
    top_categories = top_k_per_group(
        category_spend, ["user_id"], 1, F.desc("revenue"), "top_category"
    )
    user_emails = users.select(F.col("id").alias("user_id"), "email")
    target_emails = user_emails.join(targets, "user_id", "left_semi").distinct()
    enriched = targets.join(target_emails, "user_id").join(
        top_categories, "user_id", "left"
    )
    return enriched.withColumn("monetary", as_double("monetary")).select(
        "user_id",
        "email",
        "rfm_code",
        "recency",
        "monetary",
        "last_order_at",
        "top_category",
    )
