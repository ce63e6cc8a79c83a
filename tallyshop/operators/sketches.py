"""Single-pass approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double
from tallyshop.operators.profiling import nan_to_null
from tallyshop.operators.revenue import filter_dated_sales
from tallyshop.primitives.frames import column, alias_columns, profile_to_rows

# A HyperLogLog sketch of 2**14 buckets takes at most 16 KB and has a standard error of 0.8%.
HLL_BITS = 14

# The rank error of an approximate quantile of n values is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

PERCENTILES = (0, 1, 5, 25, 50, 75, 95, 99, 100)

# A frequent-items sketch with this many counters has a count error below 0.1% of the rows.
MAX_ITEMS_TRACKED = 4096


def approx_quantile_table(
    df: DataFrame, group_col: str, col_names: Sequence[str]
) -> DataFrame:
    """Estimate ``PERCENTILES`` of the columns per non-null group, and overall under a null key.

    The counts, minima and maxima are exact.
    """
    inner_probabilities = [percentile / 100 for percentile in PERCENTILES[1:-1]]

    def summarize_column(name: str) -> Column:
        value = as_double(column(name))
        inner_quantiles = F.percentile_approx(
            value, inner_probabilities, QUANTILE_ACCURACY
        )
        estimates = F.concat(
            F.array(F.min(value)), inner_quantiles, F.array(F.max(value))
        )
        return F.struct(
            *alias_columns(
                column_name=F.lit(name), n=F.count(value), estimates=estimates
            )
        )

    group_summaries = df.rollup(group_col).agg(
        F.grouping(group_col).alias("is_overall"),
        F.array(*map(summarize_column, col_names)).alias("summaries"),
    )
    return (
        group_summaries.where(F.isnotnull(group_col) | (F.col("is_overall") == 1))
        .select(group_col, F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .withColumn("pct", F.get(F.lit(list(PERCENTILES)), F.col("position")))
        .select(group_col, "column_name", "pct", "n", "estimate")
    )


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    metrics = {}
    for field in df.schema:
        value = nan_to_null(field)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), HLL_BITS
        )
        estimate = F.least(F.hll_sketch_estimate(sketch), F.count(value))
        metrics[field.name] = alias_columns(
            non_null=F.count(value), distinct_estimate=estimate
        )
    return profile_to_rows(df, metrics)


def buyer_summaries(sales: DataFrame) -> DataFrame:
    """Count items and build a mergeable ``buyers`` HLL sketch per non-null category and month."""
    return (
        filter_dated_sales(sales)
        .where(F.isnotnull("product_category"))
        .groupBy("product_category", "order_month")
        .agg(
            *alias_columns(
                total_items=F.count("*"), buyers=F.hll_sketch_agg("user_id", HLL_BITS)
            )
        )
    )


def rolling_buyers(
    summaries: DataFrame, window_months: Sequence[int] = (1, 3, 12)
) -> DataFrame:
    """Estimate distinct buyers in rolling calendar-month windows ending at each summary's month."""
    month_offset = F.col("age")
    exploded = summaries.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_months) - 1)))
    )
    sketches = {
        months: F.hll_union_agg(F.when(month_offset < months, F.col("buyers")))
        for months in window_months
    }
    estimates = {
        f"buyers_{months}m": F.hll_sketch_estimate(sketches[months])
        for months in window_months
    }
    return (
        exploded.groupBy(
            "product_category",
            F.add_months("order_month", month_offset).alias("order_month"),
        )
        .agg(
            *alias_columns(
                total_items=F.sum(F.when(month_offset == 0, F.col("total_items"))),
                **estimates,
            )
        )
        .where(F.isnotnull("total_items"))
    )


def approx_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find values that make up roughly ``min_support`` or more of a column's non-null values.

    The threshold is 75% of ``min_support``, so that sketch error neither excludes a value that
    meets ``min_support`` nor includes one with less than half of it.
    """
    threshold = 0.75 * min_support
    max_items_tracked = max(MAX_ITEMS_TRACKED, math.ceil(16 / min_support))
    metrics = {}
    for name in df.columns:
        value = column(name)
        # Request one more item than can meet the threshold, since null may take a top-k slot.
        top_k = F.call_function(
            "approx_top_k",
            value,
            F.lit(math.ceil(1 / threshold) + 1),
            F.lit(max_items_tracked),
        )
        top_k_text = top_k.cast(
            "array<struct<value_text: string, count_estimate: bigint>>"
        )
        metrics[name] = alias_columns(non_null=F.count(value), top=top_k_text)
    return (
        profile_to_rows(df, metrics)
        .select("column_name", "non_null", F.inline("top"))
        .where(
            F.isnotnull("value_text")
            & (F.col("count_estimate") >= threshold * F.col("non_null"))
        )
        .select("column_name", "value_text", "non_null", "count_estimate")
    )
