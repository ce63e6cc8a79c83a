"""DataFrame reshaping helpers shared across reports."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression to its keyword name."""
    return [expression.alias(name) for name, expression in expressions.items()]


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, for selecting literals without starting a Python worker."""
    return spark.range(1, numPartitions=1).select()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    union = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    return functools.reduce(union, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column with the name of each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def to_long(
    df: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the ``values`` expressions to ``(*keep, column_name, value)`` rows in one pass."""
    value_array = (
        F.array(*values.values()) if values else F.array().cast("array<double>")
    )
    exploded = df.select(*keep, F.posexplode(value_array).alias("_position", "value"))
    name = F.get(F.lit(list(values)).cast("array<string>"), F.col("_position"))
    return exploded.select(*keep, name.alias("column_name"), "value")


def profile_to_rows(
    df: DataFrame,
    aggregates: Mapping[str, Sequence[Column]],
    label: str = "column_name",
) -> DataFrame:
    """Compute all aggregates in one pass over ``df`` and return one row per mapping key."""
    rows = [
        F.struct(F.lit(name).alias(label), *metrics)
        for name, metrics in aggregates.items()
    ]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def fill_missing_labels(
    report: DataFrame, label: str, labels: Iterable[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add missing labels to a one-row-per-label report, with zero counts and null metrics."""
    label_array = F.lit(list(labels)).cast("array<string>")
    labels_df = single_row_df(report.sparkSession).select(
        F.explode(label_array).alias(label)
    )
    return labels_df.join(F.broadcast(report), label, "left").fillna(
        0, subset=list(count_cols)
    )


def global_aggregates(df: DataFrame, **aggregates: Column) -> Column:
    """Return a struct of aggregates over all of ``df``, usable in expressions on any DataFrame.

    This is a scalar subquery: Spark evaluates it first and sends the result to every task. If
    ``df`` has joins, materialize it first: Spark does not split skewed keys in a join shared by
    the subquery and the outer query.
    """
    return df.agg(F.struct(*alias_columns(**aggregates))).scalar()


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the top ``k`` rows in the given order, prepending a 1-based rank as ``place``.

    Each task keeps only its local top ``k``, and the window runs only on the final ``k`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int, *order: Column | str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank as ``place``.

    Spark pushes a small limit below the shuffle, so a skewed group sends only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= k)
