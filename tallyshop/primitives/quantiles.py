"""Exact quantiles for groups of any cardinality.

Spark's ``percentile`` holds all distinct values of a group in one buffer. This module instead
counts each value, sorts the counts across the cluster, and scans only the partitions that contain
a requested quantile position.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.primitives.ordering import SortedPartitions

QUARTILES = {"q1": 0.25, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = Decimal("1.5")


def _position(probability: float, count: Column) -> Column:
    """Return a quantile's zero-based position in ``count`` sorted values, as an exact decimal."""
    return F.lit(Decimal(str(probability))) * (count - 1)


class Distribution:
    """Frequency distribution of the non-null values in each group, counted and sorted once.

    Decimal values keep their type, so comparisons between a value and a quantile are exact. If
    given, the ``weight`` column holds the number of occurrences each row represents.
    """

    def __init__(
        self,
        df: DataFrame,
        value: str,
        by: Sequence[str] = (),
        weight: str | None = None,
    ):
        self._by = list(by)
        occurrences = F.sum(weight) if weight else F.count("*")
        grouped = df.where(F.isnotnull(value)).groupBy(*by, F.col(value).alias("value"))
        self._sorted = SortedPartitions(
            grouped.agg(occurrences.alias("occurrences")), ["value"], by
        )

    @property
    def counts(self) -> DataFrame:
        """One row per group and distinct ``value``, with its ``occurrences``."""
        return self._sorted.rows

    def _cumulative(self, partition_filter: Column | None) -> DataFrame:
        sums = self._sorted.running_sums(
            {"seen": F.col("occurrences")}, partition_filter
        )
        below = F.col("seen") - F.col("occurrences")
        total = F.col("seen_total")
        return sums.select(
            *self._by, "value", "occurrences", below.alias("below"), total.alias("n")
        )

    def cumulative(self) -> DataFrame:
        """Return ``counts`` with the count of smaller values (``below``) and group size (``n``)."""
        return self._cumulative(None)

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return one row per group with ``n`` and the named, linearly interpolated quantiles."""
        offset = F.col("seen_before")
        bounds = (offset - 1, offset + F.col("seen_within"))
        in_bounds = [
            _position(p, F.col("seen_total")).between(*bounds)
            for p in probabilities.values()
        ]
        candidates = self._cumulative(functools.reduce(operator.or_, in_bounds))

        value, below = F.col("value"), F.col("below")
        last_position = below + F.col("occurrences") - 1
        aggregates = [F.max("n").alias("n")]
        for name, probability in probabilities.items():
            position = _position(probability, F.col("n"))
            lower = F.max(F.when(below <= position, value))
            upper = F.min(F.when(last_position >= position, value))
            fraction = _position(probability, F.max("n")) % 1
            aggregates.append((lower + (upper - lower) * fraction).alias(name))
        return candidates.groupBy(*self._by).agg(*aggregates)


def tukey_fences(q1: str = "q1", q3: str = "q3") -> dict[str, Column]:
    """Compute ``iqr``, ``lower_bound`` and ``upper_bound`` from the two quartile columns."""
    iqr = F.col(q3) - F.col(q1)
    margin = iqr * F.lit(IQR_MULTIPLIER)
    return {
        "iqr": iqr,
        "lower_bound": F.col(q1) - margin,
        "upper_bound": F.col(q3) + margin,
    }
