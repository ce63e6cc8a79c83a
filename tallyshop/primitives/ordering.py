"""Distributed ranks, running sums and lags over groups of any size.

A window function sends an entire group to one task. This module instead range-partitions the rows
into slices of roughly equal size. Each slice is processed independently and then adjusted using
aggregates of the preceding slices. The slices are materialized first: range boundaries are sampled,
and the aggregates and the rows must use the same boundaries, even after a task retry.

A "piece" is the set of rows that belong to one group within one slice.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tallyshop.primitives.frames import alias_columns
from tallyshop.workspace import materialize

# Target rows per slice for window functions, increased as needed to limit the number of slices.
FINE_SLICE_ROWS = 20_000
MAX_FINE_SLICES = 50_000

_EARLIER = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


class SortedPartitions:
    """A materialized, range-partitioned DataFrame, sorted by ``order`` within each ``by`` group.

    Rows with equal sort keys go to the same partition, so end ``order`` with a unique tiebreaker.
    """

    def __init__(
        self, df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
    ):
        self._by = list(by)
        self._columns = df.columns
        sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
        id_cols = {
            "_slice": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id(),
        }
        self._tagged = materialize(sorted_df.withColumns(id_cols))
        self._rows_of_piece = Window.partitionBy("_slice", *by).orderBy("_row")
        self._pieces_of_group = Window.partitionBy(*by).orderBy("_slice")

    @property
    def rows(self) -> DataFrame:
        """The materialized rows, for callers that do not depend on row order."""
        return self._tagged.select(self._columns)

    def ranks(self, name: str) -> DataFrame:
        """Add a 1-based row number as ``name`` and the group size as ``<name>_total``."""
        if self._by:
            # Materialize the aggregates so Spark broadcasts them only if there are few groups.
            piece_stats = materialize(
                self._summed_pieces(self._tagged, {name: F.lit(1)})
            )
            rows = self._beside(self._tagged, piece_stats)
            offset = F.col(f"{name}_before") - F.col("_first")
            size = F.col(f"{name}_total")
        else:
            rows = self._tagged
            offset, size = self._overall_shift_and_size()
        rank_cols = {name: F.col("_row") + offset + 1, f"{name}_total": size}
        return rows.select(*self._columns, *alias_columns(**rank_cols))

    def running_sums(
        self, weights: Mapping[str, Column], piece_filter: Column | None = None
    ) -> DataFrame:
        """Add the running sum of each non-null weight and its group total as ``<name>_total``.

        ``piece_filter`` enables pruning when only a few rows are needed. It is a predicate on a
        piece's ``<name>_before``, ``<name>_within`` and ``<name>_total``; rows in pieces that do
        not match may be dropped.
        """
        rows, is_split = self._finely_sliced
        if is_split:
            # Only a slice's first and last groups can span slices: at most two rows per slice.
            spanning = self._summed_pieces(rows, weights).where(F.col("_pieces") > 1)
            spanning = spanning.withColumn(
                "_needed", F.lit(True) if piece_filter is None else piece_filter
            )
            rows = self._beside(rows, F.broadcast(spanning)).where(
                "_needed IS NOT FALSE"
            )
        sum_cols = []
        for name, weight in weights.items():
            running_sum = F.sum(weight).over(self._rows_of_piece.rowsBetween(*_SO_FAR))
            total = F.sum(weight).over(self._rows_of_piece.rowsBetween(*_ALL))
            if is_split:
                running_sum = running_sum + F.coalesce(f"{name}_before", F.lit(0))
                total = F.coalesce(f"{name}_total", total)
            sum_cols += [running_sum.alias(name), total.alias(f"{name}_total")]
        return rows.select(*self._columns, *sum_cols)

    def greatest_before(self, value_col: str, name: str) -> DataFrame:
        """Add the maximum of ``value_col`` over the group's preceding rows as ``name``.

        If the sort key and the value both start with a timestamp, this is a lag or an as-of join.
        """
        rows, is_split = self._finely_sliced
        preceding_max = F.max(value_col).over(
            self._rows_of_piece.rowsBetween(*_EARLIER)
        )
        if is_split:
            carried_max = F.max(F.max(value_col)).over(
                self._pieces_of_group.rowsBetween(*_EARLIER)
            )
            piece_stats = rows.groupBy(*self._by, "_slice").agg(
                carried_max.alias("_inherited")
            )
            # Only a slice's first group can have rows in earlier slices: at most one row per slice.
            rows = self._beside(
                rows, F.broadcast(piece_stats.where(F.isnotnull("_inherited")))
            )
            preceding_max = F.greatest(preceding_max, "_inherited")
        return rows.select(*self._columns, preceding_max.alias(name))

    @cached_property
    def _finely_sliced(self) -> tuple[DataFrame, bool]:
        """The rows with finer-grained ``_slice`` IDs, and whether they span multiple slices."""
        count, max_row_id = self._tagged.agg(F.count("*"), F.max("_row")).first()
        rows_per_slice = max(FINE_SLICE_ROWS, math.ceil(count / MAX_FINE_SLICES))
        rows = self._tagged.withColumn("_slice", F.expr(f"_row div {rows_per_slice}"))
        return rows, count > 0 and max_row_id >= rows_per_slice

    def _summed_pieces(
        self, rows: DataFrame, weights: Mapping[str, Column]
    ) -> DataFrame:
        """For each piece, sum each weight over the preceding pieces, the piece and its group."""
        sums = [
            F.sum(weight).alias(f"{name}_within") for name, weight in weights.items()
        ]
        piece_stats = rows.groupBy(*self._by, "_slice").agg(
            F.min("_row").alias("_first"), *sums
        )
        preceding_window = self._pieces_of_group.rowsBetween(*_EARLIER)
        group_window = self._pieces_of_group.rowsBetween(*_ALL)
        window_cols = {"_pieces": F.count("*").over(group_window)}
        for name in weights:
            weight_sum = F.sum(f"{name}_within")
            window_cols[f"{name}_before"] = F.coalesce(
                weight_sum.over(preceding_window), F.lit(0)
            )
            window_cols[f"{name}_total"] = weight_sum.over(group_window)
        return piece_stats.withColumns(window_cols)

    def _beside(self, rows: DataFrame, piece_stats: DataFrame) -> DataFrame:
        """Left join ``rows`` to ``piece_stats`` on group and slice, using null-safe equality."""
        join_keys = {key: f"_piece_{key}" for key in (*self._by, "_slice")}
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in join_keys.items()
        ]
        return rows.join(
            piece_stats.withColumnsRenamed(join_keys), join_condition, "left"
        )

    def _overall_shift_and_size(self) -> tuple[Column, Column]:
        """Return the offset that converts ``_row`` to a 0-based global rank, and the row count."""
        slice_stats = self._tagged.groupBy("_slice").agg(F.min("_row"), F.count("*"))
        offsets, total_rows = {}, 0
        for slice_id, first_row_id, row_count in sorted(slice_stats.collect()):
            offsets[slice_id] = total_rows - first_row_id
            total_rows += row_count
        offsets_sql = ", ".join(
            f"{offsets.get(n, 0)}L" for n in range(max(offsets, default=0) + 1)
        )
        return F.expr(f"array({offsets_sql})[_slice]"), F.lit(total_rows).cast("long")


def ordinal_rank(
    df: DataFrame, name: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``name`` and the group size as ``<name>_total``."""
    return SortedPartitions(df, order, by).ranks(name)


def search_sorted(
    value: Column, boundaries: Sequence[int | str], kind: DataType
) -> Column:
    """Count the sorted ``boundaries`` of type ``kind`` that are <= ``value`` by binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), ArrayType(kind))
    steps = F.lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
