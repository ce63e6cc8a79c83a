"""An inverted index for set similarity search within one block."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tallyshop.llm.kernels.ragged import RaggedArray, ranges


class OverlapIndex:
    """An index over sets of hashes, one set per row. Rows must not contain duplicate hashes."""

    def __init__(self, sets: RaggedArray):
        unique_hashes, hash_ids = np.unique(sets.values, return_inverse=True)
        self.sizes = sets.sizes
        # Drop hashes that occur in only one set, as they cannot contribute to an overlap.
        self._sets = sets.holding(hash_ids).where(np.bincount(hash_ids)[hash_ids] > 1)
        self._marked = np.zeros(len(unique_hashes), bool)

    @cached_property
    def _postings(self) -> tuple[np.ndarray, RaggedArray, RaggedArray]:
        """Posting lists of rows by hash, plus each entry's list offset and count of earlier rows."""
        sets = self._sets
        order = np.argsort(sets.values, kind="stable")
        positions = np.empty_like(order)
        positions[order] = np.arange(len(order))
        lengths = np.bincount(sets.values)
        starts = (np.cumsum(lengths) - lengths)[sets.values]
        return (
            sets.owners[order],
            sets.holding(starts),
            sets.holding(positions - starts),
        )

    def candidates(self, row: int, min_overlap: int) -> np.ndarray:
        """Return earlier rows that may share ``min_overlap`` hashes with ``row``, most likely first.

        A match must appear in at least one of any ``size - min_overlap + 1`` posting lists of
        ``row``, so only the shortest lists are merged (Li, Lu and Lu, 2008). Additional lists are
        merged when cheap, and each one raises the count that a candidate must reach by one.
        """
        rows, starts, lengths = self._postings
        length_order = np.argsort(lengths[row])
        prefix_len = len(length_order) - min_overlap + 1
        if prefix_len < 1:
            return rows[:0]
        merge_costs = np.cumsum(lengths[row][length_order])
        selected_lists = length_order[
            : np.searchsorted(merge_costs, 2 * merge_costs[prefix_len - 1], "right")
        ]
        counts = np.bincount(
            rows[ranges(starts[row][selected_lists], lengths[row][selected_lists])]
        )
        candidate_rows = np.flatnonzero(counts > len(selected_lists) - prefix_len)
        return candidate_rows[np.argsort(-counts[candidate_rows], kind="stable")]

    def overlaps(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Count the hashes that ``row`` shares with each candidate row."""
        candidate_sets = self._sets.take(candidate_rows)
        self._marked[self._sets[row]] = True
        overlap = candidate_sets.holding(self._marked[candidate_sets.values]).sums()
        self._marked[self._sets[row]] = False
        return overlap

    def alike(
        self, row: int, candidate_rows: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the candidate rows whose Jaccard similarity to ``row`` is at least ``min_percent``."""
        row_size = self.sizes[row]
        candidate_sizes = self.sizes[candidate_rows]
        max_overlap = np.minimum(
            self._sets.sizes[row], self._sets.sizes[candidate_rows]
        )
        candidate_rows = candidate_rows[
            100 * max_overlap
            >= min_percent * (row_size + candidate_sizes - max_overlap)
        ]
        overlap = self.overlaps(row, candidate_rows)
        return candidate_rows[
            100 * overlap
            >= min_percent * (row_size + self.sizes[candidate_rows] - overlap)
        ]
