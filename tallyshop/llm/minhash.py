"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

The probability that two signatures agree in a coordinate equals the Jaccard similarity of their
sets. Documents are indexed by (coordinate, value), collisions are counted by merging the short
posting lists and skipping the long ones, and pairs with enough collisions are verified against
their full shingle sets. ``linking`` distributes this work across the cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshop.llm.kernels.overlap import OverlapIndex
from tallyshop.llm.kernels.ragged import RaggedArray
from tallyshop.llm.kernels.words import Words, combine_hashes, mix64, hash_shingles
from tallyshop.llm.linking import Matcher, SetSimilarity, find_similarity_components


@dataclass(frozen=True)
class MinHash(SetSimilarity):
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_rate`` bounds the false negative rate: the probability that a pair exactly at the
    threshold has too few collisions to be verified. The rate falls steeply for more similar pairs,
    and identical sets are never missed.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 64
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.min_collisions < 1:
            raise ValueError(
                "The similarity must be 1 to 100, with enough coordinates to find it."
            )

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision threshold that satisfies ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def sets(self, texts: pa.Array) -> RaggedArray:
        return hash_shingles(
            Words.between_spaces(texts).hashes, self.shingle_words
        ).distinct()

    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Return one hash per (coordinate, value) pair of each signature."""
        starts = sets.offsets[:-1][sets.sizes > 0]
        # Multiplying by an odd number permutes the 64-bit integers.
        factors = mix64(np.arange(1, self.coordinates + 1)) | 1
        min_hashes = np.array(
            [np.minimum.reduceat(sets.values * factor, starts) for factor in factors]
        )
        keys = combine_hashes(min_hashes.T, factors).ravel()
        return RaggedArray.from_sizes(keys, self.coordinates * (sets.sizes > 0))

    def shared_keys(self, size: Column) -> Column:
        return F.lit(self.min_collisions)

    def matcher(self, sets: RaggedArray) -> Matcher:
        return _CollisionMatcher(self, sets)


class _CollisionMatcher:
    def __init__(self, settings: MinHash, sets: RaggedArray):
        self._settings = settings
        self._signatures = OverlapIndex(settings.keys(sets))
        self._sets = OverlapIndex(sets)

    def candidates(self, row: int) -> np.ndarray:
        return self._signatures.candidates(row, self._settings.min_collisions)

    def confirm(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        meets_threshold = (
            self._signatures.overlaps(row, candidate_rows)
            >= self._settings.min_collisions
        )
        return self._sets.alike(
            row, candidate_rows[meets_threshold], self._settings.percent
        )


def find_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return one ``(doc_id, n_shingles, component_id, kept)`` row for each row of ``docs``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size
    forms a single shingle. ``component_id`` is the smallest id in the connected component, and
    ``kept`` is true if that is the row's own id.

    Null or blank texts never match. Rows with a null id never match either; they are kept, with a
    null ``component_id``. Duplicate rows produce duplicate results. Other columns are ignored.
    """
    components = find_similarity_components(docs, settings).withColumnRenamed(
        "size", "n_shingles"
    )
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null
    id are kept.
    """
    kept_ids = find_near_duplicates(docs, settings).where("kept").select("doc_id")
    kept_docs = docs.join(kept_ids.hint("shuffle_hash"), "doc_id", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    deduplicated = kept_docs.select(
        F.struct("*").alias("row"), row_number.alias("place")
    ).where("place = 1")
    return docs.where(F.col("doc_id").isNull()).unionByName(
        deduplicated.select("row.*")
    )
