"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature consists of a stop word (the anchor) and a chain of the content words that follow it.
Stop words are frequent in prose and rare in menus and tables, so signatures capture a page's main
content rather than its boilerplate. A fingerprint is the set of a text's signatures.
"""

from __future__ import annotations

import base64
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.llm.kernels.overlap import OverlapIndex
from tallyshop.llm.kernels.ragged import RaggedArray, lookup_indices
from tallyshop.llm.kernels.words import Words, combine_hashes
from tallyshop.llm.linking import Matcher, SetSimilarity, find_similarity_components
from tallyshop.llm.tasks import prepare_workers, text_slices

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from had has have in is it of on or that the this to was were with
    als auf das dem den der des die ein eine für hat im ist mit nicht sich sind und von war zu
    au avec dans de du en est et la le les par pas pour que qui sont sur un une
    al con del el es las los no para por se son su una y
"""


@dataclass(frozen=True)
class SpotSigs(SetSimilarity):
    """SpotSigs signature extraction and matching.

    Each anchor is chained to ``chain_length`` content words, taking every ``distance``-th word.
    Chains are truncated at the end of the text. If a text has no anchors, every word is used as
    one. Texts match if the Jaccard similarity of their signature sets is at least ``percent``.
    """

    anchors: str = STOP_WORDS
    chain_length: int = 2
    distance: int = 1
    percent: int = 75

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.chain_length, self.distance) < 1:
            raise ValueError(
                "The similarity must be 1 to 100, and chains must lead somewhere."
            )

    @cached_property
    def _anchor_hashes(self) -> np.ndarray:
        return Words.without_punctuation(pa.array([self.anchors])).hashes.values

    def sets(self, texts: pa.Array) -> RaggedArray:
        words = Words.without_punctuation(texts).hashes
        positions = words.holding(np.arange(len(words.values)))
        is_anchor = lookup_indices(self._anchor_hashes, words.values) >= 0
        lacks_anchors = words.holding(is_anchor).sums() == 0
        anchor_positions = positions.where(
            is_anchor | np.repeat(lacks_anchors, words.sizes)
        )
        content_words = words.where(~is_anchor)
        # For each anchor: index of the last content word at or before it, and its text's end offset.
        content_indices = np.cumsum(~is_anchor)[anchor_positions.values] - 1
        end_offsets = np.repeat(content_words.offsets[1:], anchor_positions.sizes)
        padded_content = np.append(content_words.values, np.uint64(0))
        chain = [words.values[anchor_positions.values]]
        for _ in range(self.chain_length):
            content_indices += self.distance
            chain.append(
                padded_content[
                    np.where(content_indices < end_offsets, content_indices, -1)
                ]
            )
        return anchor_positions.holding(combine_hashes(*chain)).distinct()

    def shared_keys(self, size: Column) -> Column:
        return F.ceil(size * self.percent / 100)

    def lists(self, prefix: Column, size: Column) -> Column:
        """Return posting list keys by size bucket. Similar sets have equal or adjacent buckets."""
        size_bucket = F.floor(F.log(size) / math.log(101 / self.percent))
        bucket_keys = F.transform(prefix, lambda key: F.xxhash64(key, size_bucket))
        return F.concat(
            bucket_keys,
            F.transform(prefix, lambda key: F.xxhash64(key, size_bucket + 1)),
        )

    def matcher(self, sets: RaggedArray) -> Matcher:
        return _JaccardMatcher(sets, self.percent)


class _JaccardMatcher:
    def __init__(self, sets: RaggedArray, percent: int):
        self._sets = OverlapIndex(sets)
        self._percent = percent

    def candidates(self, row: int) -> np.ndarray:
        return self._sets.candidates(
            row, math.ceil(self._sets.sizes[row] * self._percent / 100)
        )

    def confirm(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return self._sets.alike(row, candidates, self._percent)


def fingerprint(text: Column | str, config: SpotSigs = SpotSigs()) -> Column:
    """Return the sorted 64-bit signatures of the full text, encoded as Base64.

    The fingerprint is independent of other rows and ignores case and punctuation. Null texts and
    texts without words produce an empty fingerprint.
    """
    prepare_workers(SparkSession.active())

    @F.arrow_udf("string")
    def spot_signatures(texts: pa.Array) -> pa.Array:
        signature_sets = (
            row for chunk in text_slices(texts) for row in config.sets(texts[chunk])
        )
        return pa.array(
            [base64.b64encode(row.astype("<u8")) for row in signature_sets], pa.string()
        )

    return spot_signatures(F.make_valid_utf8(text))


def _jaccard(left: str | None, right: str | None) -> float | None:
    if left is None or right is None:
        return None
    signatures = np.sort(
        np.frombuffer(base64.b64decode(left) + base64.b64decode(right), "<u8")
    )
    intersection_size = np.count_nonzero(signatures[1:] == signatures[:-1])
    return (
        intersection_size / (len(signatures) - intersection_size)
        if len(signatures)
        else 1.0
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fingerprints' Jaccard similarity: 1 if both are empty, null if either is null."""
    prepare_workers(SparkSession.active())

    @F.arrow_udf("double")
    def jaccard(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_jaccard, left_batch.to_pylist(), right_batch.to_pylist()), pa.float64()
        )

    return jaccard(left, right)


def find_similar_documents(docs: DataFrame, config: SpotSigs = SpotSigs()) -> DataFrame:
    """Cluster near-duplicates, returning ``(doc_id, n_signatures, component_id)`` per input row.

    ``component_id`` is the smallest id in the document's connected component of the similarity
    graph. Length and prefix filtering only prune pairs that cannot match, so the result is exact.

    Texts without words and rows with a null id never match. Duplicate input rows produce duplicate
    output rows. Other columns are ignored.
    """
    return find_similarity_components(docs, config).withColumnRenamed(
        "size", "n_signatures"
    )
