"""Test word tokenisation, shingling and the overlap index against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyshop.llm.kernels.overlap import OverlapIndex
from tallyshop.llm.kernels.packing import pack, unpack
from tallyshop.llm.kernels.ragged import RaggedArray
from tallyshop.llm.kernels.words import Words, hash_shingles
from tallyshop.llm.tasks import text_slices
from tests.llm.support import split_alphanumeric_words, split_words

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def text_batches(*fragments: str):
    return st.lists(
        st.none() | st.lists(st.sampled_from(fragments), max_size=25).map("".join)
    )


def assert_one_to_one(hashes: RaggedArray, expected: list[list]) -> None:
    assert hashes.sizes.tolist() == [len(row) for row in expected]
    flattened = [item for row in expected for item in row]
    assert (
        len(set(zip(flattened, hashes.values)))
        == len(set(flattened))
        == len(set(hashes.values))
    )


@deterministic_settings
@given(
    text_batches(
        "a", "A", "abcdefgh", "hgfedcba", " ", "\v", "\0", "É", "é", "\x85", "\xa0"
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert_one_to_one(
        Words.between_spaces(sliced).hashes, [split_words(text) for text in texts]
    )


@deterministic_settings
@given(text_batches("a", "É", "é", "7", "語", " ", "-", "«", "”", "。", "\xa0"))
def test_splits_on_punctuation_and_spans_use_code_point_offsets(texts):
    words = Words.without_punctuation(pa.array(texts, pa.string()))
    assert_one_to_one(words.hashes, [split_alphanumeric_words(text) for text in texts])
    for row_id, text in enumerate(texts):
        for pos, word in enumerate(split_alphanumeric_words(text)):
            assert text[slice(*words.span(row_id, pos, pos))].lower() == word


@deterministic_settings
@given(text_batches("a ", "b "))
def test_short_text_yields_one_shingle_and_shingles_do_not_cross_documents(texts):
    rows = [split_words(text) for text in texts]
    expected = [
        [tuple(r[i : i + 3]) for i in range(max(len(r) - 2, bool(r)))] for r in rows
    ]
    hashes = Words.between_spaces(pa.array(texts, pa.string())).hashes
    assert_one_to_one(hash_shingles(hashes, 3), expected)


@deterministic_settings
@given(st.lists(st.sets(st.integers(0, 12)), min_size=1), st.integers(1, 6))
def test_skipping_long_posting_lists_misses_no_candidates(sets, min_overlap):
    index = OverlapIndex(
        RaggedArray.from_arrow(pa.array(map(sorted, sets), pa.list_(pa.int64())))
    )
    for row_id, query_set in enumerate(sets):
        overlap_counts = [len(query_set & other_set) for other_set in sets[:row_id]]
        assert index.overlaps(row_id, np.arange(row_id)).tolist() == overlap_counts
        expected_ids = {
            other_id
            for other_id, count in enumerate(overlap_counts)
            if count >= min_overlap
        }
        assert expected_ids <= set(index.candidates(row_id, min_overlap))


@deterministic_settings
@given(st.lists(st.integers(0, 2**64 - 1), min_size=1))
def test_integer_packing_round_trips(values):
    assert unpack(pack(np.array(values, np.uint64)), np.uint64).tolist() == values


def test_text_slices_split_on_row_boundaries_and_cover_all_rows():
    texts = pa.array(["ab", None, "c" * 25, "d", "e" * 5])
    assert text_slices(texts, 10) == [slice(0, 2), slice(2, 4), slice(4, 5)]
    assert text_slices(texts[:0], 10) == [slice(0, 0)]
