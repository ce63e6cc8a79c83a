"""Test spot signatures and their similarity clusters against a pure-Python reference."""

import base64
import random

import pyarrow as pa
import pytest

from tallyshop.llm import linking
from tallyshop.llm.spot_signatures import (
    SpotSigs,
    fingerprint,
    fingerprint_similarity,
    find_similar_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    split_alphanumeric_words,
    generate_text,
)
from tests.support import assert_rows_equal, collect_tuples


def compute_expected_signatures(text, settings=SpotSigs()):
    words = split_alphanumeric_words(text)
    anchors = set(settings.anchors.split())
    anchor_positions = [
        pos for pos, word in enumerate(words) if word in anchors
    ] or range(len(words))

    def build_chain(pos):
        content_words = [word for word in words[pos + 1 :] if word not in anchors]
        return content_words[settings.distance - 1 :: settings.distance][
            : settings.chain_length
        ]

    return {(words[pos], *build_chain(pos)) for pos in anchor_positions}


def generate_article(rng, num_phrases):
    anchors = rng.choices(["the", "Of", "is a"], k=num_phrases)
    return " ".join(f"{anchor} {generate_text(rng, 2)}," for anchor in anchors)


@pytest.mark.parametrize(
    "settings", [SpotSigs(), SpotSigs("the is", chain_length=3, distance=2)]
)
def test_chains_skip_stopwords_and_end_at_document_boundary(settings):
    rng = random.Random(3)
    texts = [
        None,
        "the",
        "the the ka",
        "ka lo",
        *(generate_article(rng, n) for n in range(40)),
    ]
    signature_sets = [set(row) for row in settings.sets(pa.array(texts))]
    expected = [compute_expected_signatures(text, settings) for text in texts]
    overlap_counts = [len(a & b) for a in signature_sets for b in signature_sets]
    assert overlap_counts == [len(a & b) for a in expected for b in expected]


def test_fingerprint_ignores_case_punctuation_and_boilerplate(spark):
    body = "The cat sat on a warm mat, and the dog slept."
    pairs = [
        (body, f"Home | Login | {body.upper()} Imprint"),
        (body, "The cat sat"),
        (None, "?"),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    similarity_df = pairs_df.select(
        fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    )
    assert collect_tuples(similarity_df) == [(1,), (0.2,), (1,)]


def test_fingerprint_falls_back_to_all_words_for_edge_case_texts(spark):
    fingerprints = collect_tuples(
        documents(spark, EDGE_CASE_TEXTS).select(fingerprint("text"))
    )
    assert [len(base64.b64decode(encoded)) // 8 for (encoded,) in fingerprints] == [
        0,
        0,
        0,
        1,
        1,
        4,
        5,
        1,
        1,
        3,
    ]
    assert fingerprints[3] == fingerprints[4]


def test_length_partitioning_and_prefix_filtering_match_brute_force(
    wide_spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 4000)
    rng, texts = random.Random(4), [None, "", "the", "the"]
    for num_phrases in range(1, 60):
        text = generate_article(rng, num_phrases)
        texts += [
            text,
            f"{text} {generate_article(rng, num_phrases // 3)}",
            replace_random_words(rng, text, num_phrases // 5),
        ]
    signature_sets = [compute_expected_signatures(text) for text in texts]
    expected = [
        (n, len(signature_sets[n]), component_id)
        for n, component_id in enumerate(brute_force_components(signature_sets))
    ]
    assert_rows_equal(find_similar_documents(documents(wide_spark, texts)), expected)
