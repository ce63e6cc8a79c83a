"""Test MinHash deduplication against brute force, with groups spanning many small blocks."""

import random

import pytest
from pyspark.sql import functions as F

from tallyshop.llm import linking
from tallyshop.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, simulate_executor_loss


def shingle_set(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def make_edge_case_texts() -> list:
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    excluded_base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    texts = [*EDGE_CASE_TEXTS, "again " * 5, *[base_text] * 40]
    texts += [
        replace_random_words(rng, base_text, rng.randint(1, 6)) for _ in range(150)
    ]
    texts += [replace_random_words(rng, excluded_base_text, 3) for _ in range(80)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 60))}" for _ in range(80)
    ]
    texts.append(generate_text(rng, 100))
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 2))
    # A Jaccard similarity of 3/4 just meets the threshold; 5/7 does not.
    texts += [
        "a b c d e f g",
        "A b c d e f g h",
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 10 11",
    ]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force_after_executor_loss(wide_spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 9000)
    texts = make_edge_case_texts()
    shingle_sets = [shingle_set(text) for text in texts]
    component_ids = brute_force_components(shingle_sets)
    result_df = find_near_duplicates(documents(wide_spark, texts))
    result_df.collect()
    simulate_executor_loss(wide_spark)
    assert_rows_equal(
        result_df,
        [
            (n, len(shingle_sets[n]), component_id, n == component_id)
            for n, component_id in enumerate(component_ids)
        ],
    )


def test_links_large_cluster_without_enumerating_all_pairs(spark):
    text = F.concat_ws(" ", F.lit(generate_text(random.Random(2), 60)), "id").alias(
        "text"
    )
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), text)
    assert_rows_equal(
        find_near_duplicates(docs).groupBy("component_id").count(), [(0, 20_000)]
    )


def test_duplicate_rows_do_not_cause_task_skew(spark):
    class SizeLimitedMinHash(MinHash):
        def matcher(self, sets):
            if len(sets) > 2:
                raise MemoryError(f"{len(sets)} sets met in one task.")
            return super().matcher(sets)

    docs = documents(
        spark, ["a b c d e f g", *["a b c d e f g h"] * 500], doc_id=[1, *[2] * 500]
    )
    result_df = find_near_duplicates(docs, SizeLimitedMinHash())
    assert_rows_equal(result_df, [(1, 3, 1, True), *[(2, 4, 1, False)] * 500])


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A B"),
        (1, "A B"),
        (None, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    conflicting_df = docs.select(
        *(F.lit(7).alias(name) for name in ("kept", "row", "place")), "*"
    )
    assert_rows_equal(
        drop_near_duplicates(conflicting_df), [(7, 7, 7, *row) for row in rows[2:]]
    )


def test_min_collisions_is_derived_from_miss_rate():
    assert MinHash().min_collisions == 32
    assert MinHash(miss_rate=1e-9).min_collisions < 32
    assert MinHash(percent=100).min_collisions == 64
    with pytest.raises(ValueError):
        MinHash(coordinates=4)
