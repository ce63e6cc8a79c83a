"""Test source targets against an iterative redistribution reference, and resampled row counts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyshop.llm import mixing
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_words
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples

SOURCE_SCHEMA = "source string, source_size long, weight int"


def compute_expected_targets(sources, share):
    targets = {name: 0.0 for name, _, _ in sources}
    remaining_budget = share * sum(s for _, s, _ in sources)
    uncapped = {name: (3.0 * size, weight) for name, size, weight in sources if weight}
    while uncapped:
        budget_per_weight = remaining_budget / sum(
            weight for _, weight in uncapped.values()
        )
        capped = [
            name
            for name, (limit, weight) in uncapped.items()
            if budget_per_weight * weight > limit
        ]
        if not capped:
            return targets | {
                name: budget_per_weight * weight
                for name, (_, weight) in uncapped.items()
            }
        for name in capped:
            targets[name], _ = uncapped.pop(name)
            remaining_budget -= targets[name]
    return targets


@pytest.mark.parametrize("share", [1.0, 5.0])
def test_caps_targets_at_three_times_source_size_and_redistributes_excess(
    wide_spark, share
):
    rng = random.Random(1)
    names = [None, *map(str, range(60))]
    sources = [
        (name, rng.randrange(9) ** 4, rng.choice([None, 0, 1, 2, 5])) for name in names
    ]
    rates_df = mixing.compute_sampling_rates(
        wide_spark.createDataFrame(sources, SOURCE_SCHEMA), share
    )
    assert_rows_equal(
        rates_df.select("source", "target"),
        compute_expected_targets(sources, share).items(),
    )
    assert rates_df.agg(F.max("rate")).first()[0] == 3


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    expected = [("B", 5.0), ("a", 2.0), ("\uffff", 1.0), ("😀", 5.0), (None, 2.0)]
    sources_df = spark.createDataFrame(
        [row[:1] for row in reversed(expected)], "source string"
    )
    assert_rows_equal(mixing.with_round_robin_weights(sources_df, [5, 2, 1]), expected)


def test_word_count_splits_only_on_ascii_whitespace(spark):
    counts_df = documents(spark, EDGE_CASE_TEXTS).select(mixing.word_count("text"))
    assert collect_tuples(counts_df) == [
        (len(split_words(text)),) for text in EDGE_CASE_TEXTS
    ]


def test_copies_per_document_equal_floor_or_ceiling_of_rate(spark):
    source_expr = "array('up', 'down', NULL, 'unrated')[id % 4] AS source"
    docs = spark.range(16_000).selectExpr("id AS doc_id", source_expr, "'own' AS rate")
    source_rates = [("up", 2.25), ("down", 0.5), (None, 3.0)]
    rates_df = spark.createDataFrame(source_rates, "source string, rate double")
    mixed_df = mixing.resample_by_source(docs, rates_df)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed_df))
    copies = Counter(collect_tuples(mixed_df))
    for name, rate in source_rates:
        counts = [copies[row] for row in collect_tuples(docs) if row[1] == name]
        assert set(counts) <= {rate // 1, -(-rate // 1)}
        assert sum(counts) / len(counts) == pytest.approx(rate, abs=0.03)
    assert (
        Counter(
            collect_tuples(mixing.resample_by_source(docs.repartition(3), rates_df))
        )
        == copies
    )
    assert (
        Counter(collect_tuples(mixing.resample_by_source(docs, rates_df, seed=1)))
        != copies
    )
