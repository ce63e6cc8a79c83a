"""Test distributed n-gram counts, mixture weights and scores against an in-memory reference."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyshop.llm import count_exchange, language_model, ngram_counts
from tallyshop.llm.language_model import (
    FREQUENCY_CLASSES,
    maximise_likelihood,
    score_documents,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_words
from tests.support import assert_rows_equal, collect_dicts

ORDER = 3


def events(text):
    """Return each token with its contexts of 0, 1 and 2 preceding tokens."""
    padded = ["start"] * (ORDER - 1) + [*split_words(text), "end"]
    positions = range(ORDER - 1, len(padded))
    return [
        (padded[pos], [tuple(padded[pos - n : pos]) for n in range(ORDER)])
        for pos in positions
    ]


def count_ngrams(texts):
    pairs = [
        (context, token)
        for t in texts
        for token, contexts in events(t)
        for context in contexts
    ]
    return Counter(pairs), Counter(context for context, _ in pairs)


def estimates(text, counts, vocab_size, held_out_counts=(Counter(), Counter())):
    for token, contexts in events(text):
        context_counts = [
            counts[1][context] - held_out_counts[1][context] for context in contexts
        ]
        token_counts = [
            counts[0][context, token] - held_out_counts[0][context, token]
            for context in contexts
        ]
        max_order = sum(map(bool, context_counts))
        frequency_class = (
            context_counts[max_order - 1].bit_length() if max_order > 1 else 0
        )
        bucket = max_order * FREQUENCY_CLASSES + frequency_class
        yield bucket, [
            1 / (vocab_size + 1),
            *(count / max(n, 1) for count, n in zip(token_counts, context_counts)),
        ]


def generate_markov_texts(count):
    """Generate texts in which each word is usually determined by the previous two."""
    rng, texts = random.Random(1), []
    for _ in range(count):
        words = [rng.randrange(12), rng.randrange(12)]
        while len(words) < 40:
            next_word = (words[-1] + 5 * words[-2]) % 12
            words.append(next_word if rng.random() < 0.8 else rng.randrange(900))
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


def test_weights_and_scores_match_reference_model(wide_spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "CHUNK_TOKENS", 1000)
    monkeypatch.setattr(ngram_counts, "RANGE_TOKENS", 2000)
    monkeypatch.setattr(count_exchange, "BITS_PER_STEP", 2)
    wide_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    texts = [*generate_markov_texts(300), *EDGE_CASE_TEXTS, "one"]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 5]
    docs = documents(wide_spark, texts)
    is_training = F.col("doc_id") % 5 != 0
    counts = count_ngrams(train_texts)
    num_tokens = counts[1][()]
    vocab_size = sum(not context for context, _ in counts[0])

    weights = language_model.fit_mixture_weights(
        ngram_counts.count_ngrams(docs, is_training, ORDER)
    )
    held_out = [
        estimate
        for t in train_texts
        for estimate in estimates(t, counts, vocab_size, count_ngrams([t]))
    ]
    buckets, exact_probs = map(np.array, zip(*held_out))
    unpooled_weights = maximise_likelihood(
        buckets, np.ones(len(buckets)), exact_probs.T, weights
    )
    log_likelihoods = [
        np.log((w[:, buckets] * exact_probs.T).sum(0)).mean()
        for w in (weights, unpooled_weights)
    ]
    assert log_likelihoods[0] == pytest.approx(log_likelihoods[1], abs=0.002)
    assert weights.sum(0) == pytest.approx(1)

    def compute_expected_row(doc_id, text):
        unigram_counts = [counts[0][(), token] for token, _ in events(text)]
        base_score = math.fsum(
            math.log10((n + 1) / (num_tokens + vocab_size + 1)) for n in unigram_counts
        )
        mixture_probs = (
            weights[:, bucket] @ probs
            for bucket, probs in estimates(text, counts, vocab_size)
        )
        score = math.fsum(map(math.log10, mixture_probs))
        return (
            doc_id,
            doc_id % 5 != 0,
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            num_tokens,
            base_score,
            score,
        )

    monkeypatch.setattr(count_exchange, "BITS_PER_STEP", 11)
    scores = score_documents(
        docs.withColumn("training", F.lit("own")), is_training
    ).toArrow()
    assert_rows_equal(
        scores.drop_columns("perplexity"),
        [compute_expected_row(*row) for row in enumerate(texts)],
    )
    test_rows = [
        row
        for row in collect_dicts(scores)
        if not row["training"] and row["doc_id"] < 300
    ]
    assert sum(row["score"] for row in test_rows) > 0.7 * sum(
        row["base_score"] for row in test_rows
    )


def test_expectation_maximisation_recovers_weights_per_bucket():
    buckets = np.array([0, 0, 1, 1])
    token_counts = np.array([9e5, 1e5, 2e5, 8e5])
    weights = maximise_likelihood(
        buckets, token_counts, np.tile(np.eye(2), 2), np.full((2, 3), 0.5)
    )
    assert weights[0] == pytest.approx([0.9, 0.2, 0.5], abs=1e-4)


def test_perplexity_is_one_without_training_rows(spark):
    docs = documents(spark, ["a b", "a b", None], doc_id=[1, 1, None])
    scores = score_documents(docs, F.lit(None).cast("boolean"), order=2)
    default_metrics = (0, 0, 0.0, 0.0, 1.0)
    assert_rows_equal(
        scores,
        [
            (1, False, 3, *default_metrics),
            (1, False, 3, *default_metrics),
            (None, False, 1, *default_metrics),
        ],
    )
