"""Scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of each order. Mixture weights are bucketed by the longest context seen in training and the log2 of
its frequency. They are fitted by expectation-maximisation (EM) on leave-one-out counts: each
training document is removed from the counts in turn and predicted from the remaining documents.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.llm.kernels.words import combine_hashes
from tallyshop.llm.ngram_counts import Chunk, CountedCorpus, CorpusTotals, count_ngrams
from tallyshop.llm.tasks import discarding_shuffles

MAX_ORDER = 4
FREQUENCY_CLASSES = 64
# Number of log2 bins. Held-out tokens in a bucket are pooled if their max-normalised estimates fall
# in the same bins. Capping the bins bounds the number of pools regardless of corpus size.
POWERS = 16
EM_ITERATIONS = 60
# Prior pseudo-count that shrinks a bucket's weights towards those of all buckets of the same order.
PRIOR_TOKENS = 4


def _estimate_probabilities(
    chunk: Chunk,
    counts: list[np.ndarray],
    n_docs: int,
    token_totals: np.ndarray,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability per n-gram order. Order 0 is uniform."""
    context_counts = [
        token_totals,
        *(chunk.preceding(count, at_start=n_docs) for count in counts[:-1]),
    ]
    probs = np.full((len(counts) + 1, len(token_totals)), 1 / (vocab_size + 1))
    buckets = np.zeros(len(token_totals), np.int64)
    for order, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        probs[order] = count / np.maximum(context_count, 1)
        frequency_class = np.frexp(context_count)[1] if order > 1 else 0
        buckets = np.where(
            context_count > 0, order * FREQUENCY_CLASSES + frequency_class, buckets
        )
    return buckets, probs


def _pool_held_out_estimates(
    totals: CorpusTotals, chunk: Chunk, counts: list[np.ndarray]
) -> pa.Table:
    """Compute leave-one-document-out estimates for the training tokens and sum them by pool."""
    doc_indices = chunk.tokens.owners
    for order, count in enumerate(counts, 1):
        doc_ngrams = combine_hashes(doc_indices.astype(np.uint64), chunk.ngrams(order))
        _, inverse, in_doc_counts = np.unique(
            doc_ngrams, return_inverse=True, return_counts=True
        )
        count -= in_doc_counts[inverse] * chunk.is_training
    token_totals = totals.tokens - chunk.tokens.sizes[doc_indices]
    buckets, probs = _estimate_probabilities(
        chunk, counts, totals.texts - 1, token_totals, totals.vocabulary
    )
    pool_keys, probs = buckets[chunk.is_training], probs.compress(
        chunk.is_training, axis=1
    )
    probs /= probs.max(0)
    for row in probs:
        pool_keys = (
            pool_keys * POWERS + 1 - np.frexp(np.maximum(row, 2.0 ** (1 - POWERS)))[1]
        )
    encoded = pa.array(pool_keys).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    sums = (np.bincount(inverse, row).astype(float) for row in probs)
    sums = {f"order_{order}": pool_sums for order, pool_sums in enumerate(sums)}
    return pa.table(
        {"pool": encoded.dictionary, "tokens": np.bincount(inverse), **sums}
    )


def maximise_likelihood(
    buckets: np.ndarray,
    token_counts: np.ndarray,
    estimates: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit weights by order and bucket with EM, from pooled token counts and per-order estimates."""
    weights = prior
    for _ in range(EM_ITERATIONS):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= token_counts / responsibilities.sum(0)
        expected_counts = [
            np.bincount(buckets, row, prior.shape[1]) for row in responsibilities
        ]
        smoothed_counts = expected_counts + PRIOR_TOKENS * prior
        weights = smoothed_counts / smoothed_counts.sum(0)
    return weights


def fit_mixture_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit mixture weights by order and bucket. Orders with an unseen context get zero weight."""
    n_orders = corpus.order + 1
    order_cols = [f"order_{order}" for order in range(n_orders)]
    schema = ", ".join(
        ["pool long", "tokens long", *(f"{name} double" for name in order_cols)]
    )
    pools = corpus.map_chunks(
        functools.partial(_pool_held_out_estimates, corpus.totals), schema
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("tokens", *order_cols)]
    with discarding_shuffles(pools.sparkSession):
        table = pools.groupBy("pool").agg(*agg_exprs).toArrow().sort_by("pool")
    buckets = table["pool"].to_numpy() // POWERS**n_orders
    token_counts = table["tokens"].to_numpy()
    estimates = np.array([table[name].to_numpy() for name in order_cols])
    uniform = np.triu(np.ones((n_orders, n_orders))) / np.arange(1, n_orders + 1)
    prior = maximise_likelihood(
        buckets // FREQUENCY_CLASSES, token_counts, estimates, uniform
    )
    return maximise_likelihood(
        buckets, token_counts, estimates, prior.repeat(FREQUENCY_CLASSES, axis=1)
    )


def _score_chunk(
    totals: CorpusTotals, weights: np.ndarray, chunk: Chunk, counts: list[np.ndarray]
) -> pa.Table:
    token_totals = np.full(len(counts[0]), totals.tokens)
    buckets, probs = _estimate_probabilities(
        chunk, counts, totals.texts, token_totals, totals.vocabulary
    )
    interpolated_probs = sum(
        weight[buckets] * prob for weight, prob in zip(weights, probs)
    )
    add_one_probs = (counts[0] + 1) / (totals.tokens + totals.vocabulary + 1)
    metrics = {
        "n_known": chunk.tokens.holding(counts[0] > 0).sums(),
        "train_tokens": np.full(len(chunk.tokens), totals.tokens),
        "base_score": chunk.tokens.holding(np.log10(add_one_probs)).sums(np.float64),
        "score": chunk.tokens.holding(np.log10(interpolated_probs)).sums(np.float64),
    }
    return pa.table(
        dict(zip(chunk.documents.column_names, chunk.documents.columns)) | metrics
    )


def score_documents(docs: DataFrame, is_training: Column, order: int = 3) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens``, the model's per-token ``perplexity``, and two log10 probabilities:
    ``base_score`` under add-one smoothed unigrams, and ``score`` under the interpolated model. All
    out-of-vocabulary words are treated as a single unknown token.

    Null texts are treated as empty and contain only the end-of-text token. Duplicate rows are each
    counted and scored, and null ids are passed through. If there are no training rows, all scores
    are 0. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be 1 to {MAX_ORDER}.")
    corpus = count_ngrams(docs, is_training, order)
    scores = corpus.map_chunks(
        functools.partial(_score_chunk, corpus.totals, fit_mixture_weights(corpus)),
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
