"""Toxicity scoring with a classifier chain: each linear model also uses the earlier categories.

The features are terms (words and word stems, also called cues) and a few dense style features.
Spark runs feature selection on a bounded sample, the chain is fitted on the selected terms, and
all texts are then scored in one pass without a shuffle.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.llm.kernels.classifier_chain import (
    Examples,
    LinearModel,
    fit_chain,
    predict_chain,
)
from tallyshop.llm.kernels.ragged import RaggedArray, lookup_indices
from tallyshop.llm.kernels.words import Words, hash_shingles, encode_utf8
from tallyshop.llm.lots import prefilter_sample_candidates
from tallyshop.llm.tasks import filter_by_derived_columns, with_text_columns
from tallyshop.primitives.frames import column, global_aggregates
from tallyshop.workspace import materialize

STEM_BYTES = (4, 5, 7)
# A text's family is its MinHash over shingles of this many words.
FAMILY_SHINGLE_SIZE = 5
# Minimum z-score and odds ratio that a term must reach for a category to be selected as a feature.
MIN_SIGNIFICANCE = 2.0
MIN_LIFT = 3.0

_CAPITALS, _SYMBOLS = (
    bytes(chr(value) in characters for value in range(256))
    for characters in (string.ascii_uppercase, set(string.punctuation) - set(".,"))
)
_DENSE_FEATURES = ("capitals", "symbols", "repeats")


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: ``max_rows`` caps the hash-based sample of labelled documents, and
    ``max_cues`` caps the vocabulary size."""

    max_rows: int = 20_000
    max_cues: int = 5000
    folds: int = 5
    seed: int = 0


def _read(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's term hashes and ``_DENSE_FEATURES`` (capital, symbol and repeat rates)."""
    words = Words.without_punctuation(texts)
    encoded = encode_utf8(texts)
    hashes = words.hashes
    raw_bytes = encoded.values.tobytes()
    terms = np.column_stack(
        [hashes.values, *(words.stems(size).values for size in STEM_BYTES)]
    )
    is_repeat = np.zeros(len(hashes.values) + 1, bool)
    is_repeat[1:-1] = hashes.values[1:] == hashes.values[:-1]
    is_repeat[hashes.offsets] = False
    counts = [
        encoded.where(np.frombuffer(raw_bytes.translate(_CAPITALS), bool)).sizes,
        encoded.where(np.frombuffer(raw_bytes.translate(_SYMBOLS), bool)).sizes,
        hashes.where(is_repeat[:-1]).sizes,
    ]
    rates = np.minimum(counts / np.maximum(hashes.sizes, 1), 1)
    return (
        RaggedArray(terms.ravel().view(np.int64), terms.shape[1] * hashes.offsets),
        rates.T,
    )


def _extract_features(vocabulary: np.ndarray, texts: pa.Array) -> Examples:
    """Featurize texts. Each term has two binary features: present, and present more than once."""
    terms, dense_features = _read(texts)
    vocab_indices = lookup_indices(vocabulary, terms.values)
    term_ids = terms.holding(vocab_indices).where(vocab_indices >= 0)
    _, first_indices = np.unique(
        term_ids.owners * len(vocabulary) + term_ids.values, return_index=True
    )
    feature_ids = 2 * term_ids.values + 1
    feature_ids[first_indices] -= 1
    return Examples(term_ids.holding(feature_ids).distinct(), dense_features)


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain with one linear model per category and a shared vocabulary."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    models: list[LinearModel]

    def predict(self, texts: pa.Array) -> dict:
        """Return the probability of each category for each text."""
        probabilities = predict_chain(
            self.models, _extract_features(self.vocabulary, texts)
        )
        return {
            f"{name}_score": scores
            for name, scores in zip(self.categories, probabilities)
        }


def _compute_family_hashes(texts: pa.Array) -> dict:
    shingles = hash_shingles(Words.between_spaces(texts).hashes, FAMILY_SHINGLE_SIZE)
    return {"family": [row.view(np.int64).min() if len(row) else 0 for row in shingles]}


def _sample_training_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``(family, labels, text)``.

    Near-duplicates usually share a family hash. Deduplicating by family and labels keeps their
    words from looking predictive through repetition alone.
    """
    label_aggs = [
        F.max(column(name).cast("double") > 0).cast("double") for name in categories
    ]
    doc_labels = labels.groupBy("doc_id").agg(F.array(*label_aggs).alias("labels"))
    doc_labels = doc_labels.where(F.exists("labels", F.isnotnull))
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    candidates = prefilter_sample_candidates(
        matched_labels, ["doc_id"], config.max_rows, config.seed
    )
    sampled_labels = F.broadcast(
        candidates.orderBy("lot", "doc_id").limit(config.max_rows)
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    by_family = with_text_columns(texts, _compute_family_hashes, "family long").groupBy(
        "family", "labels"
    )
    return by_family.agg(F.min("text").alias("text"))


def _select_features(
    sample_df: DataFrame, category_count: int, max_terms: int
) -> np.ndarray:
    """Return the terms with the most significant positive association with any category."""
    labels = {
        f"label_{index}": F.col("labels")[index] for index in range(category_count)
    }
    base_rates = global_aggregates(
        sample_df, **{name: F.avg(label) for name, label in labels.items()}
    )

    def compute_z_score(name: str) -> Column:
        rate = F.col(name)["rate"]
        base_rate = base_rates[name]
        standard_error = F.sqrt(
            F.try_divide(base_rate * (1 - base_rate), F.col(name)["rows"])
        )
        z_score = F.try_divide(rate - base_rate, standard_error)
        return F.when(
            rate * (1 - base_rate) >= MIN_LIFT * base_rate * (1 - rate), z_score
        )

    def extract_terms(texts: pa.Array) -> dict:
        return {"cues": _read(texts)[0].distinct().to_arrow()}

    occurrences = with_text_columns(sample_df, extract_terms, "cues array<long>")
    occurrences = occurrences.select("labels", F.explode("cues").alias("cue"))
    agg_exprs = [
        F.struct(F.avg(label).alias("rate"), F.count(label).alias("rows")).alias(name)
        for name, label in labels.items()
    ]
    max_z_score = F.array_max(F.array(*map(compute_z_score, labels))).alias("lean")
    term_scores = occurrences.groupBy("cue").agg(*agg_exprs).select("cue", max_z_score)
    ranked_terms = term_scores.where(F.col("lean") >= MIN_SIGNIFICANCE).orderBy(
        F.desc("lean"), "cue"
    )
    return ranked_terms.limit(max_terms).toArrow()["cue"].to_numpy()


def _extract_feature_columns(vocabulary: np.ndarray, texts: pa.Array) -> dict:
    examples = _extract_features(vocabulary, texts)
    return {
        "cues": examples.cues.to_arrow(),
        **dict(zip(_DENSE_FEATURES, examples.measures.T)),
    }


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityChain:
    """Train one model per category, in order, on the matching binary columns of ``labels``.

    Null labels are ignored for their category. If a ``doc_id`` has multiple labels, the maximum is
    used, and duplicate texts count once. A category with no positive examples gets probabilities
    near 0.
    """
    sample_df = materialize(_sample_training_docs(docs, labels, categories, config))
    vocabulary = _select_features(sample_df, len(categories), config.max_cues)
    schema_ddl = ", ".join(
        ["cues array<int>", *(f"{name} double" for name in _DENSE_FEATURES)]
    )
    features_df = with_text_columns(
        sample_df, functools.partial(_extract_feature_columns, vocabulary), schema_ddl
    )
    table = (
        features_df.drop("text")
        .orderBy("family", "labels")
        .limit(config.max_rows)
        .toArrow()
    )
    dense_features = np.column_stack(
        [table[name].to_numpy() for name in _DENSE_FEATURES]
    )
    examples = Examples(RaggedArray.from_arrow(table["cues"]), dense_features)
    label_matrix = RaggedArray.from_arrow(table["labels"]).values.reshape(
        -1, len(categories)
    )
    fold_ids = table["family"].to_numpy() % config.folds
    models = fit_chain(examples, list(label_matrix.T), fold_ids, 2 * len(vocabulary))
    return ToxicityChain(tuple(categories), vocabulary, models)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` column for each category and a ``rejected`` flag.

    A row is rejected if its score for the last category is at least ``threshold``. Texts are not
    truncated, and null text is treated as empty. Rows are scored independently, so duplicates are
    preserved. Existing columns with the output names are replaced.
    """
    schema_ddl = ", ".join(f"`{name}_score` double" for name in chain.categories)
    is_rejected = column(f"{chain.categories[-1]}_score") >= threshold
    return with_text_columns(docs, chain.predict, schema_ddl).withColumn(
        "rejected", is_rejected
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows rejected by ``score_toxicity`` and return the rest unchanged."""
    is_accepted = ~F.col("rejected")
    return filter_by_derived_columns(
        docs, lambda df: score_toxicity(df, chain, threshold), is_accepted
    )
