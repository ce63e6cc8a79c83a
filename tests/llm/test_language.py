"""Test the GRU language identifier's gradients and its accuracy on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyshop.llm import language
from tallyshop.llm.kernels.gru import PAD, WINDOW, ByteTagger
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import assert_rows_equal, collect_dicts, collect_tuples


def make_labelled_documents(spark, seed):
    rng = random.Random(seed)
    languages = [*SYLLABLES] * 30
    texts = [generate_text(rng, rng.randint(4, 60), lang) for lang in languages]
    return documents(spark, texts, lang=languages)


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_docs = documents(spark, [None, "123", "kalo"], lang=["xx", "yy", None])
    return language.train_identifier(
        make_labelled_documents(spark, 1).union(invalid_docs),
        language.TrainingConfig(steps=60),
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    layers = vars(ByteTagger.random(4, 3, rng)).values()
    float64_layers = (
        type(layer)(*(5 * w.astype(float) for w in vars(layer).values()))
        for layer in layers
    )
    tagger = ByteTagger(*float64_layers)
    symbols = rng.integers(4, size=(7, 2))
    labels = np.array([2, 0])
    symbols[4:, 1] = PAD

    def compute_loss():
        return -np.log(
            tagger.probabilities(symbols)[:, labels, [0, 1]][symbols != PAD]
        ).mean()

    for weights, gradient in zip(
        tagger.parameters, tagger.gradients(symbols, labels), strict=True
    ):
        perturbation = 1e-6 * rng.normal(size=weights.shape) * (weights != 0)
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )
        weights += perturbation


def test_identifies_language_of_held_out_texts(spark, identifier):
    assert identifier.languages == ("aa", "bb", "cc")
    predictions = collect_dicts(
        language.identify_languages(make_labelled_documents(spark, 2), identifier)
    )
    assert all(
        row["lang_pred"] == row["lang"] and row["lang_score"] > 0.8
        for row in predictions
    )


def test_labels_and_pools_every_position_of_long_text(spark, identifier):
    rng = random.Random(5)
    prefix = generate_text(rng, 4000, "cc")
    body = generate_text(rng, 30_000, "aa")
    docs = documents(spark, [f"{prefix} {body}", None])
    annotated_df = language.detect_language_spans(
        language.identify_languages(docs, identifier), identifier
    )
    mixed_row, null_row = collect_dicts(annotated_df)
    assert mixed_row["lang_pred"] == "aa"
    assert mixed_row["lang_score"] == pytest.approx(
        len(body) / len(mixed_row["text"].encode()), abs=0.02
    )
    spans = [tuple(span.values()) for span in mixed_row["lang_spans"]]
    assert [start for _, start, _ in spans] == [0, *(end for *_, end in spans[:-1])]
    labels = [lang for lang, start, end in spans for _ in range(start, end)]
    expected_labels = ["cc"] * len(prefix) + ["aa"] * (1 + len(body))
    assert sum(a != b for a, b in zip(labels, expected_labels, strict=True)) <= WINDOW
    assert null_row["lang_spans"] == []


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn("LANG_PRED", F.lit(1))
    predictions = collect_tuples(
        language.identify_languages(docs, identifier).select("lang_pred", "lang_score")
    )
    assert [n for n, row in enumerate(predictions) if row == ("und", 0.0)] == [
        0,
        1,
        2,
        7,
    ]
    assert all(0 <= score <= 1 for _, score in predictions)


def test_language_filter_preserves_matching_rows_and_duplicates(spark, identifier):
    rows = [("kalomi nura te", "own")] * 2 + [("schüber gentz", "own"), ("7", "own")]
    docs = spark.createDataFrame(rows, "text string, lang_pred string")
    assert_rows_equal(language.filter_by_language(docs, identifier), rows[:3])
    assert_rows_equal(language.filter_by_language(docs, identifier, ["aa"]), rows[:2])


def test_identifier_without_labels_predicts_undetermined_and_keeps_all_rows(spark):
    docs = documents(spark, ["kalo"])
    untrained_identifier = language.train_identifier(docs)
    assert_rows_equal(
        language.identify_languages(docs, untrained_identifier).select("lang_pred"),
        [("und",)],
    )
    assert language.filter_by_language(docs, untrained_identifier).count() == 1
