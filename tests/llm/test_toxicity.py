"""Test the toxicity classifier chain on held-out texts. All insults and threats are synthetic."""

import random

import numpy as np
import pytest

from tallyshop.llm import toxicity
from tallyshop.llm.kernels.classifier_chain import (
    Examples,
    LinearModel,
    fit_chain,
    predict_out_of_fold,
)
from tallyshop.llm.kernels.ragged import RaggedArray
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, collect_dicts, collect_tuples

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def generate_corpus(seed, num_docs):
    rng, texts, labels = random.Random(seed), [], []
    for doc_id in range(num_docs):
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.1
        words = (
            generate_text(rng, 30).split()
            + [f"Zorg{generate_text(rng, 1)}!"] * has_insult
            + ["vexum"] * has_threat
        )
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult or has_threat))
        )
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = generate_corpus(1, 600)
    edge_case_labels = [
        labels[0],
        (None, 1, 1, 1),
        (600, None, None, 0),
        (9999, 1, 1, 1),
    ]
    docs = documents(spark, [*texts, None])
    labels_df = spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)
    return toxicity.train_chain(docs.union(docs.limit(5)), labels_df, CATEGORIES)


def test_predicts_every_category_for_held_out_texts(spark, chain):
    texts, labels = generate_corpus(2, 200)
    scored_df = toxicity.score_toxicity(documents(spark, texts), chain)
    prediction_exprs = (
        "int(insult_score > 0.5)",
        "int(threat_score > 0.5)",
        "int(rejected)",
    )
    assert_rows_equal(scored_df.selectExpr("doc_id", *prediction_exprs), labels)


def test_final_classifier_uses_earlier_category_predictions(chain):
    assert [len(model.measure_weights) for model in chain.models] == [3, 4, 5]
    assert all(chain.models[-1].measure_weights[-2:] > 0)


def test_detects_insult_at_end_of_long_text(spark, chain):
    benign_text = generate_text(random.Random(3), 200_000)
    scored_df = toxicity.score_toxicity(
        documents(spark, [benign_text, f"{benign_text} “zorgte”"]), chain
    )
    assert collect_tuples(scored_df.select("rejected")) == [(False,), (True,)]


def test_drop_toxic_preserves_edge_case_and_duplicate_rows(spark, chain):
    rows = [(text, "own", "own") for text in [*EDGE_CASE_TEXTS, "one"]]
    schema = "text string, rejected string, toxic_score string"
    docs = spark.createDataFrame([*rows, ("vexum", None, None)], schema)
    assert_rows_equal(toxicity.drop_toxic(docs, chain), rows)


def test_chain_without_labels_rejects_no_rows(spark):
    docs = documents(spark, ["vexum"])
    untrained_chain = toxicity.train_chain(
        docs, spark.createDataFrame([], LABEL_SCHEMA), CATEGORIES
    )
    assert not collect_dicts(toxicity.score_toxicity(docs, untrained_chain))[0][
        "rejected"
    ]


def test_out_of_fold_predictions_prevent_label_leakage():
    row_ids = np.arange(60)
    examples = Examples(
        RaggedArray.from_sizes(row_ids, np.ones_like(row_ids)), np.zeros((60, 0))
    )
    labels = (row_ids % 4 == 0).astype(float)
    folds = row_ids % 5
    in_sample_probs = LinearModel.fit(examples, labels, 60).probabilities(examples)
    assert (
        in_sample_probs[labels == 1].min()
        > 0.5
        > predict_out_of_fold(examples, labels, folds, 60).max()
    )
    _, second_model = fit_chain(examples, [labels, labels], folds, 60)
    assert second_model.measure_weights[0] == pytest.approx(0, abs=0.01)
