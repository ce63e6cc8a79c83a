"""A classifier chain of sparse logistic models (Read, Pfahringer, Holmes and Frank, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyshop.llm.kernels.ragged import RaggedArray

# Penalties on the summed log loss. L1 on the sparse features (cues) keeps only the predictive ones.
CUE_PENALTY = 0.3
MEASURE_PENALTY = 1.0
STEPS = 600


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Examples:
    """Per-row sparse feature indices (``cues``) and a few dense features in [0, 1] (``measures``)."""

    cues: RaggedArray
    measures: np.ndarray

    def take(self, indices: np.ndarray) -> Examples:
        """Select the rows at the given indices."""
        return Examples(self.cues.take(indices), self.measures[indices])

    def with_measure(self, values: np.ndarray) -> Examples:
        """Return the examples with one dense feature appended."""
        return Examples(self.cues, np.column_stack([self.measures, values]))


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression with non-negative weights on the sparse features.

    The constraint prevents any amount of benign text from offsetting a toxic term.
    """

    cue_weights: np.ndarray
    measure_weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, examples: Examples) -> np.ndarray:
        """Return the positive-class probability for each row."""
        sparse_logits = examples.cues.holding(
            self.cue_weights[examples.cues.values]
        ).sums(np.float64)
        return _sigmoid(
            sparse_logits + examples.measures @ self.measure_weights + self.bias
        )

    @classmethod
    def fit(
        cls, examples: Examples, labels: np.ndarray, num_sparse: int
    ) -> LinearModel:
        """Minimise the penalised log loss by accelerated projected gradient descent."""
        sparse, dense = examples.cues, examples.measures
        split_points = [num_sparse, num_sparse + dense.shape[1]]

        def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
            sparse_sums = np.bincount(
                sparse.values, row_values[sparse.owners], num_sparse
            )
            return np.concatenate([sparse_sums, row_values @ dense, [row_values.sum()]])

        is_sparse = np.arange(split_points[1] + 1) < num_sparse
        l2_penalty = np.append(MEASURE_PENALTY * ~is_sparse[:-1], 0)
        # Upper bounds on the curvature for each weight, so that no step overshoots.
        curvature = (
            sum_by_feature(sparse.sizes + dense.sum(1) + 1) / 4 + MEASURE_PENALTY
        )
        weights = np.zeros(len(is_sparse))
        weights[-1] = np.log((labels.sum() + 0.01) / (len(labels) - labels.sum() + 1))
        lookahead = weights
        for step in range(STEPS):
            errors = (
                cls(*np.split(lookahead, split_points)).probabilities(examples) - labels
            )
            gradient = (
                sum_by_feature(errors)
                + CUE_PENALTY * is_sparse
                + l2_penalty * lookahead
            )
            new_weights = np.maximum(
                lookahead - gradient / curvature, np.where(is_sparse, 0, -np.inf)
            )
            weights, lookahead = new_weights, new_weights + step / (step + 3) * (
                new_weights - weights
            )
        return cls(*np.split(weights, split_points))


def predict_out_of_fold(
    examples: Examples, labels: np.ndarray, folds: np.ndarray, num_sparse: int
) -> np.ndarray:
    """Predict each row's probability with a model fit on the other folds. NaN means unlabelled."""
    predictions = np.zeros(len(labels))
    for fold in np.unique(folds):
        test_rows = np.flatnonzero(folds == fold)
        train_rows = np.flatnonzero((folds != fold) & ~np.isnan(labels))
        model = LinearModel.fit(
            examples.take(train_rows), labels[train_rows], num_sparse
        )
        predictions[test_rows] = model.probabilities(examples.take(test_rows))
    return predictions


def fit_chain(
    examples: Examples,
    category_labels: list[np.ndarray],
    folds: np.ndarray,
    num_sparse: int,
) -> list[LinearModel]:
    """Fit one model per category, using predictions for the earlier categories as features.

    Training uses out-of-fold probabilities, so their error matches the error on unseen texts.
    """
    models = []
    for labels in category_labels:
        labelled_rows = np.flatnonzero(~np.isnan(labels))
        models.append(
            LinearModel.fit(
                examples.take(labelled_rows), labels[labelled_rows], num_sparse
            )
        )
        if len(models) < len(category_labels):
            examples = examples.with_measure(
                predict_out_of_fold(examples, labels, folds, num_sparse)
            )
    return models


def predict_chain(models: list[LinearModel], examples: Examples) -> np.ndarray:
    """Return predicted probabilities with shape (categories, rows)."""
    for model in models:
        examples = examples.with_measure(model.probabilities(examples))
    return examples.measures[:, -len(models) :].T
