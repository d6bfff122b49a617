"""Logistic regression on soft targets, with a few dense features and many sparse term counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfscore.llm.terms import TermCounts

NUM_STEPS = 400

# Regularisation strengths, relative to one example's loss. L2 applies to all weights, L1 only to
# the term weights.
L2_PENALTY = 0.05
L1_PENALTY = 1.0


@dataclass(frozen=True)
class LinearClassifier:
    """Linear model over dense features and log1p-transformed term counts."""

    dense_weights: np.ndarray
    term_weights: np.ndarray

    def probabilities(
        self, dense_features: np.ndarray, counts: TermCounts
    ) -> np.ndarray:
        term_scores = self.term_weights[counts.term] * np.log1p(counts.count)
        margins = dense_features @ self.dense_weights + np.bincount(
            counts.text, term_scores, len(dense_features)
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_classifier(
    dense_features: np.ndarray, counts: TermCounts, n_terms: int, targets: np.ndarray
) -> LinearClassifier:
    """Minimise regularised cross-entropy by proximal gradient descent with per-weight learning rates."""
    n_dense = dense_features.shape[1]
    log_counts = np.log1p(counts.count)
    weights, momentum, second_moment = np.zeros((3, n_dense + n_terms))
    l1_penalties = np.where(np.arange(len(weights)) < n_dense, 0, L1_PENALTY)
    for step in range(NUM_STEPS):
        model = LinearClassifier(*np.split(weights, [n_dense]))
        errors = model.probabilities(dense_features, counts) - targets
        term_gradient = np.bincount(
            counts.term, errors[counts.text] * log_counts, n_terms
        )
        gradient = (
            np.concatenate([errors @ dense_features, term_gradient])
            + L2_PENALTY * weights
        )
        momentum += 0.2 * (gradient - momentum)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rates = 0.3 * (1 - step / NUM_STEPS) / (np.sqrt(second_moment) + 0.1)
        weights = weights - learning_rates * momentum
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - learning_rates * l1_penalties, 0
        )
    return LinearClassifier(*np.split(weights, [n_dense]))
