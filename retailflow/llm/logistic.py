"""Multinomial logistic regression on a small, sparse dataset of labelled examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseExamples:
    """A labelled example-by-feature matrix in COO format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    labels: np.ndarray

    def logits(self, weights: np.ndarray, biases: np.ndarray) -> np.ndarray:
        """Compute one row of logits per example, given a weight row and a bias for each class."""
        class_scores = [
            np.bincount(
                self.rows, class_weights[self.columns] * self.values, len(self.labels)
            )
            for class_weights in weights
        ]
        return np.column_stack(class_scores) + biases


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_softmax(
    examples: SparseExamples,
    n_classes: int,
    n_features: int,
    l2_penalty: float,
    steps: int = 150,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases with Adam, minimising mean log loss plus an L2 penalty."""
    parameters = np.zeros((n_classes, n_features + 1))
    weights = parameters[:, :-1]
    biases = parameters[:, -1]
    one_hot = np.eye(n_classes)[examples.labels]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        errors = (softmax(examples.logits(weights, biases)) - one_hot).T / max(
            len(one_hot), 1
        )
        weight_gradients = [
            np.bincount(
                examples.columns, error[examples.rows] * examples.values, n_features
            )
            for error in errors
        ]
        gradient = np.column_stack(
            [weight_gradients + l2_penalty * weights, errors.sum(axis=1)]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= 0.3 * (1 - step / (steps + 1)) * update
    return weights, biases
