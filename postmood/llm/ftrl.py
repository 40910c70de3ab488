"""Sparse multinomial logistic regression, trained online with follow-the-regularised-leader.

The update is FTRL-Proximal from McMahan et al., "Ad Click Prediction" (2013), extended to multiple
classes and mini-batches.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 20, 241)


class SparseRows(NamedTuple):
    """A CSR matrix: row ``n`` spans ``offsets[n]:offsets[n + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a weight matrix of shape (features, classes)."""
        rows = (slice(start, stop) for start, stop in pairwise(self.offsets.tolist()))
        return np.array(
            [self.values[row] @ weights.take(self.features[row], 0) for row in rows]
        )

    def between(self, start: int, stop: int) -> "SparseRows":
        offsets = self.offsets[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.features[entries], self.values[entries]
        )


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for the learning rate ``alpha / (beta + sqrt(sum(grad**2)))`` and elastic net."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01


class FtrlLearner:
    """An online FTRL learner. Weights are derived from its accumulators; most are exactly zero."""

    def __init__(self, features: int, classes: int, settings: FtrlSettings):
        self._settings = settings
        self._linear = np.zeros((features, classes), np.float32)
        self._squares = np.zeros((features, classes), np.float32)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        settings = self._settings
        linear = self._linear[features]
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - settings.l1, 0)
        inverse_lr = (settings.beta + np.sqrt(self._squares[features])) / settings.alpha
        return -thresholded / (inverse_lr + settings.l2)

    def learn(self, batch: SparseRows, labels: np.ndarray) -> None:
        """Apply one mini-batch update, affecting only the features present in the batch."""
        active_features, local_indices = np.unique(batch.features, return_inverse=True)
        dense = np.zeros((len(labels), len(active_features)), np.float32)
        dense[np.arange(len(labels)).repeat(np.diff(batch.offsets)), local_indices] = (
            batch.values
        )
        weights = self.weights(active_features)
        errors = softmax(dense @ weights)
        errors[np.arange(len(labels)), labels] -= 1
        gradient = dense.T @ errors
        old_sum_sq = self._squares[active_features]
        self._squares[active_features] = new_sum_sq = old_sum_sq + gradient * gradient
        sigma = (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self._settings.alpha
        self._linear[active_features] += gradient - sigma * weights


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximises held-out likelihood, or 1 for empty input.

    As in Platt scaling, the labels are smoothed with one pseudo-count, so that an error-free sample
    does not produce overconfident probabilities.
    """
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_classes * (num_rows + 1)))
    targets[np.arange(num_rows), labels] += num_rows / (num_rows + 1)
    logits = logits.astype(np.float64) - logits.max(1, keepdims=True)
    target_logit_sum = (targets * logits).sum()
    losses = [
        np.log(np.exp(logits / t).sum(1)).sum() - target_logit_sum / t
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
