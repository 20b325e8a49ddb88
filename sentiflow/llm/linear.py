"""Logistic regression on hashed presence features, fitted in numpy.

Rows are held as one array of feature numbers and the offset of each row in
it. Feature 0 belongs to every row and carries the intercept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ROWS_AT_A_TIME = 256


@dataclass(frozen=True)
class Rows:
    features: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(rows: list[np.ndarray]) -> Rows:
        """From one array of distinct, positive feature numbers for each row."""
        parts = [part for row in rows for part in (np.zeros(1, dtype=np.int32), row)]
        return Rows(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(row) + 1 for row in rows])]))

    def _parts(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """A few rows at a time, with their features and offsets, so that no sum needs much memory."""
        for first in range(0, len(self.offsets) - 1, ROWS_AT_A_TIME):
            cuts = self.offsets[first : first + ROWS_AT_A_TIME + 1]
            yield slice(first, first + len(cuts) - 1), self.features[cuts[0] : cuts[-1]], cuts - cuts[0]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([np.add.reduceat(weights[features], cuts[:-1]) for _, features, cuts in self._parts()])

    def gathered(self, values: np.ndarray, width: int) -> np.ndarray:
        """Sum of ``values`` over the rows that have each feature."""
        total = np.zeros(width)
        for rows, features, cuts in self._parts():
            total += np.bincount(features, np.repeat(values[rows], np.diff(cuts)), minlength=width)
        return total


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(rows: Rows, labels: np.ndarray, scale: np.ndarray, ridge: float, steps: int) -> np.ndarray:
    """Weights of the scaled features, by accelerated gradient steps with restarts.

    ``scale`` multiplies each feature's value; the returned weights are for
    the plain presence features, with the scale already multiplied in. Rows
    are divided by the root of their mean squared length, which sets a safe
    step size.
    """
    squared = rows.times(scale**2)
    unit = np.sqrt(max(float(squared.mean()), 1e-12))
    scale = scale / unit
    step = 4 / (float(rows.times(scale**2).max()) + 4 * ridge)
    weights = ahead = np.zeros(len(scale))
    momentum, before = 1.0, np.inf
    for _ in range(steps):
        margin = rows.times(ahead * scale)
        error = sigmoid(margin) - labels
        loss = float(np.mean(np.logaddexp(0, margin) - labels * margin) + ridge / 2 * (ahead**2).sum())
        if loss > before:
            momentum, ahead, before = 1.0, weights, np.inf
            continue
        before = loss
        moved = ahead - step * (rows.gathered(error, len(scale)) * scale / len(labels) + ridge * ahead)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return weights * scale
