"""A small multinomial logistic classifier in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # features and a constant by classes

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """The chance of each class for each row of features."""
        return _softmax(np.column_stack([(rows - self.mean) / self.scale, np.ones(len(rows))]) @ self.weights)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(rows: np.ndarray, classes: np.ndarray, n_classes: int, steps: int = 300, decay: float = 1e-3) -> LinearModel:
    """Fits class numbers to rows of features by accelerated gradient descent,
    in the precision of ``rows``.  Without rows every class is equally likely."""
    if not len(rows):
        n = rows.shape[1]
        return LinearModel(np.zeros(n), np.ones(n), np.zeros((n + 1, n_classes)))
    mean, scale = rows.mean(axis=0), np.maximum(rows.std(axis=0), 1e-9)
    x = np.ones((len(rows), rows.shape[1] + 1), rows.dtype)
    np.subtract(rows, mean, out=x[:, :-1])
    x[:, :-1] /= scale
    wanted = np.eye(n_classes, dtype=rows.dtype)[classes]
    rate = float(1 / (np.linalg.eigvalsh(x.T @ x)[-1] / len(x) / 2 + decay))
    w = ahead = np.zeros((x.shape[1], n_classes), rows.dtype)
    for step in range(steps):
        moved = ahead - rate * (x.T @ (_softmax(x @ ahead) - wanted) / len(x) + decay * ahead)
        ahead, w = moved + step / (step + 3) * (moved - w), moved
    return LinearModel(mean, scale, w)
