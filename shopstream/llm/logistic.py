"""Logistic regression on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of each feature and, last, the intercept.

    Newton's method on the penalised likelihood.  Without rows or with a single
    class the penalty keeps the weights finite, and the result leans to that class.
    """
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(x.shape[1], ridge)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        move = np.linalg.solve(curve, slope)
        weights += move
        if np.abs(move).max() < 1e-6:
            break
    return weights
