"""Logistic regression for small samples of features."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, label: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights by column, the intercept last; Newton's method with a ridge penalty."""
    rows = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.full(rows.shape[1], penalty * max(1.0, len(rows)) ** 0.5)
    ridge[-1] = 1e-6
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = probability(features, weights)
        step = np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + np.diag(ridge), rows.T @ (label - p) - ridge * weights)
        weights = weights + step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -40, 40)))
