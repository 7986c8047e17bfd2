"""Gradient-boosted trees on a few small integer features, in NumPy."""

from __future__ import annotations

import numpy as np

ROUNDS = 40
DEPTH = 3
RATE = 0.3
LEAST_ROWS = 8


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> tuple | float:
    """A tree as nested (feature, threshold, left, right), a number at each leaf."""
    leaf = float(RATE * gradient.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(x) < 2 * LEAST_ROWS:
        return leaf
    best, whole = (1e-3, None, None), gradient.sum() ** 2 / (weight.sum() + 1.0)
    for feature in range(x.shape[1]):
        values, at = np.unique(x[:, feature], return_inverse=True)
        g, w, n = (np.cumsum(np.bincount(at, v))[:-1] for v in (gradient, weight, np.ones(len(x))))
        gain = (g ** 2 / (w + 1.0) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1.0) - whole)
        gain[(n < LEAST_ROWS) | (len(x) - n < LEAST_ROWS)] = 0
        if len(gain) and gain.max() > best[0]:
            best = (gain.max(), feature, values[gain.argmax()])
    _, feature, threshold = best
    if feature is None:
        return leaf
    left = x[:, feature] <= threshold
    return (feature, threshold, _grow(x[left], gradient[left], weight[left], depth - 1),
            _grow(x[~left], gradient[~left], weight[~left], depth - 1))


def _value(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, threshold, left, right = tree
    return np.where(x[:, feature] <= threshold, _value(left, x), _value(right, x))


def fit(x: np.ndarray, y: np.ndarray) -> list:
    """Trees whose values add up to the log-odds of y = 1."""
    total, trees = np.zeros(len(x)), []
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-total))
        trees.append(_grow(x, y - p, p * (1 - p), DEPTH))
        total += _value(trees[-1], x)
    return trees


def probability(trees: list, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-sum((_value(t, x) for t in trees), np.zeros(len(x)))))
