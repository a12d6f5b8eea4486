"""Small numpy learners for sparse rows: a regularised linear model and its calibration."""

from __future__ import annotations

import numpy as np

#: One sparse row: feature indices and their values.
Row = tuple[np.ndarray, np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_regularised_leader(
    rows: list[Row], labels: np.ndarray, classes: int, features: int, *,
    l1: float, l2: float, rate: float = 0.3, epochs: int = 2, seed: int = 7,
) -> np.ndarray:
    """Multinomial logistic weights, (features, classes), by FTRL-proximal steps.

    ``l1`` and ``l2`` form the elastic-net penalty; weights whose accumulated
    gradient stays under ``l1`` are exactly zero.
    """
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((1 + np.sqrt(ni)) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            index, value = rows[k]
            zi, ni = z[index], n[index]
            w = weights(zi, ni)
            error = softmax(value @ w)
            error[labels[k]] -= 1
            g = np.outer(value, error)
            more = ni + g * g
            z[index] = zi + g - (np.sqrt(more) - np.sqrt(ni)) / rate * w
            n[index] = more
    return weights(z, n)


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that gives held-back labels the highest likelihood."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])
