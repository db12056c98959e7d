"""Histogram gradient-boosted trees for two classes, flattened into arrays for NumPy traversal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """All trees as one table of nodes; a leaf's children are itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of ``x``."""
        total = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1.0 / (1.0 + np.exp(-total))


def fit(
    x: np.ndarray, y: np.ndarray, *, trees: int = 80, depth: int = 4, rate: float = 0.15,
    bins: int = 64, ridge: float = 1.0, min_weight: float = 3.0,
) -> Forest:
    """Boost ``trees`` trees on the logistic loss; without rows the forest answers one half."""
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    bias = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots: list[int] = []
    if len(y):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
        width = bins + 1
        score = np.full(len(y), bias)

        def grow(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray, level: int) -> int:
            me = len(nodes)
            g, h = gradient[rows].sum(), weight[rows].sum()
            leaf = rate * g / (h + ridge)
            nodes.append([0, np.inf, me, me, leaf])
            if level == depth or h < 2 * min_weight:
                score[rows] += leaf
                return me
            slots = (binned[rows] + np.arange(x.shape[1]) * width).ravel()
            sums = [
                np.bincount(slots, np.repeat(v[rows], x.shape[1]), x.shape[1] * width).reshape(-1, width).cumsum(1)
                for v in (gradient, weight)
            ]
            gl, hl = sums
            gain = gl**2 / (hl + ridge) + (g - gl) ** 2 / (h - hl + ridge) - g**2 / (h + ridge)
            gain[(hl < min_weight) | (h - hl < min_weight)] = 0
            best = int(gain.argmax())
            column, cut = divmod(best, width)
            if gain.flat[best] <= 1e-6 or cut >= len(cuts[column]):
                score[rows] += leaf
                return me
            low = binned[rows, column] <= cut
            children = [grow(part, gradient, weight, level + 1) for part in (rows[low], rows[~low])]
            nodes[me] = [column, cuts[column][cut], *children, leaf]
            return me

        for _ in range(trees):
            p = 1.0 / (1.0 + np.exp(-score))
            roots.append(grow(np.arange(len(y)), y - p, p * (1 - p), 0))
    table = np.array(nodes, dtype=float).reshape(-1, 5)
    whole = table[:, [0, 2, 3]].astype(np.int64)
    return Forest(whole[:, 0], table[:, 1], whole[:, 1], whole[:, 2], table[:, 4], np.array(roots, dtype=np.int64), depth, bias)
