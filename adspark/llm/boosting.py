"""Shallow regression trees on binned features, the building block of the
boosted models.  They are fitted on bounded samples, on the driver."""

from __future__ import annotations

import numpy as np

# A tree is a leaf value, or (feature, bin, tree up to that bin, tree above it).
Tree = float | tuple[int, int, "Tree", "Tree"]

MIN_ROWS = 5
SHRINKAGE = 1.0


def bin_edges(values: np.ndarray, bins: int) -> list[np.ndarray]:
    """Quantile edges of each column; column j falls into len(edges[j]) + 1 bins."""
    return [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in values.T]


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    if not len(values):
        return np.zeros((0, len(edges)), np.int64)
    return np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, values.T)], axis=1)


def grow(bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray, features: list[int], depth: int) -> Tree:
    """The tree that best fits ``gradient / weight`` by squared error, split on
    the given features only."""
    total, mass = gradient.sum(), weight.sum()
    leaf = float(total / (mass + SHRINKAGE))
    if depth == 0 or len(bins) < 2 * MIN_ROWS:
        return leaf
    best, gain = None, 1e-6
    for j in features:
        g, h, n = (np.bincount(bins[:, j], w).cumsum()[:-1] for w in (gradient, weight, None))
        if not len(g):
            continue
        gains = g**2 / (h + SHRINKAGE) + (total - g) ** 2 / (mass - h + SHRINKAGE) - total**2 / (mass + SHRINKAGE)
        gains[(n < MIN_ROWS) | (len(bins) - n < MIN_ROWS)] = 0
        if gains.max() > gain:
            best, gain = (j, int(gains.argmax())), gains.max()
    if best is None:
        return leaf
    low = bins[:, best[0]] <= best[1]
    return (*best, *(grow(bins[side], gradient[side], weight[side], features, depth - 1) for side in (low, ~low)))


def values(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """The tree's value for every row of ``bins``."""
    if isinstance(tree, float):
        return np.full(len(bins), tree)
    feature, split, low, high = tree
    return np.where(bins[:, feature] <= split, values(low, bins), values(high, bins))


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
