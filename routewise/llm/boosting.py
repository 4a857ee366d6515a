"""Gradient-boosted regression trees for a yes-or-no answer, trained on histograms of features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class Tree:
    """A complete binary tree: a feature and limit per inner node, a value per leaf."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def values(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(int(np.log2(len(self.leaves)))):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.features[node]] > self.limits[node])
        return self.leaves[node - len(self.features)]


@dataclass
class BoostedTrees:
    depth: int = 3
    rounds: int = 40
    rate: float = 0.3
    start: float = 0.0
    trees: list[Tree] = field(default_factory=list)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.start + sum((t.values(x) for t in self.trees), np.zeros(len(x)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        limits = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        bins = np.stack([np.searchsorted(limit, column, "left") for limit, column in zip(limits, x.T)], axis=1)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        total = np.full(len(x), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            tree = self._grow(bins, limits, y - p, p * (1 - p))
            self.trees.append(tree)
            total += tree.values(x)
        return self

    def _grow(self, bins: np.ndarray, limits: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> Tree:
        """One tree on the loss's slope and curvature, level by level."""
        inner = 2**self.depth - 1
        features, cuts = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(bins), np.int64)
        for level in range(self.depth):
            first, count = 2**level - 1, 2**level
            sums = np.zeros((2, bins.shape[1], count, BINS))
            for f in range(bins.shape[1]):
                place = (node - first) * BINS + bins[:, f]
                for k, values in enumerate((slope, weight)):
                    sums[k, f] = np.bincount(place, values, count * BINS).reshape(count, BINS)
            below = sums.cumsum(axis=3)[..., :-1]
            above = sums.sum(axis=3, keepdims=True) - below
            gain = below[0] ** 2 / (below[1] + 1) + above[0] ** 2 / (above[1] + 1)
            for n in range(count):
                f, b = np.unravel_index(gain[:, n].argmax(), gain[:, n].shape)
                features[first + n], cuts[first + n] = f, limits[f, b]
            at = features[node]
            node = 2 * node + 1 + (bins[np.arange(len(bins)), at] > np.array([
                np.searchsorted(limits[f], c, "left") for f, c in zip(features, cuts)
            ])[node])
        leaf = node - inner
        top, bottom = (np.bincount(leaf, v, inner + 1) for v in (slope, weight))
        return Tree(features, cuts, self.rate * top / (bottom + 1))
