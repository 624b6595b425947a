"""Gradient-boosted trees for small tables of candidate features, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: shallow regression trees fitted to the logistic loss.

    ``fit`` expects a bounded sample in memory; ``predict`` returns probabilities.
    """

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, min_rows: int = 5):
        self.trees, self.depth, self.rate, self.min_rows = trees, depth, rate, min_rows
        self.base, self.grown = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.base)
        cuts = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 33))) for c in x.T] if len(y) else []
        for _ in range(self.trees if len(y) else 0):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - p, p * (1 - p), np.arange(len(y)), cuts, self.depth)
            self.grown.append(tree)
            score += self.rate * self._values(tree, x)
        return self

    def _grow(self, x, g, h, rows, cuts, depth):
        total, weight = g[rows].sum(), h[rows].sum() + 1.0
        best = (total**2 / weight + 1e-6, None)
        for f, values in enumerate(cuts) if depth else ():
            for v in values:
                low = x[rows, f] <= v
                n = int(low.sum())
                if min(n, len(rows) - n) < self.min_rows:
                    continue
                a, b = g[rows][low].sum(), h[rows][low].sum() + 1.0
                gain = a**2 / b + (total - a) ** 2 / (weight - b + 2.0)
                if gain > best[0]:
                    best = (gain, (f, v, rows[low], rows[~low]))
        if best[1] is None:
            return total / weight
        f, v, low, high = best[1]
        return f, v, self._grow(x, g, h, low, cuts, depth - 1), self._grow(x, g, h, high, cuts, depth - 1)

    def _values(self, tree, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        f, v, low, high = tree
        return np.where(x[:, f] <= v, self._values(low, x), self._values(high, x))

    def predict(self, x: np.ndarray) -> np.ndarray:
        score = self.base + self.rate * sum((self._values(t, x) for t in self.grown), np.zeros(len(x)))
        return 1 / (1 + np.exp(-score))
