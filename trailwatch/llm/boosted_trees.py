"""Gradient-boosted regression trees for yes-or-no labels, in NumPy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Complete trees of fixed depth over binned features, fitted to the logistic loss.

    Node n of a tree has the children 2n + 1 (value at most the cut) and 2n + 2."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, smoothing: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.smoothing = trees, depth, rate, bins, smoothing
        self.base, self.feature, self.cut, self.value = 0.0, [], [], []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        quantiles = np.linspace(0, 1, self.bins + 1)[1:-1]
        cuts = [np.unique(np.quantile(column, quantiles, method="lower")) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        margin = np.full(len(y), self.base)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            gradient, weight = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            feature, cut = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, np.inf)
            for n in range(2**self.depth - 1):
                rows = np.flatnonzero(node == n)
                best = 1e-6
                for f in range(x.shape[1]):
                    if not len(rows) or not len(cuts[f]):
                        continue
                    g = np.cumsum(np.bincount(binned[rows, f], gradient[rows], len(cuts[f]) + 1))
                    h = np.cumsum(np.bincount(binned[rows, f], weight[rows], len(cuts[f]) + 1))
                    score = lambda a, b: a * a / (b + self.smoothing)
                    gain = score(g[:-1], h[:-1]) + score(g[-1] - g[:-1], h[-1] - h[:-1]) - score(g[-1], h[-1])
                    k = int(np.argmax(gain))
                    if gain[k] > best:
                        best, feature[n], cut[n] = gain[k], f, cuts[f][k]
                node[rows] = 2 * n + 1 + (x[rows, feature[n]] > cut[n])
            leaf = node - (2**self.depth - 1)
            value = self.rate * np.bincount(leaf, gradient, 2**self.depth) / (np.bincount(leaf, weight, 2**self.depth) + self.smoothing)
            margin += value[leaf]
            self.feature.append(feature)
            self.cut.append(cut)
            self.value.append(value)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        margin = np.full(len(x), self.base)
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
            margin += value[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-margin))
