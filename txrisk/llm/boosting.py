"""Gradient-boosted regression trees for a binary target, small enough to train on the driver."""

from __future__ import annotations

import numpy as np

CUTS = 16


class BoostedTrees:
    """Trees of equal depth over cut features; ``margin`` is the log-odds of the positive class."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3):
        self.trees, self.depth, self.rate = trees, depth, rate

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, CUTS + 1)[1:-1])) for c in x.T]
        binned = self._bin(x)
        self.features = np.zeros((self.trees, (1 << self.depth) - 1), "int64")
        self.limits = np.full((self.trees, (1 << self.depth) - 1), CUTS, "int64")
        self.values = np.zeros((self.trees, 1 << self.depth))
        margin = np.zeros(len(y))
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = y - p, p * (1 - p)
            leaf = np.zeros(len(y), "int64")
            for level in range(self.depth):
                for node in range(1 << level):
                    inside = leaf == node
                    at = (1 << level) - 1 + node
                    self.features[t, at], self.limits[t, at] = self._split(binned[inside], slope[inside], curve[inside])
                at = (1 << level) - 1 + leaf
                leaf = 2 * leaf + (binned[np.arange(len(y)), self.features[t, at]] > self.limits[t, at])
            top = np.bincount(leaf, slope, 1 << self.depth)
            self.values[t] = self.rate * top / (np.bincount(leaf, curve, 1 << self.depth) + 1)
            margin += self.values[t, leaf]
        return self

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, v, "left") for c, v in zip(self.cuts, x.T)], 1)

    @staticmethod
    def _split(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, int]:
        """The feature and cut that lower the loss most; (0, CUTS) leaves the node whole."""
        best, choice = 1e-6, (0, CUTS)
        whole = slope.sum() ** 2 / (curve.sum() + 1)
        for f in range(binned.shape[1]):
            g = np.cumsum(np.bincount(binned[:, f], slope, CUTS + 1))
            h = np.cumsum(np.bincount(binned[:, f], curve, CUTS + 1))
            gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - whole
            if gain.max() > best:
                best, choice = gain.max(), (f, int(gain.argmax()))
        return choice

    def margin(self, x: np.ndarray) -> np.ndarray:
        binned, total = self._bin(x), np.zeros(len(x))
        for t in range(self.trees):
            leaf = np.zeros(len(x), "int64")
            for level in range(self.depth):
                at = (1 << level) - 1 + leaf
                leaf = 2 * leaf + (binned[np.arange(len(x)), self.features[t, at]] > self.limits[t, at])
            total += self.values[t, leaf]
        return total
