"""A small gradient-boosted tree classifier for features computed inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of one depth: split features, thresholds and leaf scores per tree."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves,
                                                strict=True):
            at = np.zeros(len(x), dtype=np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, features[at]] > thresholds[at])
            total += leaves[at - inner]
        return total


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
        smoothing: float = 2.0) -> BoostedTrees:
    """Boost logistic loss; splits are sought among quantiles of each feature."""
    n, width = x.shape
    inner = 2 ** depth - 1
    cuts = np.quantile(x, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0).T  # feature x cut
    bins = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    flat = bins + np.arange(width) * _BINS
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(np.zeros((trees, inner), dtype=np.int64), np.zeros((trees, inner)),
                         np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    score = np.full(n, model.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        at = np.zeros(n, dtype=np.int64)
        for node in range(inner):
            own = at == node
            sums = [np.bincount(flat[own].ravel(), np.repeat(v[own], width), width * _BINS)
                    .reshape(width, _BINS).cumsum(axis=1) for v in (slope, curve)]
            g, h = sums[0][:, :-1], sums[1][:, :-1]
            g_all, h_all = sums[0][:, -1:], sums[1][:, -1:]
            gain = g ** 2 / (h + smoothing) + (g_all - g) ** 2 / (h_all - h + smoothing)
            feature, cut = np.unravel_index(int(gain.argmax()), gain.shape)
            model.features[tree, node], model.thresholds[tree, node] = feature, cuts[feature, cut]
            at[own] = 2 * node + 1 + (bins[own, feature] > cut)
        leaf = at - inner
        model.leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (
            np.bincount(leaf, curve, inner + 1) + smoothing)
        score += model.leaves[tree][leaf]
    return model
