"""Gradient-boosted decision trees for two classes, trained and applied in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of one depth, stored level by level: each inner node has a feature and
    a threshold, each leaf a value. A row's log-odds are the start plus its leaves."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def fit_trees(
    rows: np.ndarray, target: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32
) -> BoostedTrees:
    """Fit trees to a 0/1 target by Newton steps on the logistic loss, splitting at
    quantiles of each feature."""
    share = float(np.clip(target.mean(), 1e-3, 1 - 1e-3))
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)], 1)
    inner, n_features = 2**depth - 1, rows.shape[1]
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    odds = np.full(len(rows), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        gradient, curve = target - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f in range(n_features):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, gradient, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(cell, curve, width * bins).reshape(width, bins).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
                gain = gain[:, : len(cuts[f])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(1)
                top = gain[np.arange(width), cut]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                feature[t, first + better] = f
                threshold[t, first + better] = cuts[f][cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > threshold[t, node])
        end = node - inner
        g, h = np.bincount(end, gradient, inner + 1), np.bincount(end, curve, inner + 1)
        leaf[t] = rate * g / (h + 1)
        odds += leaf[t, end]
    return BoostedTrees(start, feature, threshold, leaf)
