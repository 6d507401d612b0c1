"""Histogram gradient-boosted trees for two classes, as flat arrays.

Every tree is complete, so a row's path is index arithmetic and a whole batch
walks all trees one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold``: (trees, inner nodes); ``leaf``: (trees, leaves)."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row of features."""
        total = np.full(len(rows), self.base)
        inner = self.feature.shape[1]
        order = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (rows[order, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, penalty: float = 1.0, least_weight: float = 1.0) -> Trees:
    """Fit boosted trees to labels 0 and 1 by second-order gain on binned features.

    Without rows every probability is 0.5; with one class only it is close to
    that class.
    """
    count, width = rows.shape
    share = (labels.sum() + 1) / (count + 2)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not count or not 0 < labels.sum() < count:
        return Trees(base, feature[:0], threshold[:0], leaf[:0])
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    code = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], axis=1)
    total = np.full(count, base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = chance - labels, chance * (1 - chance)
        node = np.zeros(count, dtype=np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            place = (((node - first)[:, None] * width + np.arange(width)) * bins + code).ravel()
            g, h = (np.bincount(place, np.repeat(x, width), nodes * width * bins)
                    .reshape(nodes, width, bins).cumsum(axis=2) for x in (slope, curve))
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + penalty) + (whole_g - g) ** 2 / (whole_h - h + penalty)
                    - whole_g ** 2 / (whole_h + penalty))
            gain[(h < least_weight) | (whole_h - h < least_weight)] = 0
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            useful = gain[np.arange(nodes), f, b] > 1e-9
            feature[t, first:first + nodes] = f
            threshold[t, first:first + nodes] = np.where(useful, edges[b, f], np.inf)
            node = 2 * node + 1 + (rows[np.arange(count), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, curve))
        leaf[t] = -rate * g / (h + penalty)
        total += leaf[t, node - inner]
    return Trees(base, feature, threshold, leaf)
