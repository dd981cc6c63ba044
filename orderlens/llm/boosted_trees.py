"""Gradient-boosted trees for two classes, stored as flat arrays for vectorised scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node i has the children 2i + 1 and 2i + 2.

    ``features`` and ``thresholds`` have one row per tree and one column per inner node; a row of
    data goes right where its feature exceeds the threshold. ``leaves`` holds log-odds.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, data: np.ndarray) -> np.ndarray:
        """Sum of the leaves that each row of ``data`` reaches, one array step per tree level."""
        total = np.full(len(data), self.base)
        rows = np.arange(len(data))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(data), dtype=np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (data[rows, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return total


def fit(data: np.ndarray, labels: np.ndarray, monotonic: np.ndarray, *, trees: int = 60,
        depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0,
        least_weight: float = 2.0) -> Trees:
    """Fit trees to 0/1 ``labels`` by Newton steps on the logistic loss.

    ``monotonic`` has +1, 0 or -1 per feature: where it is not 0, the score never moves against that
    sign as the feature grows. A split that would break this is not made, and the midpoint of its
    two sides bounds the values of everything below it.
    """
    n, n_features = data.shape
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in data.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, data.T)], axis=1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    score = np.full(n, np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    features = np.zeros((trees, inner), dtype=np.int64)
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    cells = binned + np.arange(n_features) * bins
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for i in range(inner):
            left, right = 2 * i + 1, 2 * i + 2
            low[[left, right]], high[[left, right]] = low[i], high[i]
            rows = np.flatnonzero(node == i)
            flat = cells[rows].ravel()
            size = n_features * bins
            g = np.bincount(flat, np.repeat(gradient[rows], n_features), size)
            h = np.bincount(flat, np.repeat(weight[rows], n_features), size)
            g = np.cumsum(g.reshape(n_features, bins), axis=1)
            h = np.cumsum(h.reshape(n_features, bins), axis=1)
            all_g, all_h = g[:, -1:], h[:, -1:]
            below = np.clip(g / (h + ridge), low[i], high[i])
            above = np.clip((all_g - g) / (all_h - h + ridge), low[i], high[i])

            def gain(value: np.ndarray, g: np.ndarray, h: np.ndarray) -> np.ndarray:
                return 2 * value * g - value ** 2 * (h + ridge)

            whole = np.clip(all_g / (all_h + ridge), low[i], high[i])
            better = (gain(below, g, h) + gain(above, all_g - g, all_h - h)
                      - gain(whole, all_g, all_h))
            allowed = ((h >= least_weight) & (all_h - h >= least_weight)
                       & (monotonic[:, None] * (above - below) >= 0))
            better = np.where(allowed, better, 0)
            feature, cut = np.unravel_index(np.argmax(better), better.shape)
            if better[feature, cut] > 1e-6 and cut < len(edges[feature]):
                features[t, i], thresholds[t, i] = feature, edges[feature][cut]
                middle = (below[feature, cut] + above[feature, cut]) / 2
                if monotonic[feature] > 0:
                    high[left], low[right] = middle, middle
                elif monotonic[feature] < 0:
                    low[left], high[right] = middle, middle
            node[rows] = left + (data[rows, features[t, i]] > thresholds[t, i])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        leaves[t] = rate * np.clip(g / (h + ridge), low[inner:], high[inner:])
        score += leaves[t][leaf]
    return Trees(float(np.log(share / (1 - share))), features, thresholds, leaves)
