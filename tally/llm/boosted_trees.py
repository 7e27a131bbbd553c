"""Gradient-boosted decision trees on binned features, for two classes.

Features are cut into bins once; a tree grows level by level from histograms of gradients.
All trees are complete and share flat arrays, so a batch of rows walks them in step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth: node i has the children 2i+1 and 2i+2."""

    features: np.ndarray    # (trees, inner nodes)
    thresholds: np.ndarray  # (trees, inner nodes); larger values go right
    leaves: np.ndarray      # (trees, leaves)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.full(len(x), self.start)
        rows, inner = np.arange(len(x)), self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, ridge: float = 1.0) -> BoostedTrees:
    """Fit to rows ``x`` of finite numbers and labels ``y`` of 0 and 1.

    Without rows every score is 0.5; with labels of one kind all scores lean to it.
    """
    n, width = x.shape
    inner, share = 2 ** depth - 1, (y.sum() + 0.5) / (len(y) + 1)
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if not n:
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(width)], axis=1)
    total = np.full(n, model.start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.zeros(count)
            for f in range(width):
                place = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(place, w, count * bins).reshape(count, bins).cumsum(axis=1) for w in (slope, bend))
                gain = g ** 2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = gain[:, :len(edges[f])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(axis=1)
                better = gain[np.arange(count), cut] > best + 1e-9
                best = np.where(better, gain[np.arange(count), cut], best)
                model.features[tree, first:first + count][better] = f
                model.thresholds[tree, first:first + count][better] = edges[f][cut[better]]
            node = 2 * node + 1 + (x[np.arange(n), model.features[tree, node]] > model.thresholds[tree, node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        model.leaves[tree] = rate * g / (h + ridge)
        total += model.leaves[tree][node - inner]
    return model
