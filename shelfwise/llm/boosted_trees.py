"""Gradient-boosted regression trees for yes-or-no questions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth, each a heap of splits: node ``i`` leads to ``2 i + 1`` or, above its cut, ``2 i + 2``."""

    depth: int
    base: float
    features: np.ndarray  # (tree, inner node)
    cuts: np.ndarray  # (tree, inner node)
    leaves: np.ndarray  # (tree, leaf)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The chance of yes for each row of features."""
        total, index = np.full(len(rows), self.base), np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[index, features[node]] > cuts[node])
            total += leaves[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, answers: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Trees that each follow the gradient and curvature of the logistic loss that the earlier ones left."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column, "left") for cut, column in zip(cuts, rows.T, strict=True)], axis=1)
    share = answers.mean().clip(1e-3, 1 - 1e-3)
    model = BoostedTrees(depth, float(np.log(share / (1 - share))), *(np.zeros((trees, 2**depth - 1), kind) for kind in (np.int64, float)), np.zeros((trees, 2**depth)))
    total = np.full(len(rows), model.base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve, node = answers - chance, chance * (1 - chance), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            model.cuts[tree, first : first + width] = np.inf
            for feature, cut in enumerate(cuts):
                if not len(cut):
                    continue
                cells = (node - first) * (len(cut) + 1) + binned[:, feature]
                below, weight = (np.bincount(cells, x, width * (len(cut) + 1)).reshape(width, -1).cumsum(axis=1) for x in (slope, curve))
                all_slope, all_weight = below[:, -1:], weight[:, -1:]
                gain = below**2 / (weight + 1) + (all_slope - below) ** 2 / (all_weight - weight + 1) - all_slope**2 / (all_weight + 1)
                place = gain[:, :-1].argmax(axis=1)
                better = gain[np.arange(width), place] > best
                best[better] = gain[np.arange(width), place][better]
                model.features[tree, first : first + width][better] = feature
                model.cuts[tree, first : first + width][better] = cut[place[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.features[tree, node]] > model.cuts[tree, node])
        leaf = node - (2**depth - 1)
        sums, weights = (np.bincount(leaf, x, 2**depth) for x in (slope, curve))
        model.leaves[tree] = rate * sums / (weights + 1)
        total += model.leaves[tree][leaf]
    return model
