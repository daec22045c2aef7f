"""Small gradient-boosted trees and isotonic calibration in numpy, for models of a few dense features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: node k has children 2k+1 and 2k+2; a value above the cut goes right."""

    base: float
    features: np.ndarray  # trees x inner nodes
    cuts: np.ndarray
    leaves: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.features.shape[1]
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(x), int)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - inner]
        return total


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, weights: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> BoostedTrees:
    """Boost on the logistic loss; splits come from histograms of quantile bins."""
    weights = weights / weights.mean()
    share = float(np.clip(np.average(y, weights=weights), 1e-3, 1 - 1e-3))
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T, strict=True)])
    margin, grown = np.full(len(x), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = weights * (y - p), weights * p * (1 - p) + 1e-9
        features, cuts, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(x), int)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            g_all, h_all, best = slope[here].sum(), curve[here].sum(), 1e-6
            right = np.zeros(len(here), bool)
            for f, e in enumerate(edges):
                g = np.cumsum(np.bincount(binned[here, f], slope[here], len(e) + 1))[:-1]
                h = np.cumsum(np.bincount(binned[here, f], curve[here], len(e) + 1))[:-1]
                gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
                if len(gain) and gain.max() > best:
                    cut = int(gain.argmax())
                    best, features[k], cuts[k], right = gain[cut], f, e[cut], binned[here, f] > cut
            node[here] = 2 * k + 1 + right
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        margin += leaves[leaf]
        grown.append((features, cuts, leaves))
    return BoostedTrees(base, *(np.array(part) for part in zip(*grown, strict=True)))


def fit_isotonic(scores: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: knots (score, probability) of a rising curve, to interpolate between."""
    blocks: list[list[float]] = []  # sum of weight * y, weight, lowest and highest score
    for k in np.argsort(scores, kind="stable"):
        blocks.append([weights[k] * y[k], weights[k], scores[k], scores[k]])
        while len(blocks) > 1 and (blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1] or blocks[-2][3] == blocks[-1][2]):
            total, weight, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + weight, blocks[-1][2], high]
    return np.array([b[k] for b in blocks for k in (2, 3)]), np.repeat([b[0] / b[1] for b in blocks], 2)
