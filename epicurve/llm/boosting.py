"""Gradient-boosted decision trees for a binary label, small enough to travel with tasks."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DEPTH, TREES, RATE, LEAST = 3, 60, 0.2, 10


@dataclass
class Trees:
    """Complete trees of depth ``DEPTH``: a feature and a threshold per node, a value per leaf."""

    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def raw(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        for features, thresholds, values in self.trees:
            out += values[leaf(x, features, thresholds)]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(x)))

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray) -> Trees:
        """Newton boosting on the log loss; splits are tried at up to 16 quantiles per feature."""
        cuts = [np.unique(np.quantile(column, np.linspace(0.03, 0.97, 16))) for column in x.T]
        share = np.clip(y.mean(), 0.01, 0.99)
        model = Trees(float(np.log(share / (1 - share))))
        raw = np.full(len(y), model.base)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-raw))
            slope, bend = y - p, p * (1 - p) + 1e-6
            features, thresholds = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf)
            node = np.zeros(len(y), int)
            for n in range(2**DEPTH - 1):
                own = np.flatnonzero(node == n)
                best = 1e-3
                g, h = slope[own].sum(), bend[own].sum()
                for f, tries in enumerate(cuts):
                    for cut in tries:
                        right = own[x[own, f] > cut]
                        if LEAST <= len(right) <= len(own) - LEAST:
                            a, b = slope[right].sum(), bend[right].sum()
                            gain = a * a / (b + 1) + (g - a) ** 2 / (h - b + 1) - g * g / (h + 1)
                            if gain > best:
                                best, features[n], thresholds[n] = gain, f, cut
                node[own] = 2 * n + 1 + (x[own, features[n]] > thresholds[n])
            leaves = node - (2**DEPTH - 1)
            top, below = (np.bincount(leaves, v, 2**DEPTH) for v in (slope, bend))
            values = RATE * top / (below + 1)
            model.trees.append((features, thresholds, values))
            raw += values[leaves]
        return model


def leaf(x: np.ndarray, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    node = np.zeros(len(x), int)
    rows = np.arange(len(x))
    for _ in range(DEPTH):
        node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
    return node - (2**DEPTH - 1)
