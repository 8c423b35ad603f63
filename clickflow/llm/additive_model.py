"""Generalised additive model with pairwise interactions, for two classes.

Every feature is cut into bins and owns a table with one value per bin; chosen pairs of features own a
table over both. A score adds up the looked-up values. The tables are learned by cyclic boosting:
feature after feature, a tree with at most four leaves is fitted to what the model still gets wrong, and
a small part of it is added to the table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins."""
    g, w = np.cumsum(gradient), np.cumsum(weight) + 1.0
    left = g[:-1] ** 2 / w[:-1]
    right = (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 2.0)
    gain = left + right - g[-1] ** 2 / (w[-1] + 1.0)
    best = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[best]), best + 1) if len(gain) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin in a tree of the given depth."""
    gain, cut = _split(gradient, weight) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + 1.0))
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


class AdditiveModel:
    """``fit`` learns from rows of features and labels 0 or 1; ``score`` gives the probability of label 1."""

    def __init__(self, rounds: int = 150, rate: float = 0.15, pairs: int = 6):
        self.rounds, self.rate, self.n_pairs = rounds, rate, pairs

    def _bin(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, features.T)], axis=1)

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """With no rows or one class only, every score is the (smoothed) share of label 1."""
        width = features.shape[1]
        self.learned_rows = len(labels)
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.base = float(np.log(share / (1 - share)))
        steps = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(x, steps)) if len(x) else np.zeros(0) for x in features.T]
        self.tables = np.zeros((width, BINS + 1))
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables = np.zeros((0, PAIR_BINS, PAIR_BINS))
        if not 0 < labels.sum() < len(labels):
            return self
        bins = self._bin(features)
        coarse = bins * PAIR_BINS // (BINS + 1)
        total = np.full(len(labels), self.base)

        def wrong() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return labels - p, p * (1 - p)

        for _ in range(self.rounds):
            for f in range(width):
                gradient, weight = wrong()
                sums = [np.bincount(bins[:, f], x, BINS + 1) for x in (gradient, weight)]
                step = self.rate * _tree(*sums)
                self.tables[f] += step
                total += step[bins[:, f]]

        def grid(pair: tuple[int, int]) -> tuple[np.ndarray, list[np.ndarray]]:
            cell = coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]]
            return cell, [np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in wrong()]

        def gain(pair: tuple[int, int]) -> float:
            gradient, weight = grid(pair)[1]
            return float((gradient**2 / (weight + 1)).sum())

        self.pairs = sorted(combinations(range(width), 2), key=gain, reverse=True)[: self.n_pairs]
        self.pair_tables = np.zeros((len(self.pairs), PAIR_BINS, PAIR_BINS))
        for _ in range(self.rounds // 3):
            for k, pair in enumerate(self.pairs):
                cell, (gradient, weight) = grid(pair)
                # One cut along the first feature, then each side is cut along the second.
                _, cut = _split(gradient.sum(axis=1), weight.sum(axis=1))
                step = np.zeros((PAIR_BINS, PAIR_BINS))
                for side in (slice(0, cut), slice(cut, None)):
                    step[side] = _tree(gradient[side].sum(axis=0), weight[side].sum(axis=0), 1)
                self.pair_tables[k] += self.rate * step
                total += self.rate * step.reshape(-1)[cell]
        return self

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self._bin(features)
        coarse = bins * PAIR_BINS // (BINS + 1)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))
