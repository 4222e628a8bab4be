"""Gradient-boosted regression trees for two classes, on small feature tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees as complete binary tables: node i has the children 2i+1 and 2i+2."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out = np.full(len(rows), self.base)
        at_row = np.arange(len(rows))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            at = np.zeros(len(rows), dtype=np.int64)
            for _ in range(int(np.log2(len(leaf)))):
                at = 2 * at + 1 + (rows[at_row, feature[at]] > cut[at])
            out += leaf[at - len(feature)]
        return out


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Fit the trees to 0/1 labels by second-order boosting of the logistic loss.
    Values are cut at quantiles, so a split only needs sums per bin."""
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    score = np.full(n, np.log(share / (1 - share)))
    base, inner = float(score[0]), 2**depth - 1
    found = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = labels - p, p * (1 - p)
        feature, cut = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        at = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            local = (at - first) * bins
            best = np.full(count, 1e-6)
            for f in range(width):
                if not len(edges[f]):
                    continue
                s, b = (np.cumsum(np.bincount(local + binned[:, f], x, count * bins).reshape(count, bins), axis=1) for x in (slope, bend))
                all_s, all_b = s[:, -1:], b[:, -1:]
                gain = (s**2 / (b + 1) + (all_s - s) ** 2 / (all_b - b + 1) - all_s**2 / (all_b + 1))[:, : len(edges[f])]
                top = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(count), top] > best)
                best[better] = gain[better, top[better]]
                feature[first + better], cut[first + better] = f, edges[f][top[better]]
            at = 2 * at + 1 + (rows[np.arange(n), feature[at]] > cut[at])
        leaf = at - inner
        values = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        score += values[leaf]
        found.append((feature, cut, values))
    return BoostedTrees(*(np.array(x) for x in zip(*found)), base)
