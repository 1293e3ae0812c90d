"""Generalised additive model with pairwise interactions, as boosted lookup tables.

Each feature is cut into bins. Rounds visit the features in turn and fit one
shallow tree to what the model still gets wrong, on that feature alone; its
leaf values are added to the feature's table. Afterwards the pairs of features
that explain most of the rest get tables of two dimensions in the same way.
A score is a sum of table entries, so it can be read feature by feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
PAIR_BINS = 8
ROUNDS = 150
PAIRS = 6
RATE = 0.1
LEAST_IN_LEAF = 8


@dataclass
class AdditiveModel:
    cuts: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of ``features``."""
        total = np.full(len(features), self.intercept)
        for column, cuts, table in zip(features.T, self.cuts, self.tables, strict=True):
            total += table[np.searchsorted(cuts, column, "right")]
        coarse = [np.searchsorted(c, x, "right") for c, x in zip(self.pair_cuts, features.T, strict=True)]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _value(gradient, weight):
    return gradient / (weight + 1.0)


def _gain(gradient, weight):
    return gradient * gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, count: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value per bin of a tree with at most ``2 ** depth`` leaves."""
    g, w, n = gradient.cumsum(), weight.cumsum(), count.cumsum()
    whole = np.full(len(gradient), _value(g[-1], w[-1]))
    if depth == 0 or len(gradient) < 2:
        return whole
    gain = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1])
    gain[(n[:-1] < LEAST_IN_LEAF) | (n[-1] - n[:-1] < LEAST_IN_LEAF)] = -1
    cut = int(gain.argmax()) + 1
    if gain[cut - 1] <= _gain(g[-1], w[-1]) + 1e-9:
        return whole
    return np.r_[_tree(gradient[:cut], weight[:cut], count[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], count[cut:], depth - 1)]


def _quadrants(gradient: np.ndarray, weight: np.ndarray, count: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and table of the best cut of each of two features into four leaves."""
    sums = [x.cumsum(0).cumsum(1) for x in (gradient, weight, count)]

    def corners(s):
        a = s[:-1, :-1]
        b, c = s[:-1, -1:] - a, s[-1:, :-1] - a
        return np.stack([a, b, c, s[-1, -1] - a - b - c])

    g, w, n = map(corners, sums)
    gain = np.where((n >= LEAST_IN_LEAF) | (n == 0), _gain(g, w), -1e9).sum(0)
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    table = np.empty_like(gradient)
    leaves = _value(g[:, i, j], w[:, i, j])
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = leaves
    return float(gain[i, j] - _gain(gradient.sum(), weight.sum())), table


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit to rows of numbers and labels 0 and 1; with one label only, every score leans to it."""
    labels = labels.astype(np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    width = features.shape[1]
    if not len(features):
        empty = [np.empty(0)] * width
        return AdditiveModel(empty, empty, 0.0, [np.zeros(1)] * width, [], [])
    cuts, pair_cuts = ([_cuts(c, n) for c in features.T] for n in (BINS, PAIR_BINS))
    bins, coarse = ([np.searchsorted(k, c, "right") for k, c in zip(ks, features.T, strict=True)] for ks in (cuts, pair_cuts))
    tables = [np.zeros(len(k) + 1) for k in cuts]
    total = np.full(len(labels), np.log(share / (1 - share)))
    intercept = float(total[0])

    def errors() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for b, table in zip(bins, tables, strict=True):
            gradient, weight = errors()
            sums = [np.bincount(b, x, len(table)) for x in (gradient, weight, np.ones(len(b)))]
            step = RATE * _tree(*sums)
            table += step
            total += step[b]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(pair_cuts[a]) + 1, len(pair_cuts[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        return _quadrants(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (*errors(), np.ones(len(cell)))))

    gains = sorted(((grid(a, b)[0], a, b) for a in range(width) for b in range(a)), reverse=True)
    pairs = [(a, b) for gain, a, b in gains[:PAIRS] if gain > 0]
    pair_tables = [np.zeros((len(pair_cuts[a]) + 1, len(pair_cuts[b]) + 1)) for a, b in pairs]
    for _ in range(ROUNDS // 3):
        for (a, b), table in zip(pairs, pair_tables, strict=True):
            step = RATE * grid(a, b)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return AdditiveModel(cuts, pair_cuts, intercept, tables, pairs, pair_tables)
