"""A graphical model over trees: every node is content or not, and parents pull on their children.

A node's features give a potential for each of its two states, and each link a
potential for each pair of states, by the kind of the child. Messages passed
from the leaves up and from the root down give every node's exact marginal.
Fitting climbs the likelihood of labelled trees, whose gradient is the
difference between observed counts and these marginals.

Many trees are handled at once, level by level. A forest is ``parents`` (-1
for roots), ``kinds`` (of the link above a node) and the features of all
nodes as two flat arrays, ``owners`` and ``features``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    parents: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray
    features: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Nodes by depth. Parents come before their children in ``parents``."""
        depth = [0] * len(self.parents)
        for node, parent in enumerate(self.parents.tolist()):
            if parent >= 0:
                depth[node] = depth[parent] + 1
        order = np.argsort(depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(depth))[:-1])


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(scores.take(0, axis), scores.take(1, axis))


class TreeModel:
    def __init__(self, features: int, kinds: int):
        self.weights = np.zeros(features)  # What a feature adds to the score of state 1.
        self.links = np.zeros((kinds, 2, 2))  # By kind, state of the parent, state of the child.

    def marginals(self, forest: Forest, levels: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Chance of state 1 per node, and of each pair of states per link above a node."""
        levels = forest.levels() if levels is None else levels
        own = np.zeros((len(forest.parents), 2))
        own[:, 1] = np.bincount(forest.owners, self.weights[forest.features], len(own))
        links = self.links[forest.kinds]
        up = np.zeros_like(own)  # From a node to its parent.
        inside = own.copy()  # A node's own score and what its children say.
        for nodes in reversed(levels[1:]):
            up[nodes] = _log_sum(links[nodes] + inside[nodes][:, None, :], 2)
            np.add.at(inside, forest.parents[nodes], up[nodes])
        belief = inside.copy()
        pairs = np.zeros((len(own), 2, 2))
        for nodes in levels[1:]:
            rest = belief[forest.parents[nodes]] - up[nodes]  # All that the parent knows from elsewhere.
            joint = rest[:, :, None] + links[nodes] + inside[nodes][:, None, :]
            belief[nodes] = _log_sum(joint, 1)
            pairs[nodes] = np.exp(joint - _log_sum(belief[nodes], 1)[:, None, None])
        return np.exp(belief[:, 1] - _log_sum(belief, 1)), pairs

    def fit(self, forest: Forest, states: np.ndarray, rounds: int = 300, decay: float = 3e-5, rate: float = 0.1) -> TreeModel:
        levels = forest.levels()
        below = np.concatenate(levels[1:]) if len(levels) > 1 else np.empty(0, int)
        seen = np.zeros((len(states), 2, 2))
        seen[below, states[forest.parents[below]], states[below]] = 1
        steps = [np.zeros_like(self.weights), np.zeros_like(self.links)]
        sizes = [np.zeros_like(self.weights), np.zeros_like(self.links)]
        for turn in range(1, rounds + 1):
            chance, pairs = self.marginals(forest, levels)
            slopes = [np.bincount(forest.features, (states - chance)[forest.owners], len(self.weights)), np.zeros_like(self.links)]
            np.add.at(slopes[1], forest.kinds[below], (seen - pairs)[below])
            for values, slope, step, size in zip((self.weights, self.links), slopes, steps, sizes):
                slope = slope / len(states) - decay * values
                step += 0.1 * (slope - step)
                size += 0.01 * (slope**2 - size)
                values += rate * (step / (1 - 0.9**turn)) / (np.sqrt(size / (1 - 0.99**turn)) + 1e-8)
        return self
