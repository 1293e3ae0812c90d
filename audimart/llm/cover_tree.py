"""Cover trees of unit vectors and the dual traversal that finds near pairs.

Each level of a tree covers the vectors with balls whose radius is half that
of the level above; a ball's vectors are those its node stands for. Two nodes
whose centres lie further apart than their covering radii and the wanted
distance together cannot hold a near pair, and are dropped with all below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Radii of the levels; on the unit sphere no two vectors are more than 2 apart.
RADII = tuple(2.0**-k for k in range(6))

# Pairs of vectors compared in one numpy step.
STEP = 1 << 20


def centres(vectors: np.ndarray) -> np.ndarray:
    """For each vector, the vector at the centre of its ball on every level of :data:`RADII`."""
    count = len(vectors)
    out = np.zeros((count, len(RADII)), np.int64)
    parts = [np.arange(count)]
    for level, radius in enumerate(RADII):
        below = []
        for part in parts:
            own, left = vectors[part], np.ones(len(part), bool)
            while left.any():
                head = int(left.argmax())
                near = left & (own @ own[head] >= 1 - radius * radius / 2)
                near[head] = True
                out[part[near], level] = part[head]
                below.append(part[near])
                left &= ~near
        parts = below
    return out


class Level:
    """Nodes of one level: centres, covering radii, and the range of nodes or vectors below each."""

    def __init__(self, vectors: np.ndarray, nodes: np.ndarray, below: np.ndarray):
        """``nodes`` gives each vector's node number; ``below`` its number one level down."""
        starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
        self.centre = vectors[starts]
        apart = vectors - self.centre[np.cumsum(np.r_[True, nodes[1:] != nodes[:-1]]) - 1]
        self.radius = np.maximum.reduceat(np.sqrt(np.einsum("ij,ij->i", apart, apart)), starts)
        self.first = below[starts]
        self.last = below[np.r_[starts[1:], len(nodes)] - 1] + 1


def _levels(vectors: np.ndarray, path: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """The order that keeps each node's vectors together, and the levels in that order."""
    order = np.lexsort(path.T[::-1])
    vectors, path = vectors[order], path[order]
    changed = np.zeros(len(order), bool)
    numbers = []
    for column in path.T:
        changed[1:] |= column[1:] != column[:-1]
        numbers.append(np.cumsum(changed))
    numbers.append(np.arange(len(order)))
    return order, [Level(vectors, a, b) for a, b in zip(numbers, numbers[1:], strict=False)]


def _below(a: Level, b: Level, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of children of the node pairs ``i, j``, in parts of about ``STEP``."""
    wide = b.last[j] - b.first[j]
    counts = (a.last[i] - a.first[i]) * wide
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // STEP)) + 1
    for part in np.split(np.arange(len(i)), cuts):
        owner = np.repeat(part, counts[part])
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts[part]) - counts[part], counts[part])
        yield a.first[i[owner]] + place // wide[owner], b.first[j[owner]] + place % wide[owner]


def near_pairs(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray] | None, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs with at least this cosine, each once, in parts.

    ``one`` and ``two`` are unit vectors with their :func:`centres` (any
    numbers that tell nodes apart); with ``two`` None, pairs within ``one``.
    """
    order_a, levels_a = _levels(*one)
    order_b, levels_b = (order_a, levels_a) if two is None else _levels(*two)
    vectors_a, vectors_b = one[0][order_a], (two or one)[0][order_b]
    distance = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9

    def descend(depth: int, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if two is None:
            i, j = i[i <= j], j[i <= j]
        if depth == len(levels_a):
            if two is None:
                i, j = i[i != j], j[i != j]
            near = np.einsum("ij,ij->i", vectors_a[i], vectors_b[j]) >= cosine
            yield order_a[i[near]], order_b[j[near]]
            return
        a, b = levels_a[depth], levels_b[depth]
        apart = a.centre[i] - b.centre[j]
        close = np.sqrt(np.einsum("ij,ij->i", apart, apart)) <= a.radius[i] + b.radius[j] + distance
        i, j = i[close], j[close]
        if len(i):
            for x, y in _below(a, b, i, j):
                yield from descend(depth + 1, x, y)

    # The first level to meet is the deepest one with hardly more node pairs than the top: where vectors have no
    # structure, wide balls rule nothing out. It meets as matrix products, a block of rows at a time.
    sizes = [len(a.centre) * len(b.centre) for a, b in zip(levels_a, levels_b, strict=True)]
    depth = max(k for k, size in enumerate(sizes) if size <= 4 * sizes[0])
    a, b = levels_a[depth], levels_b[depth]
    for start in range(0, len(a.centre), 512):
        after = start if two is None else 0
        most = a.radius[start : start + 512] + b.radius[after:].max() + distance + 1e-6
        i, j = np.nonzero(a.centre[start : start + 512] @ b.centre[after:].T >= (1 - most * most / 2)[:, None])
        if len(i):
            yield from descend(depth, i + start, j + after)
