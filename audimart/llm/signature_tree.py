"""A tree of set signatures, and the dual traversal that finds similar sets.

Sets are ordered by size and grouped into nodes. A node holds the OR of its
sets' token bitmaps and the range of their sizes, so the overlap of any two
sets under two nodes is at most the bits that both nodes have, plus the tokens
that shared a bit with another of the same set. Pairs of nodes whose best case
stays under the threshold are dropped with everything below them.
"""

from __future__ import annotations

import numpy as np

BITS = 1024
FAN_OUT = 8

# Pairs of nodes whose bitmaps are compared in one numpy step.
_STEP = 1 << 16

# Pairs of nodes followed at once; each has FAN_OUT squared pairs below it.
_NODES = 1 << 12


class SignatureTree:
    """Signatures of a list of sets (arrays of distinct uint64 tokens), from leaves to root."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], np.int64)
        self.order = np.argsort(sizes, kind="stable")
        bitmap = np.zeros((len(sets), BITS // 64), np.uint64)
        for at, i in enumerate(self.order):
            bits = np.zeros(BITS, bool)
            bits[sets[i] % np.uint64(BITS)] = True
            bitmap[at] = np.packbits(bits).view(np.uint64)
        low = high = sizes[self.order]
        spare = low - np.bitwise_count(bitmap).sum(1, dtype=np.int64)
        # Per level: bitmaps, smallest size, largest size, most tokens beyond one per bit.
        self.levels = [(bitmap, low, high, spare)]
        while len(low) > 1:
            starts = np.arange(0, len(low), FAN_OUT)
            bitmap = np.bitwise_or.reduceat(bitmap, starts)
            low, high, spare = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), np.maximum.reduceat(spare, starts)
            self.levels.append((bitmap, low, high, spare))


def _possible(a, b, i: np.ndarray, j: np.ndarray, per: int, of: int) -> np.ndarray:
    """Whether any sets below nodes ``i`` of level ``a`` and ``j`` of ``b`` can reach the ratio ``per / of``."""
    (bits_a, low_a, high_a, spare_a), (bits_b, low_b, high_b, spare_b) = a, b
    keep = (low_a[i] * per <= high_b[j] * of) & (low_b[j] * per <= high_a[i] * of)
    left = np.flatnonzero(keep)
    for k in range(0, len(left), _STEP):
        part = left[k : k + _STEP]
        x, y = i[part], j[part]
        common = np.bitwise_count(bits_a[x] & bits_b[y]).sum(1, dtype=np.int64)
        most = common + np.minimum(spare_a[x], spare_b[y])
        # overlap * of >= (size + size - overlap) * per, with the smallest sizes
        keep[part] = most * (of + per) >= (low_a[x] + low_b[y]) * per
    return keep


def _children(nodes: np.ndarray, partners: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each node's children on the level below (of ``count`` nodes), each with the node's partner."""
    below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    there = below < count
    return below[there], np.repeat(partners, FAN_OUT)[there]


class _Groups:
    """Which sets are connected so far."""

    def __init__(self, count: int):
        self.of = np.arange(count)

    def join(self, a: int, b: int) -> None:
        self.of[self.of == self.of[b]] = self.of[a]

    def shared(self, tree: SignatureTree, at: np.ndarray, depth: int, nodes: np.ndarray) -> np.ndarray:
        """The group that all sets below each node are in, or -1. ``at`` are the positions of the tree's sets."""
        groups = self.of[at[tree.order]]
        starts = np.arange(0, len(groups), FAN_OUT**depth)
        low, high = np.minimum.reduceat(groups, starts), np.maximum.reduceat(groups, starts)
        return np.where(low == high, low, -1)[nodes]


def linking_pairs(sets: list[np.ndarray], second: np.ndarray, per: int, of: int) -> list[tuple[int, int]]:
    """Pairs of sets with Jaccard ratio at least ``per / of`` that connect all sets so linked.

    ``second`` marks the sets of a second list; if it has any, only pairs
    across the lists count. Overlaps are counted exactly. Nodes and sets
    already connected by earlier pairs are skipped, so the result has fewer
    pairs than there are sets, and no linked sets stay apart. Pairs of nodes
    are followed depth first, some thousands at a time, which bounds memory
    whatever the number of similar sets.
    """
    across = bool(second.any()) and not second.all()
    first_at, second_at = (np.flatnonzero(~second), np.flatnonzero(second)) if across else (np.arange(len(sets)),) * 2
    one = SignatureTree([sets[k] for k in first_at])
    two = SignatureTree([sets[k] for k in second_at]) if across else one
    groups, links = _Groups(len(sets)), []

    def compare(i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            for a, b in zip(i[:256].tolist(), j[:256].tolist(), strict=True):
                if groups.of[a] != groups.of[b]:
                    common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if common * of >= (len(sets[a]) + len(sets[b]) - common) * per:
                        links.append((a, b))
                        groups.join(a, b)
            apart = groups.of[i[256:]] != groups.of[j[256:]]
            i, j = i[256:][apart], j[256:][apart]

    waiting = [(len(one.levels) - 1, len(two.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        depth_a, depth_b, i, j = waiting.pop()
        group_a, group_b = groups.shared(one, first_at, depth_a, i), groups.shared(two, second_at, depth_b, j)
        apart = (group_a != group_b) | (group_a < 0)
        i, j = i[apart], j[apart]
        keep = _possible(one.levels[depth_a], two.levels[depth_b], i, j, per, of)
        i, j = i[keep], j[keep]
        if depth_a == depth_b == 0:
            compare(first_at[one.order[i]], second_at[two.order[j]])
            continue
        down_a, down_b = depth_a >= depth_b, depth_b >= depth_a
        if down_a:
            depth_a, i, j = depth_a - 1, *_children(i, j, len(one.levels[depth_a - 1][1]))
        if down_b:
            depth_b, j, i = depth_b - 1, *_children(j, i, len(two.levels[depth_b - 1][1]))
        if not across:
            half = i <= j if depth_a else i < j
            i, j = i[half], j[half]
        waiting += [(depth_a, depth_b, i[k : k + _NODES], j[k : k + _NODES]) for k in reversed(range(0, len(i), _NODES))]
    return links
