"""Exact Jaccard links between token sets, found with signature trees.

A node holds the OR of its sets' token bitmaps and the range of their sizes.
Two trees are walked together; a pair of nodes is left when even the most
tokens their sets could share is too few for a link. What remains is compared
exactly, but for sets that are already connected.
"""

from __future__ import annotations

import numpy as np

BITS = 4096
FANOUT = 8


class SetTree:
    """Sets of one block in leaf order, and levels of nodes above them.

    ``sizes`` are full set sizes; ``tokens`` may leave out tokens that no other
    set holds, as they never count towards an overlap.
    """

    def __init__(self, sizes: np.ndarray, tokens: list[np.ndarray]):
        lowest = np.array([t.min() if len(t) else 0 for t in tokens], dtype=np.uint64)
        self.order = np.lexsort((sizes, lowest))
        self.sizes = sizes[self.order]
        self.tokens = [frozenset(tokens[i].tolist()) for i in self.order]
        bits = np.zeros((len(sizes), BITS // 8), dtype=np.uint8)
        for row, i in enumerate(self.order):
            one = np.zeros(BITS, dtype=bool)
            one[(tokens[i] % np.uint64(BITS)).astype(np.int64)] = True
            bits[row] = np.packbits(one)
        bits = bits.view(np.uint64)
        # Tokens that fell on a bit already taken: a shared bit may stand for this many more.
        hidden = np.array([len(t) for t in self.tokens]) - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, self.sizes, self.sizes, hidden)]
        while len(self.levels[-1][0]) > FANOUT or len(self.levels) < 2:
            bits, least, most, hidden = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at), np.maximum.reduceat(hidden, at)))


def can_link(left, right, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets below nodes ``a`` and ``b`` could reach ``percent`` by their sizes and most possible overlap."""
    (bits_a, least_a, most_a, hidden_a), (bits_b, least_b, most_b, hidden_b) = left, right
    sized = (100 * most_a[a] >= percent * least_b[b]) & (100 * most_b[b] >= percent * least_a[a])
    out = np.zeros(len(a), dtype=bool)
    at = np.flatnonzero(sized)
    for part in np.array_split(at, len(at) // 20_000 + 1):
        x, y = a[part], b[part]
        overlap = np.bitwise_count(bits_a[x] & bits_b[y]).sum(axis=1, dtype=np.int64) + np.minimum(hidden_a[x], hidden_b[y])
        out[part] = (100 + percent) * overlap >= percent * (least_a[x] + least_b[y])
    return out


def linked(x: frozenset, y: frozenset, n_x: int, n_y: int, percent: int) -> bool:
    shared = len(x & y)
    return 100 * shared >= percent * (n_x + n_y - shared)


def find(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def join_trees(left: SetTree, right: SetTree, parent: list[int], shift: int, percent: int) -> None:
    """Unite in ``parent`` all linked sets of ``left`` (at their index) and ``right`` (index + ``shift``).

    ``left`` and ``right`` may be one tree, with ``shift`` 0.
    """
    same = left is right
    depth = max(len(left.levels), len(right.levels)) - 1
    level_l, level_r = len(left.levels) - 1, len(right.levels) - 1
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(left.levels[-1][0])), np.arange(len(right.levels[-1][0])), indexing="ij"))
    for _ in range(depth + 1):
        if same:
            keep = a <= b
            a, b = a[keep], b[keep]
        keep = can_link(left.levels[level_l], right.levels[level_r], a, b, percent)
        a, b = a[keep], b[keep]
        if level_l <= 1 and level_r <= 1:
            break
        if level_l > 1 and level_l >= level_r or same:
            a, b = _open(a, b, len(left.levels[level_l - 1][0]))
            level_l -= 1
        if level_r > 1 and (same or level_r > level_l):
            b, a = _open(b, a, len(right.levels[level_r - 1][0]))
            level_r -= 1
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        _compare(left, right, range(x * FANOUT, min((x + 1) * FANOUT, len(left.sizes))), range(y * FANOUT, min((y + 1) * FANOUT, len(right.sizes))), parent, shift, percent)


def _open(nodes: np.ndarray, others: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace each node by its children, next to the same partner."""
    children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    keep = children < count
    return children[keep], np.repeat(others, FANOUT)[keep]


def _compare(left: SetTree, right: SetTree, xs: range, ys: range, parent: list[int], shift: int, percent: int) -> None:
    for x in xs:
        i = int(left.order[x])
        for y in ys:
            j = int(right.order[y]) + shift
            if i == j or (root := find(parent, i)) == (other := find(parent, j)):
                continue
            if linked(left.tokens[x], right.tokens[y], int(left.sizes[x]), int(right.sizes[y]), percent):
                parent[max(root, other)] = min(root, other)
