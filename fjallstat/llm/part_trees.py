"""Balanced trees over integer points, and nearest entries found by comparing two of them.

A tree halves its points at the median of their widest dimension until a node
has at most `leaf` points.  Each node keeps the box around its points and
their sum, so a whole node can be assigned to an entry at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

#: Sums of squares below this are exact in double precision.
_EXACT = 2**53


@dataclass(frozen=True)
class Levels:
    """Where the nodes of each level begin among the ordered points, and their children in the next level."""

    starts: tuple[np.ndarray, ...]
    first_child: tuple[np.ndarray, ...]
    children: tuple[np.ndarray, ...]


@cache
def levels(points: int, leaf: int) -> Levels:
    """The levels of a tree, root first.  Nodes of at most `leaf` points have themselves as their only child."""
    starts, first_child, children = [np.zeros(1, dtype=np.int64)], [], []
    while (sizes := np.diff(starts[-1], append=points)).max() > leaf:
        halved = sizes > leaf
        middles = starts[-1][halved] + sizes[halved] // 2
        first_child.append(np.arange(len(sizes)) + np.cumsum(halved) - halved)
        children.append(1 + halved)
        starts.append(np.sort(np.concatenate([starts[-1], middles])))
    return Levels(tuple(starts), tuple(first_child), tuple(children))


@dataclass(frozen=True)
class Tree:
    """Points in tree order (`order` gives their places before), and boxes and sums of the nodes level by level."""

    leaf: int
    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @property
    def levels(self) -> Levels:
        return levels(len(self.points), self.leaf)


def build_tree(points: np.ndarray, leaf: int) -> Tree:
    """A tree over the rows of an integer matrix, which has one row at least."""
    points = points.astype(np.int64)
    order = np.arange(len(points))
    low, high, sums = [], [], []
    for starts in levels(len(points), leaf).starts:
        ordered = points[order]
        if low:
            # Sorting the parent nodes by their widest dimension puts their halves in place.
            node = np.repeat(np.arange(len(parents)), np.diff(parents, append=len(points)))
            widest = (high[-1] - low[-1]).argmax(axis=1)
            order = order[np.lexsort((ordered[np.arange(len(points)), widest[node]], node))]
            ordered = points[order]
        low.append(np.minimum.reduceat(ordered, starts))
        high.append(np.maximum.reduceat(ordered, starts))
        sums.append(np.add.reduceat(ordered, starts))
        parents = starts
    return Tree(leaf, order, points[order], *map(np.concatenate, (low, high, sums)))


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point, with the points' sums and counts by entry.

    Distances are squared Euclidean, ties go to the lower entry.  The result's
    first array is in tree order.

    Both trees are descended together.  A pair of nodes is dropped when its
    boxes are farther apart than the farthest points of another pair of the
    same point node.  A node left with one entry is assigned whole.  Leaves
    left with several compare their points with these entries exactly.
    """
    own = build_tree(entries, 1)
    kind = _exact_kind(tree.points, entries)
    boxes = [side.astype(kind) for side in (tree.low, tree.high, own.low, own.high)]
    counts = np.zeros(len(entries), dtype=np.int64)
    sums = np.zeros(entries.shape, dtype=np.int64)
    nearest = np.empty(len(tree.points), dtype=np.int64)
    part_levels, entry_levels = tree.levels, own.levels
    depth, entry_depth, base, entry_base = 0, 0, 0, 0
    part, entry = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    while True:
        part, entry = _near_pairs(boxes, part, entry, base, entry_base)
        starts = part_levels.starts[depth]
        last, last_entry = depth + 1 == len(part_levels.starts), entry_depth + 1 == len(entry_levels.starts)
        if last_entry:
            alone = np.bincount(part, minlength=len(starts))[part] == 1
            ends = np.append(starts[1:], len(tree.points))
            chosen = own.order[entry[alone]]
            for node, at in zip(part[alone], chosen, strict=True):
                nearest[starts[node] : ends[node]] = at
            np.add.at(counts, chosen, (ends - starts)[part[alone]])
            np.add.at(sums, chosen, tree.sums[base + part[alone]])
            part, entry = part[~alone], entry[~alone]
            if last or len(part) == 0:
                break
        if not last_entry:
            part, entry = _descend(part, entry, entry_levels, entry_depth)
            entry_base += len(entry_levels.starts[entry_depth])
            entry_depth += 1
        if not last:
            entry, part = _descend(entry, part, part_levels, depth)
            base += len(starts)
            depth += 1
            by_part = np.argsort(part, kind="stable")
            part, entry = part[by_part], entry[by_part]
    uncertain, begins = np.unique(part, return_index=True)
    for node, found in zip(uncertain, np.split(entry, begins[1:])):
        rows = slice(starts[node], ends[node])
        left = np.sort(own.order[found])
        nearest[rows] = left[squared_distances(tree.points[rows], entries[left]).argmin(axis=1)]
        np.add.at(counts, nearest[rows], 1)
        np.add.at(sums, nearest[rows], tree.points[rows])
    return nearest, sums, counts


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries, less each point's own square."""
    kind = _exact_kind(points, entries)
    points, entries = points.astype(kind), entries.astype(kind)
    return (entries * entries).sum(axis=1) - 2 * (points @ entries.T)


def _exact_kind(points: np.ndarray, entries: np.ndarray) -> type:
    """Double precision where integers of this size have exact squared distances in it, else 64-bit integers."""
    greatest = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    return np.float64 if 4 * points.shape[1] * greatest**2 < _EXACT else np.int64


def _near_pairs(
    boxes: list[np.ndarray], part: np.ndarray, entry: np.ndarray, base: int, entry_base: int
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs, sorted by part node, that can hold a nearest entry."""
    low, high = (side[base + part] for side in boxes[:2])
    entry_low, entry_high = (side[entry_base + entry] for side in boxes[2:])
    apart = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
    across = np.maximum(high - entry_low, entry_high - low)
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    bound = np.minimum.reduceat(np.einsum("ij,ij->i", across, across), begins)
    near = np.einsum("ij,ij->i", apart, apart) <= np.repeat(bound, np.diff(begins, append=len(part)))
    return part[near], entry[near]


def _descend(kept: np.ndarray, split: np.ndarray, tree: Levels, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs with each node of `split` replaced by its children."""
    children = tree.children[depth][split]
    first = np.repeat(tree.first_child[depth][split], children)
    second = np.arange(len(first)) - np.repeat(np.cumsum(children) - children, children)
    return np.repeat(kept, children), first + second
