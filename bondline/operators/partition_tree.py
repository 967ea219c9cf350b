"""Nearest points by a partition tree with distance bounds, on numpy arrays.

A tree halves a sample of points again and again, each cell along its widest feature, so its leaves hold about
equally many points however they lie. Each node keeps the box around the points below it. A search starts in
a point's own leaf; what it finds there bounds the distance of everything that can still matter, and only
leaves whose box comes nearer are visited. An outlier stretches one box and widens no one's search.
"""

from __future__ import annotations

import numpy as np

#: Points that are compared with each other directly, and distances held at once.
LEAF_POINTS, DISTANCES = 1024, 1 << 22


class PartitionTree:
    """Cells of ``points`` after ``depth`` halvings; nodes are numbered level by level from the root, 0."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.inner = depth, (1 << depth) - 1
        self.axis, self.cut = np.zeros(self.inner, np.int64), np.zeros(self.inner)
        cells = [points]
        for node in range(self.inner):
            cell = cells[node]
            if len(cell):
                self.axis[node] = np.ptp(cell, axis=0).argmax()
                self.cut[node] = np.median(cell[:, self.axis[node]])
            right = cell[:, self.axis[node]] > self.cut[node]
            cells += [cell[~right], cell[right]]
            cells[node] = cell[:0]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf, from 0, that each point falls into."""
        node, row = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[row, self.axis[node]] > self.cut[node])
        return node - self.inner

    def set_boxes(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Takes the least and greatest features of the points in each of ``leaves``; others are empty."""
        self.low = np.full((2 * self.inner + 1, low.shape[1]), np.inf)
        self.high = -self.low
        np.minimum.at(self.low, leaves + self.inner, low)
        np.maximum.at(self.high, leaves + self.inner, high)
        for node in reversed(range(self.inner)):
            self.low[node] = self.low[2 * node + 1 : 2 * node + 3].min(0)
            self.high[node] = self.high[2 * node + 1 : 2 * node + 3].max(0)

    def reached(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, leaf) wherever a leaf's box is no farther from a point than its ``radius``."""
        row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for level in range(self.depth + 1):
            if level:
                row, node = np.repeat(row, 2), np.stack([2 * node + 1, 2 * node + 2], 1).ravel()
            beyond = np.maximum(np.maximum(self.low[node] - points[row], points[row] - self.high[node]), 0)
            # Rounding must not hide a box that touches the sphere.
            near = (self.low[node, 0] <= self.high[node, 0]) & (np.sqrt((beyond**2).sum(1)) <= radius[row] * (1 + 1e-12))
            row, node = row[near], node[near]
        return row, node - self.inner


Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def compare(queries: np.ndarray, radius: np.ndarray, points: np.ndarray, sizes: np.ndarray, wanted: int) -> tuple[Found, np.ndarray]:
    """The nearest ``points`` of each query, by comparing all: ((query, point, distance), new radius).

    A point stands for ``sizes`` rows. Points are taken until they stand for ``wanted`` rows, with all that are as
    far as the last one; none is beyond ``radius``, which shrinks to that distance.
    """
    found, radius = [], radius.copy()
    step = max(1, DISTANCES // max(len(points), 1))
    for at in range(0, len(queries), step):
        rows = slice(at, at + step)
        squares = np.zeros((len(queries[rows]), len(points)))
        for feature in range(points.shape[1]):
            squares += (queries[rows, feature, None] - points[None, :, feature]) ** 2
        distances = np.sqrt(squares)
        nearest = np.argpartition(distances, wanted - 1, 1)[:, :wanted] if len(points) > wanted else np.tile(np.arange(len(points)), (len(distances), 1))
        nearest = np.take_along_axis(nearest, np.take_along_axis(distances, nearest, 1).argsort(1), 1)
        enough = np.cumsum(sizes[nearest], 1) >= wanted
        last = np.take_along_axis(nearest, enough.argmax(1)[:, None], 1)
        reach = np.where(enough.any(1), np.take_along_axis(distances, last, 1)[:, 0], np.inf)
        radius[rows] = np.minimum(radius[rows], reach)
        query, point = np.nonzero(distances <= radius[rows, None])
        found.append((query + at, point, distances[query, point]))
    return tuple(map(np.concatenate, zip(*found))), radius


def search(queries: np.ndarray, radius: np.ndarray, points: np.ndarray, sizes: np.ndarray, wanted: int) -> tuple[Found, np.ndarray]:
    """As ``compare``, by a tree of the points where they are many; may find some points beyond the nearest."""
    if len(points) <= LEAF_POINTS or not len(queries):
        return compare(queries, radius, points, sizes, wanted) if len(queries) and len(points) else ((np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), radius)
    tree = PartitionTree(points, int(np.ceil(np.log2(len(points) / LEAF_POINTS))))
    leaf = tree.leaves(points)
    tree.set_boxes(leaf, points, points)
    order = np.argsort(leaf, kind="stable")
    ends = np.searchsorted(leaf[order], np.arange(tree.inner + 2))
    home, found = tree.leaves(queries), []

    def visit(query: np.ndarray, leaves: np.ndarray) -> None:
        by_leaf = np.argsort(leaves, kind="stable")
        for part in np.split(by_leaf, np.flatnonzero(np.diff(leaves[by_leaf])) + 1):
            rows, held = query[part], order[ends[leaves[part[0]]] : ends[leaves[part[0]] + 1]]
            if len(held):
                (one, other, distance), radius[rows] = compare(queries[rows], radius[rows], points[held], sizes[held], wanted)
                found.append((rows[one], held[other], distance))

    radius = radius.copy()
    visit(np.arange(len(queries)), home)
    query, leaves = tree.reached(queries, radius)
    away = leaves != home[query]
    if away.any():
        visit(query[away], leaves[away])
    return tuple(map(np.concatenate, zip(*found))), radius
