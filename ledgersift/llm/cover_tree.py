"""Task-local cover trees and a dual-tree similarity join.

Distances are chord lengths between unit vectors, so a cosine similarity threshold is equivalent to
a distance threshold. Each node at level i is a ball of radius at most 2 / 2^i centred on one of its
points. It splits into child balls of half that radius whose centres are more than the child radius
apart (Beygelzimer et al., "Cover trees for nearest neighbor", ICML 2006).
"""

from typing import NamedTuple

import numpy as np

from ledgersift.llm import arrays
from ledgersift.llm.components import DisjointSets

# Safety margin for distance bounds, well above the rounding error of a chord distance.
TOLERANCE = 1e-6

# Nodes beyond this level, or with at most this many points, split directly into single points.
_LAST_LEVEL, _SMALL_BALL = 16, 8
_ROWS_PER_BATCH = 128
_BOUNDARY_EPSILON = 1e-12


def chord_distances(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class TreeLevel(NamedTuple):
    """Start index, size and covering radius of each node. A node's first point is its centre."""

    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray


class CoverTree:
    """Hierarchy of nested balls with single-point leaves. Each node is a slice of ``order``."""

    def __init__(self, vectors: np.ndarray):
        # Scaling by a power of two is exact and prevents overflow when squaring.
        scaled = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.points = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self.order = np.arange(len(vectors))
        self.levels = [self._measure(np.array([0]))]
        while len((level := self.levels[-1]).starts) < len(vectors):
            radius = 2 / 2 ** len(self.levels)
            is_start = np.ones(len(vectors), bool)
            splittable = (level.sizes > _SMALL_BALL) & (len(self.levels) <= _LAST_LEVEL)
            for start, size in zip(level.starts[splittable], level.sizes[splittable]):
                is_start[start : start + size] = self._split(
                    slice(start, start + size), radius
                )
            self.levels.append(self._measure(np.flatnonzero(is_start)))
        self.vectors = scaled[self.order]

    def children(
        self, depth: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, TreeLevel, np.ndarray]:
        """Return the child nodes, their balls, and the index of each one's parent in ``nodes``.

        A single-point node has itself as its only child.
        """
        level, child_level = (
            self.levels[min(idx, len(self.levels) - 1)] for idx in (depth, depth + 1)
        )
        start = child_level.starts.searchsorted(level.starts[nodes])
        end = child_level.starts.searchsorted(level.starts[nodes] + level.sizes[nodes])
        children = arrays.concat_ranges(start, end - start)
        parents = np.repeat(np.arange(len(nodes)), end - start)
        return (
            children,
            TreeLevel(*(column[children] for column in child_level)),
            parents,
        )

    def _measure(self, starts: np.ndarray) -> TreeLevel:
        sizes = np.diff(starts, append=len(self.points))
        distances = np.linalg.norm(
            self.points - self.points[np.repeat(starts, sizes)], axis=1
        )
        return TreeLevel(starts, sizes, np.maximum.reduceat(distances, starts))

    def _split(self, ball: slice, radius: float) -> np.ndarray:
        """Reorder a ball's points by a greedy epsilon-net and return a mask of child starts."""
        points = self.points[ball]
        labels = np.full(len(points), -1)
        while len(unassigned := np.flatnonzero(labels < 0)):
            in_radius = (
                points[unassigned[:_ROWS_PER_BATCH]] @ points[unassigned].T
                >= 1 - radius**2 / 2
            )
            for centre, covered in zip(unassigned, in_radius):
                if labels[centre] < 0:
                    members = unassigned[covered]
                    labels[members[labels[members] < 0]] = labels[centre] = centre
        sort_idx = labels.argsort(kind="stable")
        self.points[ball], self.order[ball] = (
            points[sort_idx],
            self.order[ball][sort_idx],
        )
        return np.diff(labels[sort_idx], prepend=-1) > 0


class DualTreeJoin:
    """Aggregate all left-right point pairs whose cosine similarity is at least a threshold.

    Both trees are traversed together. A pair of balls is pruned if the lower bound on their
    distance is too large, and matched in bulk if the upper bound is small enough, so a cluster of
    near-duplicates costs no more than a few points.

    Attributes:
        partners: The total weight of each point's matches.
        roots: The representative of each point's connected component.

    Points are indexed in input order, with left points followed by right points.
    """

    def __init__(
        self, left: CoverTree, right: CoverTree, weights: np.ndarray, threshold: float
    ):
        self._left = left
        self._right = right
        self._threshold = threshold
        order = np.append(left.order, len(left.order) + right.order)
        self._weight_before = arrays.lengths_to_offsets(weights[order])
        self._sets = DisjointSets(len(order))
        # Both are difference arrays, so updating a whole ball only touches its two endpoints.
        self._gains, self._welds = np.zeros((2, len(order) + 1), np.int64)

        # Each entry is (depth, left nodes, right nodes, mask of candidate pairs).
        stack = [(0, np.array([0]), np.array([0]), np.array([[True]]))]
        while stack:
            depth, left_nodes, right_nodes, candidates = stack.pop()
            left_nodes, left_balls, left_parents = left.children(depth, left_nodes)
            right_nodes, right_balls, right_parents = right.children(depth, right_nodes)
            candidates = candidates.take(right_parents, axis=1)
            for start in range(0, len(left_nodes), _ROWS_PER_BATCH):
                batch = slice(start, start + _ROWS_PER_BATCH)
                batch_balls = TreeLevel(*(column[batch] for column in left_balls))
                undecided = self._decide(
                    batch_balls, right_balls, candidates[left_parents[batch]]
                )
                rows = undecided.any(axis=1)
                columns = undecided.any(axis=0)
                if rows.any():
                    remaining = undecided[rows][:, columns]
                    stack.append(
                        (
                            depth + 1,
                            left_nodes[batch][rows],
                            right_nodes[columns],
                            remaining,
                        )
                    )

        linked_to_next = np.flatnonzero(self._welds.cumsum())
        self._sets.join(linked_to_next, linked_to_next + 1)
        inverse_order = order.argsort()
        self.partners = self._gains.cumsum()[inverse_order]
        self.roots = order[self._sets.roots][inverse_order]

    def _decide(
        self, left: TreeLevel, right: TreeLevel, candidates: np.ndarray
    ) -> np.ndarray:
        """Record candidate ball pairs that fully match and return a mask of undecided pairs."""
        cosines = self._left.points[left.starts] @ self._right.points[right.starts].T
        max_distance = chord_distances(self._threshold)
        # Chord distance d corresponds to cosine 1 - d^2 / 2, which avoids a square root per pair.
        bound = np.add.outer(
            (left.radii + max_distance + TOLERANCE) / 2**0.5, right.radii / 2**0.5
        )
        bound *= bound
        bound += cosines
        undecided = candidates & (bound >= 1)
        rows, columns = np.divmod(np.flatnonzero(undecided), len(right.starts))
        upper_bound = (
            chord_distances(cosines[rows, columns])
            + left.radii[rows]
            + right.radii[columns]
        )
        is_match = upper_bound <= max_distance - TOLERANCE
        leaf_pairs = np.flatnonzero(
            (left.sizes[rows] == 1) & (right.sizes[columns] == 1)
        )
        row = rows[leaf_pairs]
        column = columns[leaf_pairs]
        is_match[leaf_pairs] = self._reach(
            cosines[row, column], left.starts[row], right.starts[column]
        )
        undecided[row, column] = undecided[rows[is_match], columns[is_match]] = False

        rows, columns = rows[is_match], columns[is_match]
        left_ranges = left.starts[rows], left.sizes[rows]
        right_ranges = (
            len(self._left.order) + right.starts[columns],
            right.sizes[columns],
        )
        self._sets.join(left_ranges[0], right_ranges[0])
        self._credit(*left_ranges, *right_ranges)
        self._credit(*right_ranges, *left_ranges)
        return undecided

    def _reach(
        self, cosines: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Apply the threshold, recomputing borderline cosines so batching cannot affect results."""
        borderline = np.abs(cosines - self._threshold) < _BOUNDARY_EPSILON
        a = self._left.vectors[left[borderline]]
        b = self._right.vectors[right[borderline]]
        cosines[borderline] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        )
        return cosines >= self._threshold

    def _credit(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        other_starts: np.ndarray,
        other_sizes: np.ndarray,
    ) -> None:
        """Add the matched ball's weight to each point in a ball and mark those points connected."""
        weights = (
            self._weight_before[other_starts + other_sizes]
            - self._weight_before[other_starts]
        )
        np.add.at(self._gains, starts, weights)
        np.subtract.at(self._gains, starts + sizes, weights)
        np.add.at(self._welds, starts, 1)
        np.subtract.at(self._welds, starts + sizes - 1, 1)
