"""Executor-side computation for ``tree_growth``: build histograms and find the best splits.

A cell is a group of aggregated rows with six code columns: the transaction type, then the bin of
each numeric feature. A split sends either the cells of one type, or those above a bin, to the right
child. Children are stored consecutively starting at index ``left``, which is 0 for a leaf.
"""

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODES = tuple(f"code_{column}" for column in range(6))
NODE = np.dtype(
    {
        "names": ["column", "code", "threshold", "left", "draws", "frauds"],
        "formats": ["i4", "i4", "f8", "i8", "i8", "i8"],
    }
)

# A dense histogram (one slot per node and code) is faster than sorting up to this ratio.
_SLOTS_PER_CELL = 8


class SplitHistogram(NamedTuple):
    """Draw and fraud counts per (node, code) pair present in a column, sorted by node and code."""

    node: np.ndarray
    code: np.ndarray
    draws: np.ndarray
    frauds: np.ndarray


@dataclass(frozen=True)
class Splitter:
    """Finds node splits for the given binning and tree parameters.

    Attributes:
        types: Number of types with an indicator feature. Also the code for all other types.
        cuts: For each numeric feature, the inclusive upper bound of every bin except the last.
        offered: Number of candidate features randomly sampled at each node.
        max_depth: Depth limit, or None to split until the leaves are pure, falling back to
            non-candidate features if necessary.
    """

    types: int
    cuts: Sequence[np.ndarray]
    offered: int
    max_depth: int | None

    def widths(self) -> list[int]:
        """Return the number of possible codes in each column."""
        return [self.types + 1, *(len(cuts) + 1 for cuts in self.cuts)]

    def histogram(self, cells: pa.Table, rng: np.random.Generator) -> pa.Table:
        """Count one node's draws, frauds and cells per code, concatenated in column order."""
        is_fraud = cells["is_fraud"].to_numpy()
        draws = cells["draws"].to_numpy().astype(float)
        ranks = self._turns(1, rng)[0]
        sums = [np.zeros((3, width)) for width in self.widths()]
        for column, (name, width) in enumerate(zip(CODES, self.widths())):
            if (
                column
                and self.max_depth
                and ranks[self.types + column - 1] >= self.offered
            ):
                # A non-candidate numeric feature cannot be selected, so one bin is enough.
                sums[column][:, 0] = sums[0].sum(axis=1)
                continue
            slots = 2 * cells[name].to_numpy().astype(np.intp) + is_fraud
            weighted, counts = (
                np.bincount(slots, weights, 2 * width) for weights in (draws, None)
            )
            sums[column][:] = (
                weighted[::2] + weighted[1::2],
                weighted[1::2],
                counts[::2] + counts[1::2],
            )
        return pa.table(
            list(np.hstack(sums).astype(np.int64)), ["draws", "frauds", "cells"]
        )

    def split(
        self, partial_histograms: Iterable[pa.Table], rng: np.random.Generator
    ) -> tuple[np.ndarray, list[int]]:
        """Merge a node's histograms; return it with its two children, and their cell counts."""
        sums = sum(
            np.array([column.to_numpy() for column in table.columns])
            for table in partial_histograms
        )
        columns = np.split(sums.astype(float), np.cumsum(self.widths())[:-1], axis=1)
        histograms = []
        for draws, frauds, _ in columns:
            code = np.flatnonzero(draws)
            histograms.append(
                SplitHistogram(np.zeros_like(code), code, draws[code], frauds[code])
            )
        parents, children = self._best_splits(histograms, rng)
        column = parents[0]["column"]
        code = parents[0]["code"]
        cell_counts = columns[column][2]
        child_sizes = np.bincount(
            goes_right(np.arange(len(cell_counts)), column, code), cell_counts, 2
        )
        return np.append(parents, children), child_sizes.astype(int).tolist()

    def subtree(
        self, cells: pa.Table, depth: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Grow the subtree rooted at a node at ``depth`` from the sampled cells that reach it."""
        codes = get_bin_codes(cells)
        is_fraud = cells["is_fraud"].to_numpy()
        draws = cells["draws"].to_numpy().astype(float)
        cell_to_node = np.zeros(len(cells), np.intp)
        nodes = self._extend(
            np.zeros(1, NODE), cell_to_node, codes, is_fraud, draws, depth, rng
        )
        if self.max_depth is not None:
            return _prune_redundant_splits(nodes)
        # Leaves that are still impure span one bin per feature, so rebin with one bin per value.
        impure = np.flatnonzero(nodes["left"][cell_to_node] == 0)
        features = pc.list_flatten(cells["numbers"].take(impure)).to_numpy()
        values, ranks = zip(
            *map(np.unique_inverse, features.reshape(-1, len(self.cuts)).T)
        )
        exact_splitter = replace(
            self, cuts=[between(vals[:-1], vals[1:]) for vals in values]
        )
        remaining = (
            cell_to_node[impure],
            np.array([codes[0, impure], *ranks]),
            is_fraud[impure],
            draws[impure],
        )
        return exact_splitter._extend(nodes, *remaining, depth, rng)

    def _extend(
        self,
        existing_nodes: np.ndarray,
        cell_to_node: np.ndarray,
        codes: np.ndarray,
        is_fraud: np.ndarray,
        draws: np.ndarray,
        depth: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Split level by level, updating ``cell_to_node`` in place to each cell's last impure node."""
        nodes = np.zeros(len(existing_nodes) + 2 * len(draws), NODE)
        size = len(existing_nodes)
        nodes[:size] = existing_nodes
        (frontier, frontier_idx), cell_idx = np.unique_inverse(cell_to_node), np.arange(
            len(draws)
        )
        for level in count(depth):
            if level == self.max_depth or not len(frontier):
                return nodes[:size]
            cell_to_node[cell_idx] = frontier.take(frontier_idx)
            histograms = self._tallies(
                frontier_idx, len(frontier), codes, is_fraud, draws
            )
            parents, children = self._best_splits(histograms, rng)
            is_split = parents["left"] > 0
            new_nodes = children[is_split].ravel()
            parents["left"][is_split] = np.arange(size, size + len(new_nodes), 2)
            nodes[frontier], nodes[size : size + len(new_nodes)] = parents, new_nodes
            size += len(new_nodes)

            column = parents["column"].astype(np.intp).take(frontier_idx)
            code = codes.take(column * len(cell_idx) + np.arange(len(cell_idx)))
            child_idx = 2 * frontier_idx + goes_right(
                code, column, parents["code"].take(frontier_idx)
            )
            is_active = (is_split[:, None] & is_impure(children)).ravel()
            frontier = (parents["left"][:, None] + [0, 1]).ravel()[is_active]
            active_cells = np.flatnonzero(is_active.take(child_idx))
            child_idx, cell_idx, codes, is_fraud, draws = (
                array.take(active_cells, axis=-1)
                for array in (child_idx, cell_idx, codes, is_fraud, draws)
            )
            frontier_idx = (is_active.cumsum() - 1).take(child_idx)

    def _tallies(
        self,
        node_idx: np.ndarray,
        num_nodes: int,
        codes: np.ndarray,
        labels: np.ndarray,
        draws: np.ndarray,
    ) -> list[SplitHistogram]:
        labels, histograms = labels.astype(np.intp), []
        offsets = {
            width: (labels * num_nodes + node_idx) * width
            for width in set(self.widths())
        }
        for code, width in zip(codes, self.widths()):
            if num_nodes * width <= _SLOTS_PER_CELL * len(code):
                sums = np.bincount(
                    offsets[width] + code, draws, 2 * num_nodes * width
                ).reshape(2, -1)
                keys = np.flatnonzero((sums[0] > 0) | (sums[1] > 0))
                legit, frauds = sums.take(keys, axis=1)
            else:
                keys, slot = np.unique_inverse(node_idx * width + code)
                legit, frauds = (
                    np.bincount(2 * slot + labels, draws, 2 * len(keys))
                    .reshape(-1, 2)
                    .T
                )
            node = keys // width
            histograms.append(
                SplitHistogram(node, keys - node * width, legit + frauds, frauds)
            )
        return histograms

    def _turns(self, num_nodes: int, rng: np.random.Generator) -> np.ndarray:
        """Rank the features randomly for each node. The lowest ranks are candidates and win ties."""
        ranks = np.arange(self.types + len(self.cuts), dtype=np.int16)
        return rng.permuted(np.tile(ranks, (num_nodes, 1)), axis=1)

    def _best_splits(
        self, histograms: Sequence[SplitHistogram], rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes with the splits that most reduce Gini impurity, and their child pairs."""
        totals = np.array(
            [np.bincount(histograms[0].node, weights) for weights in histograms[0][2:]]
        )
        offsets = totals.cumsum(axis=1) - totals
        node_idx = np.arange(totals.shape[1])
        ranks = self._turns(len(node_idx), rng)
        candidates = []
        for column, (node, code, *counts) in enumerate(histograms):
            total = totals.take(node, axis=1)
            if column:
                left = np.cumsum(counts, axis=1) - offsets.take(node, axis=1)
                rank = ranks[:, self.types + column - 1].take(node)
            else:
                left = (total - counts) * (code < self.types)
                rank = ranks[node, code]
            size_product = left[0] * (total[0] - left[0])
            gain = (left[1] * total[0] - left[0] * total[1]) ** 2 / np.maximum(
                size_product, 1
            )
            score = np.where(rank < self.offered, gain, -1 / (1 + gain))
            score[size_product == 0] = -np.inf
            starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            ties = np.flatnonzero(
                score == np.maximum.reduceat(score, starts).take(node)
            )
            best_idx = ties.take(ties.searchsorted(starts))
            # Split a numeric feature midway through the bins that are empty in this node.
            cut = (
                (code[best_idx] + code.take(best_idx + 1, mode="clip") - 1) // 2
                if column
                else code[best_idx]
            )
            candidates.append(
                [score[best_idx], rank[best_idx], cut, *left.take(best_idx, axis=1)]
            )

        candidates = np.array(candidates)
        best_column = np.where(
            candidates[:, 0] == candidates[:, 0].max(axis=0), candidates[:, 1], np.inf
        ).argmin(0)
        score, _, code, *left = candidates[best_column, :, node_idx].T
        is_split = score > (-np.inf if self.max_depth is None else 0)
        parents = np.zeros(len(node_idx), NODE)
        children = np.zeros((len(node_idx), 2), NODE)
        parents["column"], parents["code"], parents["left"] = (
            best_column,
            code,
            is_split,
        )
        for column, cuts in enumerate([np.full(self.types, 0.5), *self.cuts]):
            selected = np.flatnonzero(is_split & (best_column == column))
            parents["threshold"][selected] = cuts[parents["code"][selected]]
        for name, total, left_count in zip(("draws", "frauds"), totals, left):
            parents[name], children[name] = total, np.column_stack(
                [left_count, total - left_count]
            )
        return parents, children


def between(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return midpoint thresholds, falling back to ``lower`` if outside ``[lower, upper)``."""
    midpoint = lower / 2 + upper / 2
    return np.where((lower <= midpoint) & (midpoint < upper), midpoint, lower)


def get_bin_codes(cells: pa.Table) -> np.ndarray:
    """Return the bin codes as an array of shape (columns, cells)."""
    return np.array([cells[name].to_numpy() for name in CODES])


def goes_right(
    codes: np.ndarray, column: np.ndarray, split_code: np.ndarray
) -> np.ndarray:
    """Return a mask of the codes that a split on ``column`` routes to the right child."""
    return (codes >= split_code) & ((codes == split_code) == (column == 0))


def is_impure(nodes: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes that contain samples of both classes."""
    return (0 < nodes["frauds"]) & (nodes["frauds"] < nodes["draws"])


def votes(nodes: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes with more fraudulent than legitimate samples."""
    return 2 * nodes["frauds"] > nodes["draws"]


def _prune_redundant_splits(nodes: np.ndarray) -> np.ndarray:
    """Remove splits whose leaves all predict the same class."""
    left = nodes["left"]
    predictions = votes(nodes)
    keep_mask = np.ones(len(nodes), bool)
    while True:
        parents = np.flatnonzero(left)
        children = left[parents] + np.array([[0], [1]])
        is_redundant = ~left[children].any(axis=0) & np.equal(*predictions[children])
        if not is_redundant.any():
            nodes["left"] = (keep_mask.cumsum() - 1)[left]
            return nodes[keep_mask]
        keep_mask[children[:, is_redundant]], left[parents[is_redundant]] = False, 0
