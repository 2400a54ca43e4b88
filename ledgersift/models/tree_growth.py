"""Train random trees on large datasets or to unlimited depth, storing their nodes in a table.

Rows with the same type, class and numeric feature bins follow the same path through any tree, so
they are aggregated into one *cell*. Each tree samples a row Poisson(1) times, and therefore a cell
of n rows Poisson(n) times, so aggregation does not change the bootstrap distribution.

Roots and other large nodes are split level by level, using histograms summed over blocks of cells.
The cells of each smaller node are then shuffled to one task that grows its whole subtree (following
Panda et al., "PLANET", VLDB 2009). Cells are shuffled once per tree, so they are serialized in a
compressed columnar format.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    log1p,
    pmod,
    posexplode,
    rint,
    row_number,
    signum,
    struct,
    when,
)

from ledgersift.models import splits
from ledgersift.models.encoding import FeatureEncoding
from ledgersift.models.splits import CODES, NODE, Splitter
from ledgersift.operators.ordering import with_range_index
from ledgersift.session import cached, get_min_parallelism
from ledgersift.sources import storage
from ledgersift.sources.frames import create_small_df

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_PER_BLOCK = 50_000
CELLS_PER_SUBTREE = 400_000

# Quantiles are computed from exact counts on a log scale, so they do not depend on row order.
# Each step is 0.2% wide, and fewer than 730,000 steps cover the full range of a double.
_STEPS = 512

# Up to this cell size, sampling individual rows is faster than drawing a Poisson count.
_FEW_ROWS = 10

_SAMPLE, _OFFER = range(2)
_PARTS = "tree long, node long, part binary"
_TOP = -1

# Nodes to process, as {tree: {node: depth}}.
Frontier = Mapping[int, Mapping[int, int]]


def compute_bin_thresholds(
    rows: DataFrame, encoding: FeatureEncoding, bins: int
) -> list[np.ndarray]:
    """Compute thresholds that divide each scaled feature into at most ``bins`` quantile bins."""
    features = [
        struct(
            (signum(name) * rint(log1p(F.abs(name)) * _STEPS + 1)).alias("step"),
            scale.apply(col(name)).alias("value"),
        )
        for name, scale in encoding.scales.items()
    ]
    step_stats = (
        rows.select(posexplode(array(*features)))
        .groupBy("pos", "col.step")
        .agg(F.min("col.value"), F.max("col.value"), count("*"))
        .toArrow()
        .sort_by("step")
    )
    thresholds = []
    for feature_idx, name in enumerate(encoding.scales):
        feature_stats = step_stats.filter(pc.field("pos") == feature_idx)
        mins, maxs, counts = (column.to_numpy() for column in feature_stats.columns[2:])
        if not np.isfinite([mins, maxs]).all():
            raise ValueError(f"{name} must be finite in the rows to train on")
        ends = _compute_bin_boundaries(counts, bins)
        thresholds.append(np.unique(splits.between(maxs[ends], mins[ends + 1])))
    return thresholds


def grow_trees(
    rows: DataFrame,
    encoding: FeatureEncoding,
    splitter: Splitter,
    trees: int,
    seed: int,
) -> DataFrame:
    """Train the trees and materialize one row per tree.

    The columns are ``tree_id``, ``node_count``, ``importances`` and ``packed`` (serialized nodes).
    """
    spark = rows.sparkSession
    with (
        cached(_aggregate_cells(rows, encoding, splitter)) as cells,
        cached(_blocks(cells)) as blocks,
    ):
        samples, small_nodes = _split_large_nodes(blocks, splitter, trees, seed)
        top_parts = [
            (tree, _TOP, _serialize_nodes(top)) for tree, top in enumerate(samples.tops)
        ]
        parts = _grow_subtrees(blocks, splitter, samples, small_nodes).union(
            create_small_df(spark, top_parts, _PARTS)
        )
        return storage.materialise(_joined(parts, splitter), "trees")


def to_saved_tree_format(trees: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Convert the output of ``grow_trees`` to the saved model schema: ``tree_id`` and ``nodes``."""
    feature_names = encoding.names()
    num_types = len(encoding.categories)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, packed in _iter_rows(batches):
            nodes = _deserialize_nodes(packed)
            left = nodes["left"].astype(np.int32)
            is_leaf = nodes["left"] == 0
            fields = {
                "feature": pa.array(feature_names).take(
                    pa.array(_feature_indices(nodes, num_types), mask=is_leaf)
                ),
                "threshold": pa.array(nodes["threshold"], mask=is_leaf),
                "left_child": pa.array(left, mask=is_leaf),
                "right_child": pa.array(left + 1, mask=is_leaf),
                "vote": pa.array(splits.votes(nodes).astype(np.int32), mask=~is_leaf),
                "frauds": pa.array(nodes["frauds"]),
                "legitimate": pa.array(nodes["draws"] - nodes["frauds"]),
            }
            structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            node_list = pa.ListArray.from_arrays([0, len(nodes)], structs)
            yield pa.record_batch({"tree_id": [tree], "nodes": node_list})

    return trees.select("tree_id", "packed").mapInArrow(
        convert_batches,
        "tree_id long, nodes array<struct<feature: string, threshold: double, left_child: int, "
        "right_child: int, vote: int, frauds: long, legitimate: long>>",
    )


def _compute_bin_boundaries(counts: np.ndarray, bins: int) -> np.ndarray:
    """Return the final step index of every bin but the last. A frequent value uses only one bin."""
    cumulative = np.append(0, counts.cumsum())
    ends = []
    start = 0
    for remaining in range(bins, 1, -1):
        target_idx = cumulative.searchsorted(
            cumulative[start] + (cumulative[-1] - cumulative[start]) / remaining
        )
        start = max(start + 1, min(target_idx, len(counts) - remaining + 1))
        if start == len(counts):
            break
        ends.append(start - 1)
    return np.array(ends, int)


def _aggregate_cells(
    rows: DataFrame, encoding: FeatureEncoding, splitter: Splitter
) -> DataFrame:
    features = list(encoding.standardised().values())
    encoded = encoding.with_looked_up(rows, "txn_type", range(splitter.types), CODES[0])
    encoded = encoded.fillna(splitter.types, CODES[0])
    for name, feature, cuts in zip(CODES[1:], features, splitter.cuts, strict=True):
        binned = with_range_index(encoded, feature, np.nextafter(cuts, np.inf).tolist())
        encoded = binned.withColumnRenamed("range_no", name)
    code_type = "byte" if max(splitter.widths()) <= 128 else "int"
    key_columns = [
        *(col(name).cast(code_type) for name in CODES),
        col("is_fraud").cast("byte"),
    ]
    encoded = encoded.select(*key_columns, array(*features).alias("numbers"))
    if splitter.max_depth is not None:
        return encoded.groupBy(*CODES, "is_fraud").count()
    # When both classes share the same bins, exact feature values are needed to get pure leaves.
    bin_window = Window.partitionBy(*CODES)
    has_both_classes = F.min("is_fraud").over(bin_window) < F.max("is_fraud").over(
        bin_window
    )
    return (
        encoded.groupBy(*encoded.columns)
        .count()
        .withColumn("numbers", when(has_both_classes, col("numbers")))
        .groupBy(*encoded.columns)
        .agg(F.sum("count").alias("count"))
    )


def _blocks(cells: DataFrame) -> DataFrame:
    """Partition and sort cells into blocks deterministically, because sampling is positional."""
    num_blocks = ceil(cells.count() / CELLS_PER_BLOCK)
    key_columns = cells.drop("count").columns
    block_window = Window.partitionBy("block").orderBy(*key_columns)

    def serialize_block(key: tuple, rows: pa.Table) -> pa.Table:
        sorted_cells = rows.sort_by("place").drop_columns(["block", "place"])
        return pa.table(
            {"block": [key[0].as_py()], "cells": [_serialize_table(sorted_cells)]}
        )

    # Colocate cells that differ only in their last two codes to improve compression.
    return (
        cells.withColumn("block", pmod(F.hash(*CODES[:-2]), lit(num_blocks)))
        .repartitionById(num_blocks, "block")
        .withColumn("place", row_number().over(block_window))
        .groupBy("block")
        .applyInArrow(serialize_block, "block long, cells binary")
    )


@dataclass(frozen=True)
class _BootstrapSamples:
    """Each tree's bootstrap sample, and the top nodes used to route its cells."""

    seed: int
    tops: Sequence[np.ndarray]

    def chance(self, stream_id: int, tree: int, part: int) -> np.random.Generator:
        """Create a seeded random generator that yields the same sequence in any task."""
        return np.random.default_rng([stream_id, tree, part, self.seed % 2**64])

    def at(
        self, frontier: Frontier, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        """Yield (tree, node, sampled cells reaching the node) for each block and frontier node."""
        for block, packed in _iter_rows(blocks):
            cells = _deserialize_table(packed)
            codes = splits.get_bin_codes(cells)
            sample = _make_poisson_sampler(cells["count"].to_numpy())
            for tree, frontier_nodes in frontier.items():
                draws = sample(self.chance(_SAMPLE, tree, block))
                cells_by_node = {0: np.flatnonzero(draws > 0)}
                top = self.tops[tree]
                for node in np.flatnonzero(top["left"]):
                    cell_idx, (column, code, _, left, *_) = (
                        cells_by_node.pop(node),
                        top[node].item(),
                    )
                    is_right = splits.goes_right(
                        codes[column].take(cell_idx), column, code
                    )
                    cells_by_node[left], cells_by_node[left + 1] = cell_idx.compress(
                        ~is_right
                    ), cell_idx.compress(is_right)
                for node in frontier_nodes:
                    if len(cell_idx := cells_by_node[node]):
                        sampled_cells = cells.drop_columns("count").take(cell_idx)
                        downcast_draws = draws[cell_idx].astype(
                            np.min_scalar_type(draws.max())
                        )
                        yield tree, node, sampled_cells.append_column(
                            "draws", pa.array(downcast_draws)
                        )


def _make_poisson_sampler(
    counts: np.ndarray,
) -> Callable[[np.random.Generator], np.ndarray]:
    """Return a function that samples each cell Poisson(n) times, where n is its row count."""
    large_cells = np.flatnonzero(counts > _FEW_ROWS)
    row_to_cell = np.arange(len(counts)).repeat(np.where(counts > _FEW_ROWS, 0, counts))

    def sample(rng: np.random.Generator) -> np.ndarray:
        sampled_cells = rng.choice(row_to_cell, rng.poisson(len(row_to_cell)))
        draws = np.bincount(sampled_cells, minlength=len(counts))
        draws[large_cells] = rng.poisson(counts[large_cells])
        return draws

    return sample


def _split_large_nodes(
    blocks: DataFrame, splitter: Splitter, trees: int, seed: int
) -> tuple[_BootstrapSamples, Frontier]:
    """Build each tree's top nodes, one pass per level, and collect those left for single tasks."""
    tops = [np.zeros(1, NODE) for _ in range(trees)]
    large_nodes = {tree: {0: 0} for tree in range(trees)}
    small_nodes = defaultdict(dict)
    while large_nodes:
        frontier = large_nodes
        large_nodes = defaultdict(dict)
        best_splits = _find_best_splits(
            blocks, splitter, _BootstrapSamples(seed, tops), frontier
        ).collect()
        for tree, node, packed, child_sizes in sorted(best_splits):
            split_nodes = _deserialize_nodes(packed)
            depth = frontier[tree][node]
            left = len(tops[tree])
            is_split = split_nodes["left"][0] > 0 and depth != splitter.max_depth
            split_nodes["left"][0] = left if is_split else 0
            tops[tree][node] = split_nodes[0]
            if not is_split:
                continue
            tops[tree] = np.append(tops[tree], split_nodes[1:])
            for child, num_cells in enumerate(child_sizes, left):
                if (
                    splits.is_impure(tops[tree][child])
                    and depth + 1 != splitter.max_depth
                ):
                    (large_nodes if num_cells > CELLS_PER_SUBTREE else small_nodes)[
                        tree
                    ][child] = (depth + 1)
        if splitter.max_depth is None:
            # Large nodes that cannot be split on bins fall back to exact feature values.
            for tree, node, *_ in best_splits:
                if splits.is_impure(tops[tree][node]) and not tops[tree]["left"][node]:
                    small_nodes[tree][node] = frontier[tree][node]
    return _BootstrapSamples(seed, tops), small_nodes


def _find_best_splits(
    blocks: DataFrame, splitter: Splitter, samples: _BootstrapSamples, nodes: Frontier
) -> DataFrame:
    def build_histogram(tree: int, node: int, cells: pa.Table) -> pa.Table:
        return splitter.histogram(cells, samples.chance(_OFFER, tree, node))

    def split_node(key: tuple, parts: pa.Table) -> pa.Table:
        tree, node = (scalar.as_py() for scalar in key)
        histograms = map(_deserialize_table, parts["part"].to_pylist())
        split_nodes, child_sizes = splitter.split(
            histograms, samples.chance(_OFFER, tree, node)
        )
        return pa.table(
            _make_part_row(tree, node, _serialize_nodes(split_nodes))
            | {"sizes": [child_sizes]}
        )

    per_node = _group_by_node(blocks, samples, nodes, build_histogram)
    return per_node.applyInArrow(split_node, f"{_PARTS}, sizes array<long>")


def _grow_subtrees(
    blocks: DataFrame, splitter: Splitter, samples: _BootstrapSamples, nodes: Frontier
) -> DataFrame:
    def grow_subtree(key: tuple, parts: pa.Table) -> pa.Table:
        tree, node = (scalar.as_py() for scalar in key)
        cell_tables = map(_deserialize_table, parts["part"].to_pylist())
        cells = pa.concat_tables(cell_tables, promote_options="permissive")
        subtree = splitter.subtree(
            cells, nodes[tree][node], samples.chance(_OFFER, tree, node)
        )
        return pa.table(_make_part_row(tree, node, _serialize_nodes(subtree)))

    per_node = _group_by_node(blocks, samples, nodes, lambda tree, node, cells: cells)
    return per_node.applyInArrow(grow_subtree, _PARTS)


def _group_by_node(
    blocks: DataFrame,
    samples: _BootstrapSamples,
    nodes: Frontier,
    map_cells: Callable[[int, int, pa.Table], pa.Table],
) -> GroupedData:
    """Apply ``map_cells`` to each node's cells in every block and group the results by node."""

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, node, cells in samples.at(nodes, batches):
            yield pa.record_batch(
                _make_part_row(
                    tree, node, _serialize_table(map_cells(tree, node, cells))
                )
            )

    # These partitions are small but compute-heavy, so Spark must not coalesce them by size.
    num_partitions = get_min_parallelism(blocks.sparkSession)
    repartitioned = blocks.mapInArrow(map_blocks, _PARTS).repartition(
        num_partitions, "tree", "node"
    )
    return repartitioned.groupBy("tree", "node")


def _joined(parts: DataFrame, splitter: Splitter) -> DataFrame:
    """Assemble each tree by attaching its subtrees to its top nodes."""

    def assemble_tree(key: tuple, tree_parts: pa.Table) -> pa.Table:
        (_, top), *subtrees = sorted(
            _iter_rows(tree_parts.select(["node", "part"]).to_batches())
        )
        node_arrays = [_deserialize_nodes(top)]
        node_count = len(node_arrays[0])
        for node, packed in subtrees:
            subtree = _deserialize_nodes(packed)
            subtree["left"][subtree["left"] > 0] += node_count - 1
            node_arrays[0][node] = subtree[0]
            node_arrays.append(subtree[1:])
            node_count += len(subtree) - 1
        nodes = np.concatenate(node_arrays)
        tree = {
            "tree_id": key[0].as_py(),
            "node_count": node_count,
            "importances": _importances(nodes, splitter),
            "packed": _serialize_nodes(nodes),
        }
        return pa.Table.from_pylist([tree])

    trees = parts.repartition(get_min_parallelism(parts.sparkSession), "tree").groupBy(
        "tree"
    )
    return trees.applyInArrow(
        assemble_tree,
        "tree_id long, node_count long, importances array<double>, packed binary",
    )


def _importances(nodes: np.ndarray, splitter: Splitter) -> np.ndarray:
    """Compute each feature's share of a tree's total decrease in Gini impurity."""
    draws = nodes["draws"]
    frauds = nodes["frauds"]
    parents = np.flatnonzero(nodes["left"])
    impurity = frauds * (1 - frauds / np.maximum(draws, 1))
    left = nodes["left"][parents]
    gains = np.maximum(impurity[parents] - impurity[left] - impurity[left + 1], 0)
    feature_idx = _feature_indices(nodes[parents], splitter.types)
    return np.bincount(feature_idx, gains, splitter.types + len(splitter.cuts)) / (
        gains.sum() or 1
    )


def _feature_indices(nodes: np.ndarray, types: int) -> np.ndarray:
    return np.where(nodes["column"] == 0, nodes["code"], types + nodes["column"] - 1)


def _make_part_row(tree: int, node: int, packed: bytes) -> dict[str, list]:
    return {"tree": [tree], "node": [node], "part": [packed]}


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _serialize_nodes(nodes: np.ndarray) -> bytes:
    return _serialize_table(pa.table({name: nodes[name] for name in NODE.names}))


def _deserialize_nodes(packed: bytes) -> np.ndarray:
    columns = [column.to_numpy() for column in _deserialize_table(packed).columns]
    return np.array(np.rec.fromarrays(columns, NODE), NODE)
