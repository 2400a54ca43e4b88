"""Connected components over an edge list with 64-bit node ids."""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from ledgersift.operators.skew import salted_left_join
from ledgersift.sources import storage

# About 100 MB of intermediate arrays.
EDGES_PER_TASK = 1_000_000


class DisjointSets:
    """Vectorized union-find over the integers in ``range(size)``.

    Attributes:
        roots: The smallest member of each element's set.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while len(unmerged := np.flatnonzero(self.roots[left] != self.roots[right])):
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with the smallest id in its ``component``.

    The graph is contracted until the remaining edges can be processed in a single task. Each round
    maps every node to the node with the smallest hash among itself and its neighbours, which
    removes a constant fraction of the nodes even from a long chain
    (Bögeholz et al., "In-database connected component analysis", ICDE 2020). Neighbours are
    pre-aggregated before each shuffle and joins are salted, so neither high-degree nodes nor giant
    components cause oversized tasks. Every step is materialised to shared storage. Self-loops and
    edges with a null endpoint are ignored.
    """
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            return stack.enter_context(storage.temporary_copy(df, "graph"))

        edges, mappings = checkpoint(edges.select("a", "b").filter("a != b")), []
        while edges.count() > links_per_task:
            mappings.append(
                checkpoint(_choose_representatives(edges, seed=len(mappings)))
            )
            a_relabelled = checkpoint(
                _relabel_nodes(edges, "a", mappings[-1]).distinct()
            )
            contracted = _relabel_nodes(a_relabelled, "b", mappings[-1]).filter(
                "a != b"
            )
            edges = checkpoint(
                contracted.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b"
                ).distinct()
            )

        labels = edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, host long"
        )
        for mapping in reversed(mappings):
            labels = checkpoint(_relabel_nodes(mapping, "host", labels))
        if mappings:
            min_ids = labels.groupBy("host").agg(F.min("node")).toDF("node", "host")
            labels = _relabel_nodes(labels, "host", checkpoint(min_ids))
        return storage.materialise(labels.toDF("node", "component"), "components")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("draw"), col(column).alias("id")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_node("a"), hash_node("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(min_by("best.id", "best.draw").alias("host"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their representatives, leaving unmapped ids unchanged."""
    joined = salted_left_join(
        df, mapping.toDF(column, "moved_to"), column, struct(*df.columns)
    )
    return joined.withColumn(column, coalesce("moved_to", column)).select(df.columns)


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if edge_arrays:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        sets = DisjointSets(len(nodes))
        sets.join(endpoints[::2], endpoints[1::2])
        yield pa.record_batch({"node": nodes, "host": nodes[sets.roots]})
