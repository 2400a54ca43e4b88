"""Exact near-duplicate grouping of embeddings using dual-tree traversal of cover trees.

Spark builds the top levels of the tree. Identical vectors are deduplicated into one weighted point,
and each label's points start in a single cell. Cells too large for one task are recursively split
around centres sampled from their points, and a cell pair is pruned as soon as the covering radii
rule out any edge between them. Each remaining pair is joined in one task using ``cover_tree``,
which returns neighbour counts and a spanning forest rather than every matching pair.

If the vectors have no cluster structure, the bounds prune nothing. The work is then quadratic in
the number of vectors per label, as with any exact method, but stays evenly distributed over tasks.
"""

from collections.abc import Callable
from contextlib import ExitStack
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    expr,
    forall,
    hypot,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgersift.llm.components import connected_components
from ledgersift.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    DualTreeJoin,
    chord_distances,
)
from ledgersift.operators.skew import salted_left_join
from ledgersift.session import get_target_task_count
from ledgersift.sources import storage

THRESHOLD = 0.98
CELL_SIZE = 8192

# Maximum number of child cells per split.
_FAN_OUT = 16
# From this level on, assign points by hash rather than nearest centre, to bound depth under skew.
_NEAREST_LEVELS = 4


def group_similar_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Group rows with the same ``label`` whose ``embedding`` cosine similarity is >= threshold.

    A row has no matches if its label or vector is null, or the vector is empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions never match. Ids do not
    affect matching: rows with a null or duplicate ``vec_id`` are treated like any other, and a
    component's id is null only if all of its ids are null. Other columns are ignored.

    Returns:
        One row per input row: ``vec_id``; ``n_links``, the number of other rows it matches
        directly; ``component_id``, the smallest id in its connected component; and ``kept``,
        whether ``component_id`` equals ``vec_id``.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    hashed = vectors.select(
        "vec_id", "label", "embedding", _vector_digest().alias("identity")
    )
    by_vector = hashed.dropna(subset="identity").groupBy(
        "identity", "label", "embedding"
    )
    weighted = by_vector.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight")
    )
    # The generated ids are materialised before use so that task retries cannot change them.
    indexed = weighted.withColumn("point", monotonically_increasing_id())
    with ExitStack() as stack:
        points = stack.enter_context(storage.temporary_copy(indexed, "points"))
        pair_points = _assign_cell_pairs(
            points, float(chord_distances(threshold)), cell_size, stack
        )
        partitioned = pair_points.repartition(
            get_target_task_count(vectors.sparkSession), "a", "b"
        )
        cell_edges = partitioned.groupBy("a", "b").applyInArrow(
            lambda cells: _find_cell_edges(cells, threshold),
            "point long, partners long, root long",
        )
        edges = stack.enter_context(storage.temporary_copy(cell_edges, "links"))

        components = connected_components(edges.selectExpr("point AS a", "root AS b"))
        degrees = edges.groupBy("point").agg((F.sum("partners") - 1).alias("n_links"))
        point_roots = (
            points.select("identity", "first_id", "point")
            .join(degrees, "point")
            .join(components.toDF("point", "root"), "point", "left")
            .select(
                "identity",
                "first_id",
                "n_links",
                coalesce("root", "point").alias("root"),
            )
        )
        point_roots = storage.materialise(point_roots, "vector-groups")

    component_ids = point_roots.groupBy("root").agg(
        F.min("first_id").alias("component")
    )
    groups = salted_left_join(
        point_roots.drop("first_id"), component_ids, "root", col("identity")
    ).drop("root")
    component = coalesce("component", "vec_id")
    return salted_left_join(
        hashed.select("vec_id", "identity"), groups, "identity", col("vec_id")
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a hash of the label and vector, or null if either is invalid."""
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    is_valid &= col("label").isNotNull()
    hashes = (
        xxhash64(lit(seed), "label", "embedding").alias(f"h{seed}") for seed in (1, 2)
    )
    return when(is_valid, struct(*hashes))


def _assign_cell_pairs(
    points: DataFrame, max_distance: float, cell_size: int, stack: ExitStack
) -> DataFrame:
    """Replicate each point once per candidate cell pair ``(a, b)`` that includes its cell."""

    def checkpoint(df: DataFrame) -> DataFrame:
        return stack.enter_context(storage.temporary_copy(df, "cells"))

    root_cell = concat_ws(":", size("embedding"), F.hex(col("label").cast("string")))
    points = points.select(root_cell.alias("cell"), "point", "weight", "embedding")
    cells = checkpoint(points.groupBy("cell").agg(F.count("*").alias("size")))
    pairs = cells.selectExpr("cell AS a", "cell AS b")
    for level in count():
        if cells.filter(col("size") > cell_size).isEmpty():
            break
        points, cells = _split_cells(points, cells, cell_size, level, checkpoint)
        pairs = checkpoint(_find_candidate_child_pairs(pairs, cells, max_distance))

    pair_cells = pairs.select(
        "a", "b", explode(array_distinct(array("a", "b"))).alias("cell")
    )
    return points.select("cell", "point", "weight", "embedding").join(
        pair_cells, "cell"
    )


def _split_cells(
    points: DataFrame,
    cells: DataFrame,
    cell_size: int,
    level: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the points assigned to child cells, and those cells with their centres and radii."""
    fan_out = least(ceil(2 * col("size") / cell_size), lit(_FAN_OUT))
    fan_outs = cells.select(
        "cell", when(col("size") > cell_size, fan_out).otherwise(1).alias("fan")
    )
    members = points.select("cell", "point", "weight", "embedding")
    point_hash = xxhash64(lit(level), "embedding")
    centres = checkpoint(
        salted_left_join(members, fan_outs, "cell", col("point"))
        .groupBy("cell", pmod(point_hash, col("fan")).alias("branch"))
        .agg(min_by("embedding", point_hash).alias("centre"))
        .select("cell", "branch", _l2_normalise(col("centre")).alias("centre"))
    )

    candidates = centres.groupBy("cell").agg(
        expr("collect_list(struct(branch, centre)) AS offers")
    )
    with_candidates = salted_left_join(
        members, candidates.join(fan_outs, "cell"), "cell", col("point")
    ).withColumns(
        {
            "unit": _l2_normalise(col("embedding")),
            "own_branch": pmod(point_hash, col("fan")),
        }
    )

    def sort_key(candidate: Column) -> Column:
        distance = _euclidean_distance(col("unit"), candidate.centre)
        return struct(
            (distance if level < _NEAREST_LEVELS else lit(0.0)).alias("first"),
            (candidate.branch != col("own_branch")).alias("second"),
            candidate.branch.alias("branch"),
            candidate.centre.alias("centre"),
        )

    assigned = checkpoint(
        with_candidates.withColumn(
            "best", array_min(transform("offers", sort_key))
        ).select(
            concat_ws("/", "cell", "best.branch").alias("cell"),
            *members.columns[1:],
            _euclidean_distance(col("unit"), col("best.centre")).alias("distance"),
        )
    )
    cell_stats = assigned.groupBy("cell").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius")
    )
    child_cells = centres.selectExpr(
        "cell AS parent", "concat_ws('/', cell, branch) AS cell", "centre"
    )
    return assigned, checkpoint(child_cells.join(cell_stats, "cell"))


def _find_candidate_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Return the child cell pairs that cannot be pruned by their covering radii."""
    left = cells.select(
        col("parent").alias("a"), struct("cell", "centre", "radius").alias("x")
    )
    child_pairs = pairs.join(left, "a").join(left.toDF("b", "y"), "b")
    lower_bound = (
        _euclidean_distance(col("x.centre"), col("y.centre"))
        - col("x.radius")
        - col("y.radius")
    )
    candidates = child_pairs.filter("a != b OR x.cell <= y.cell").filter(
        lower_bound <= max_distance + TOLERANCE
    )
    return candidates.selectExpr("x.cell AS a", "y.cell AS b")


def _l2_normalise(vector: Column) -> Column:
    def divide(norm: Column) -> Column:
        return transform(vector, lambda x: x / norm)

    return aggregate(vector, lit(0.0), lambda norm, x: hypot(norm, x), divide)


def _euclidean_distance(left: Column, right: Column) -> Column:
    differences = zip_with(left, right, lambda x, y: x - y)
    return sqrt(aggregate(differences, lit(0.0), lambda total, d: total + d * d))


def _find_cell_edges(cells: pa.Table, threshold: float) -> pa.Table:
    """Find the edges between two cells, or within one cell (where self-matches are counted)."""
    cells = cells.sort_by([("cell", "ascending"), ("point", "ascending")])
    ids = cells["point"].to_numpy()
    weights = cells["weight"].to_numpy()
    flat_values = cells["embedding"].combine_chunks().flatten().to_numpy()
    vectors = flat_values.astype(np.float64).reshape(len(ids), -1)
    n_left = cells["cell"].value_counts()[0]["counts"].as_py()
    left = CoverTree(vectors[:n_left])
    if n_left < len(ids):
        tree_join = DualTreeJoin(left, CoverTree(vectors[n_left:]), weights, threshold)
    else:
        tree_join = DualTreeJoin(left, left, np.tile(weights, 2), threshold)
    match_counts = tree_join.partners[: len(ids)]
    roots = tree_join.roots[: len(ids)] % len(ids)
    return pa.table(
        {"point": ids, "partners": match_counts, "root": ids[roots]}
    ).filter(match_counts > 0)
