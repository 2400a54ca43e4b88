"""The persisted fraud model: a random forest stored as two Parquet tables in one folder.

``model_features.parquet`` has one row per model input: an indicator for one transaction type, or
one of the five numeric features, centred and scaled. ``model_trees.parquet`` has one row per tree
with its nodes, root first. A transaction goes left when its input is at most the node's threshold,
and its score is the fraction of trees whose leaf votes 1.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from math import inf
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from ledgersift.functions.numbers import round_half_up
from ledgersift.models.leaves import FraudLeaves
from ledgersift.schema import FEATURE_COLUMNS, NUMERIC_COLUMNS, require_columns
from ledgersift.session import run_concurrently
from ledgersift.sources.frames import iter_bounded_rows

INPUTS_TABLE = "model_features.parquet"
TREES_TABLE = "model_trees.parquet"

INPUTS_SCHEMA = (
    "feature string, feature_no bigint, source_column string, category string, "
    "center double, spread double, importance double"
)
TREES_SCHEMA = (
    "tree_id bigint, nodes array<struct<"
    "feature: string, threshold: double, left_child: int, right_child: int, vote: int>>"
)

# The model is sent to every executor, so size limits are enforced on read.
MAX_NODES = 5_000_000
MAX_NODES_SETTING = "spark.ledgersift.maxModelNodes"
MAX_INPUTS = 2_000

TOP_FEATURES = 6


class ModelInput(NamedTuple):
    """One row of the inputs table."""

    feature: str
    feature_no: int
    source_column: str
    category: str | None
    center: float
    spread: float
    importance: float

    def contribution(self) -> Column:
        """Return importance times the absolute encoded value, rounded to four decimals."""
        if self.source_column == "txn_type":
            matches_category = col("txn_type") == lit(self.category)
            return when(matches_category, F.round(lit(self.importance), 4)).otherwise(
                0.0
            )
        scaled_value = (col(self.source_column) - self.center) / self.spread
        return round_half_up(self.importance * F.abs(scaled_value), 4)


class Forest:
    """A saved random forest, loaded once and reused for scoring.

    Args:
        max_nodes: Maximum number of nodes to load. Defaults to the session's
            ``MAX_NODES_SETTING``, falling back to ``MAX_NODES``.
    """

    def __init__(self, spark: SparkSession, folder: str, max_nodes: int | None = None):
        node_limit = max_nodes or int(spark.conf.get(MAX_NODES_SETTING, str(MAX_NODES)))
        self.inputs, nodes = run_concurrently(
            spark,
            [
                partial(read_inputs, spark, folder),
                partial(_read_nodes, spark, folder, node_limit),
            ],
        )
        self.leaves = _extract_fraud_leaves(self.inputs, nodes)

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``ml_score`` to a batch or streaming DataFrame; null if a numeric feature is null."""
        require_columns(transactions.columns, FEATURE_COLUMNS, "the data to score")
        leaves = self.leaves

        @arrow_udf("double")
        def forest_score(features: pa.Array) -> pa.Array:
            return leaves.scores(features)

        # Mark the UDF nondeterministic so Spark does not rerun it for each filter on its result.
        score = forest_score.asNondeterministic()(struct(*FEATURE_COLUMNS))
        return transactions.withColumn("ml_score", score)

    def score_lists(self, transactions: Column) -> Column:
        """Score an array column of transactions without exploding it, preserving element order."""
        leaves = self.leaves
        feature_names = list(FEATURE_COLUMNS)

        @arrow_udf("array<double>")
        def forest_scores(transaction_lists: pa.Array) -> pa.Array:
            flattened = transaction_lists.flatten()
            columns = [pc.struct_field(flattened, name) for name in feature_names]
            scores = leaves.scores(pa.StructArray.from_arrays(columns, feature_names))
            end_offsets = np.cumsum(
                transaction_lists.value_lengths().fill_null(0).to_numpy()
            )
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets), scores, mask=transaction_lists.is_null()
            )

        return forest_scores.asNondeterministic()(transactions)


def read_inputs_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the inputs table of the model saved in ``folder``."""
    return spark.read.schema(INPUTS_SCHEMA).parquet(f"{folder}/{INPUTS_TABLE}")


def read_inputs(spark: SparkSession, folder: str) -> list[ModelInput]:
    """Collect the inputs of the model saved in ``folder``, sorted by ``feature_no``."""
    rows = iter_bounded_rows(read_inputs_table(spark, folder), MAX_INPUTS, "inputs")
    return sorted((ModelInput(*row) for row in rows), key=lambda x: x.feature_no)


def top_features(inputs: Sequence[ModelInput], top_n: int = TOP_FEATURES) -> Column:
    """Return a transaction's top inputs as structs with ``contribution`` and ``feature``.

    Sorted by descending contribution, with ties broken by input order. This is a cheap
    approximation of feature attribution: contributions are unsigned.
    """
    contributions = [
        struct(
            model_input.contribution().alias("contribution"),
            lit(-idx).alias("precedence"),
            lit(model_input.feature).alias("feature"),
        )
        for idx, model_input in enumerate(inputs)
    ]
    return F.slice(sort_array(array(*contributions), asc=False), 1, top_n)


def rank_top_features(
    transactions: DataFrame, inputs: Sequence[ModelInput]
) -> DataFrame:
    """Explode ``top_features`` into ranked rows for transactions with all five numeric features."""
    ranked = posexplode(top_features(inputs)).alias("_place", "_top")
    return (
        transactions.dropna(subset=NUMERIC_COLUMNS)
        .select("*", ranked)
        .select(
            *transactions.columns,
            (col("_place") + 1).alias("feature_rank"),
            "_top.feature",
            "_top.contribution",
        )
    )


def read_node_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read each node of a forest trained by this package, with its per-class bootstrap counts."""
    trees_df = spark.read.parquet(f"{folder}/{TREES_TABLE}")
    nodes_df = trees_df.select("tree_id", posexplode("nodes").alias("node_no", "node"))
    return nodes_df.select(col("tree_id").cast("int"), "node_no", "node.*").drop("vote")


def _read_nodes(
    spark: SparkSession, folder: str, most: int
) -> dict[tuple[int, int], tuple]:
    trees_df = spark.read.schema(TREES_SCHEMA).parquet(f"{folder}/{TREES_TABLE}")
    nodes_df = trees_df.select("tree_id", posexplode("nodes")).select(
        "tree_id", "pos", "col.*"
    )
    rows = iter_bounded_rows(
        nodes_df, most, f"nodes, unless {MAX_NODES_SETTING} allows more"
    )
    return {row[:2]: row[2:] for row in rows}


class _NodeBounds(NamedTuple):
    """The conditions for reaching a node: allowed transaction types and numeric feature bounds."""

    kinds: frozenset[str | None]
    lower: tuple[float, ...] = (-inf,) * len(NUMERIC_COLUMNS)
    upper: tuple[float, ...] = (inf,) * len(NUMERIC_COLUMNS)

    def split(self, split_input: ModelInput, threshold: float) -> tuple[Self, Self]:
        """Return the bounds of the left and right child nodes."""
        if split_input.source_column == "txn_type":
            matching_types = {split_input.category} - {None}
            left_types = frozenset(
                txn_type
                for txn_type in self.kinds
                if (txn_type in matching_types) <= threshold
            )
            return self._replace(kinds=left_types), self._replace(
                kinds=self.kinds - left_types
            )
        idx = NUMERIC_COLUMNS.index(split_input.source_column)
        upper, lower = list(self.upper), list(self.lower)
        upper[idx], lower[idx] = min(upper[idx], threshold), max(lower[idx], threshold)
        return self._replace(upper=tuple(upper)), self._replace(lower=tuple(lower))


def _extract_fraud_leaves(
    inputs: Sequence[ModelInput], nodes: Mapping[tuple, tuple]
) -> FraudLeaves:
    """Traverse each tree depth-first and collect the bounds of the leaves that vote 1."""
    inputs_by_name = {model_input.feature: model_input for model_input in inputs}
    inputs_by_column = {
        model_input.source_column: model_input for model_input in inputs
    }
    categories = sorted({model_input.category for model_input in inputs} - {None})
    # None represents any transaction type unknown to the model.
    txn_types = (*categories, None)
    tree_ids = [tree_id for tree_id, node_idx in nodes if node_idx == 0]

    stack = [(tree_id, 0, _NodeBounds(frozenset(txn_types))) for tree_id in tree_ids]
    leaf_bounds = []
    while stack:
        tree_id, node_idx, bounds = stack.pop()
        feature, threshold, left, right, vote = nodes[tree_id, node_idx]
        if vote is None:
            left_bounds, right_bounds = bounds.split(inputs_by_name[feature], threshold)
            stack += [(tree_id, left, left_bounds), (tree_id, right, right_bounds)]
        elif vote == 1:
            leaf_bounds.append(bounds)

    return FraudLeaves(
        tree_count=len(tree_ids),
        categories=categories,
        centers=[inputs_by_column[name].center for name in NUMERIC_COLUMNS],
        spreads=[inputs_by_column[name].spread for name in NUMERIC_COLUMNS],
        types=np.array(
            [
                [txn_type in bounds.kinds for txn_type in txn_types]
                for bounds in leaf_bounds
            ]
        ),
        lower=np.array([bounds.lower for bounds in leaf_bounds]),
        upper=np.array([bounds.upper for bounds in leaf_bounds]),
    )
