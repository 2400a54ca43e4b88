"""Train a random forest and save it as the two tables that ``Forest`` reads."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from math import ceil

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    lit,
    percentile,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from ledgersift.models import forest, tree_growth
from ledgersift.models.encoding import FeatureEncoding
from ledgersift.models.splits import Splitter
from ledgersift.operators.labels import class_sizes, require_both_classes
from ledgersift.operators.sampling import SEED
from ledgersift.session import cached
from ledgersift.sources import storage
from ledgersift.sources.frames import create_small_df

HIGHLIGHT_QUANTILE = 0.75

# Bootstrap samples are drawn per partition, so the partition count depends only on the row count:
# use a few small partitions, and add more only once they reach the full target size.
_SMALL_TASKS = 4
_SMALL_LOAD = 2_000
_FULL_LOAD = 100_000

# Spark reads a file's rows in one batch, regardless of how large their node arrays are.
_NODES_PER_FILE = 250_000


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. The depth limit bounds model size regardless of the data.

    Attributes:
        max_depth: None to grow until the leaves are pure or hold only rows with identical inputs.
        bins: Number of approximate quantiles used as split candidates per numeric feature. With no
            depth limit, rows that no quantile separates are split between their actual values.
        input_share: Fraction of the inputs considered at each node. Unlike the usual square root,
            a fraction keeps the five numeric features likely to be sampled however many misspelt
            transaction types there are.
    """

    trees: int = 200
    max_depth: int = 12
    bins: int = 64
    input_share: float = 1 / 3


FULL_DEPTH_PARAMS = ForestParams(max_depth=None, bins=128, input_share=0.8)


@dataclass(frozen=True)
class FittedForest(ABC):
    """A trained forest that has not been saved yet."""

    spark: SparkSession
    encoding: FeatureEncoding

    def inputs(self) -> DataFrame:
        """Return the model's inputs with their normalised Gini importances."""
        encoding = self.encoding
        input_specs = [(*category, 0.0, 1.0) for category in encoding.categories]
        input_specs += [
            (name, None, *scale[:2]) for name, scale in encoding.scales.items()
        ]
        importances = self._importances()
        rows = [
            forest.ModelInput(name, idx, *input_specs[idx], importances[idx])
            for idx, name in enumerate(encoding.names())
        ]
        return create_small_df(self.spark, rows, forest.INPUTS_SCHEMA)

    def save(self, folder: str) -> None:
        """Write the inputs table, including encoding and scaling, and the trees table."""
        self.inputs().coalesce(1).write.parquet(f"{folder}/{forest.INPUTS_TABLE}")
        self._write_trees(f"{folder}/{forest.TREES_TABLE}")

    def save_and_load(self, folder: str) -> forest.Forest:
        """Save the forest and reload it as the scoring jobs would, overriding the node limit."""
        self.save(folder)
        return forest.Forest(self.spark, folder, max_nodes=self._node_count())

    @abstractmethod
    def _importances(self) -> list[float]: ...

    @abstractmethod
    def _node_count(self) -> int: ...

    @abstractmethod
    def _write_trees(self, path: str) -> None: ...


@dataclass(frozen=True)
class _TableForest(FittedForest):
    """A forest trained with ``tree_growth``."""

    trees: DataFrame

    def _importances(self) -> list[float]:
        importances_df = (
            self.trees.select(posexplode("importances")).groupBy("pos").sum("col")
        )
        importances = [importance for _, importance in sorted(importances_df.collect())]
        total = sum(importances) or 1.0
        return [importance / total for importance in importances]

    def _node_count(self) -> int:
        return self.trees.agg(F.sum("node_count")).first()[0]

    def _write_trees(self, path: str) -> None:
        trees_per_file = ceil(
            _NODES_PER_FILE / self.trees.agg(F.max("node_count")).first()[0]
        )
        trees_df = tree_growth.to_saved_tree_format(self.trees, self.encoding)
        trees_df.write.option("maxRecordsPerFile", trees_per_file).parquet(path)


@dataclass(frozen=True)
class _EnsembleForest(FittedForest):
    """A forest trained with ``pyspark.ml``."""

    ensemble: RandomForestClassificationModel

    def _importances(self) -> list[float]:
        return self.ensemble.featureImportances.toArray().tolist()

    def _node_count(self) -> int:
        return self.ensemble.totalNumNodes

    def _write_trees(self, path: str) -> None:
        # PySpark does not expose tree nodes, so read them from Spark's saved model format.
        with storage.temporary_folder(self.spark, "forest") as temp_path:
            self.ensemble.save(temp_path)
            nodes_df = self.spark.read.parquet(f"{temp_path}/data").select(
                "treeID", "nodeData.*"
            )
            self._trees(nodes_df).write.parquet(path)

    def _trees(self, nodes_df: DataFrame) -> DataFrame:
        split_fields = {
            "feature": get(lit(self.encoding.names()), col("split.featureIndex")),
            "threshold": get("split.leftCategoriesOrThreshold", 0),
            "left_child": col("leftChild"),
            "right_child": col("rightChild"),
        }
        is_internal = col("leftChild") >= 0
        node = struct(
            *(
                when(is_internal, value).alias(name)
                for name, value in split_fields.items()
            ),
            when(~is_internal, col("prediction").cast("int")).alias("vote"),
            col("impurityStats")[1].cast("long").alias("frauds"),
            col("impurityStats")[0].cast("long").alias("legitimate"),
        )
        sorted_nodes = sort_array(collect_list(struct("id", node.alias("node"))))
        nodes_by_tree = nodes_df.groupBy(col("treeID").cast("long").alias("tree_id"))
        return nodes_by_tree.agg(sorted_nodes["node"].alias("nodes"))


def fit_forest(
    df: DataFrame,
    encoding: FeatureEncoding,
    params: ForestParams = ForestParams(),
    seed: int = SEED,
    by_cells: bool = False,
) -> FittedForest:
    """Fit a random forest for ``is_fraud`` on all of ``df``, which must contain both classes.

    The result is deterministic for the same data and seed, regardless of cluster or row order.
    ``pyspark.ml`` is limited to depth 30 and holds all nodes in one heap, so ``tree_growth`` is
    used when there is no depth limit.

    Args:
        by_cells: Use ``tree_growth`` at any depth. This suits millions of rows, where
            ``pyspark.ml`` would store a bootstrap count and a node ID per row and tree.
    """
    class_counts = class_sizes(df)
    require_both_classes(class_counts)
    if len(encoding.names()) > forest.MAX_INPUTS:
        raise ValueError(f"a model must have between 1 and {forest.MAX_INPUTS} inputs")
    features_per_node = ceil(params.input_share * len(encoding.names()))
    if by_cells or params.max_depth is None:
        bin_thresholds = tree_growth.compute_bin_thresholds(df, encoding, params.bins)
        splitter = Splitter(
            len(encoding.categories),
            bin_thresholds,
            features_per_node,
            params.max_depth,
        )
        trees_df = tree_growth.grow_trees(df, encoding, splitter, params.trees, seed)
        return _TableForest(df.sparkSession, encoding, trees_df)
    estimator = RandomForestClassifier(
        labelCol="is_fraud",
        numTrees=params.trees,
        maxDepth=params.max_depth,
        maxBins=params.bins,
        featureSubsetStrategy=str(features_per_node),
        cacheNodeIds=True,
        seed=seed,
    )
    row_count = sum(class_counts.values())
    num_partitions = max(
        min(ceil(row_count / _SMALL_LOAD), _SMALL_TASKS), ceil(row_count / _FULL_LOAD)
    )
    encoded_df = encoding.with_features(df, list(encoding.standardised().values()))
    # Spark draws bootstrap samples by row position, so a recomputed task must see the same order.
    sorted_df = encoded_df.repartition(num_partitions, "row_id").sortWithinPartitions(
        "row_id"
    )
    # The metadata gives Spark the class and feature counts, and makes indicators continuous.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    feature_metadata = {"ml_attr": {"num_attrs": len(encoding.names())}}
    train_df = sorted_df.withMetadata("is_fraud", label_metadata).withMetadata(
        "features", feature_metadata
    )
    with cached(train_df.select("is_fraud", "features")) as cached_df:
        return _EnsembleForest(df.sparkSession, encoding, estimator.fit(cached_df))


def rank_feature_importances(inputs_df: DataFrame) -> DataFrame:
    """Rank model inputs by descending importance and flag the top quartile as ``highlighted``."""
    # Unpartitioned windows are safe here: there is only one row per model input.
    rank = row_number().over(Window.orderBy(desc("importance"), "feature"))
    threshold = percentile("importance", HIGHLIGHT_QUANTILE).over(Window.partitionBy())
    return inputs_df.select(
        "feature",
        "importance",
        rank.alias("importance_rank"),
        (col("importance") >= threshold).alias("highlighted"),
    )
