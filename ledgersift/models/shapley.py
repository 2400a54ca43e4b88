"""Exact Shapley values of the forest's score, for input and background datasets of any size.

The value of a feature coalition is the mean score of the background rows after those features have
been replaced by the explained row's. Computed naively, this is a cross join of the explained and
background rows. But a leaf's output depends only on which of a row's six values it accepts, so the
background reduces to per-leaf counts of those 64 patterns. One aggregation computes the counts,
whose size depends only on the model. A single pass without a shuffle then explains every row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
    to_json,
)

from ledgersift.functions.numbers import all_not_null
from ledgersift.models.forest import Forest
from ledgersift.models.leaves import PATTERN_COUNT
from ledgersift.operators.ordering import ranked_top_rows
from ledgersift.schema import FEATURE_COLUMNS

BACKGROUND_SIZE = 200
SMALL_BACKGROUND_SIZE = 100

SHAPLEY_COLUMNS = (
    "feature",
    "contribution",
    "base_value",
    "model_score",
    "feature_rank",
)


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are missing any of the six features."""
    return df.dropna(subset=FEATURE_COLUMNS)


def background_sample(
    alerts_df: DataFrame, sample_size: int = BACKGROUND_SIZE
) -> DataFrame:
    """Sample complete alerts deterministically, taking the smallest MD5 digests of ``alert_id``.

    ``sample_no`` follows digest order, so a smaller sample is a prefix of a larger one.
    """
    digest = md5(col("alert_id").cast("string")).alias("digest")
    candidates_df = filter_complete_rows(alerts_df).select(
        "alert_id", *FEATURE_COLUMNS, digest
    )
    return ranked_top_rows(
        candidates_df, [col("digest")], sample_size, "sample_no"
    ).drop("digest")


def with_shapley_values(
    df: DataFrame, background_df: DataFrame, forest: Forest
) -> DataFrame:
    """Return the complete rows with Shapley values; empty if no background row is complete.

    Adds ``model_score``, ``base_value`` (the background's mean score) and ``contributions``: six
    values in feature order, which sum to ``model_score - base_value``.
    """
    leaves = forest.leaves
    feature_count = len(FEATURE_COLUMNS)
    background_size, pattern_counts = _count_leaf_patterns(
        filter_complete_rows(background_df), forest
    )
    background_freqs = pattern_counts / max(background_size, 1)

    @arrow_udf("score double, contributions array<double>")
    def explain(features: pa.Array) -> pa.Array:
        values = leaves.shapley_values(features, background_freqs).ravel()
        contributions = pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, feature_count), values
        )
        return pa.StructArray.from_arrays(
            [leaves.scores(features), contributions], ["score", "contributions"]
        )

    complete_df = filter_complete_rows(df).filter(lit(background_size > 0))
    explained_df = complete_df.withColumn(
        "_why", explain.asNondeterministic()(struct(*FEATURE_COLUMNS))
    )
    # The last pattern has all bits set, so it corresponds to background rows that reach the leaf.
    base_value = float(background_freqs[:, -1].sum() / leaves.tree_count)
    return explained_df.select(
        *df.columns,
        col("_why.score").alias("model_score"),
        lit(base_value).alias("base_value"),
        "_why.contributions",
    )


def ranked_shapley_values(
    df: DataFrame, background_df: DataFrame, forest: Forest
) -> DataFrame:
    """Explode Shapley values into one row per feature, ranked from 1 by absolute contribution."""
    contributions = [col("contributions")[idx] for idx in range(len(FEATURE_COLUMNS))]
    entries = [
        struct(
            (-F.abs(value)).alias("order"),
            lit(name).alias("feature"),
            value.alias("value"),
        )
        for name, value in zip(FEATURE_COLUMNS, contributions)
    ]
    ranked = posexplode(sort_array(array(*entries))).alias("_place", "_entry")
    return (
        with_shapley_values(df, background_df, forest)
        .select("*", ranked)
        .withColumns(
            {
                "feature": col("_entry.feature"),
                "contribution": col("_entry.value"),
                "feature_rank": col("_place") + 1,
            }
        )
        .select(*df.columns, *SHAPLEY_COLUMNS)
    )


def with_shapley_json(
    df: DataFrame, background_df: DataFrame, forest: Forest
) -> DataFrame:
    """Set ``shap_values`` to a JSON object of the contributions, or null if unavailable."""
    null_shap_df = df.withColumn("shap_values", lit(None).cast("string"))
    if filter_complete_rows(background_df).isEmpty():
        return null_shap_df
    contributions = [
        col("contributions")[idx].alias(name)
        for idx, name in enumerate(FEATURE_COLUMNS)
    ]
    explained_df = with_shapley_values(df, background_df, forest)
    explained_df = explained_df.withColumn(
        "shap_values", to_json(struct(*contributions))
    )
    return explained_df.select(*null_shap_df.columns).union(
        null_shap_df.filter(~all_not_null(*FEATURE_COLUMNS))
    )


def _count_leaf_patterns(
    background_df: DataFrame, forest: Forest
) -> tuple[int, np.ndarray]:
    """Return the total background row count and the row counts by leaf and pattern."""
    leaves = forest.leaves
    cell_count = forest.leaves.leaf_count * PATTERN_COUNT

    def count_partition_patterns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total row count.
        counts = np.zeros(cell_count + 1, dtype=np.int64)
        for batch in batches:
            counts += np.append(
                leaves.pattern_counts(batch.to_struct_array()), batch.num_rows
            )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "rows": counts[nonzero_indices]}
        )

    partial_counts_df = background_df.select(*FEATURE_COLUMNS).mapInArrow(
        count_partition_patterns, "cell long, rows long"
    )
    counts_table = (
        partial_counts_df.groupBy("cell").agg(F.sum("rows").alias("rows")).toArrow()
    )
    totals = np.zeros(cell_count + 1, dtype=np.int64)
    totals[counts_table["cell"].to_numpy()] = counts_table["rows"].to_numpy()
    return int(totals[-1]), totals[:-1].reshape(-1, PATTERN_COUNT)
