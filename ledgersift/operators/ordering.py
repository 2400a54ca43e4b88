"""Top-N selection, deduplication by key and running totals without a global sort."""

from collections.abc import Callable, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    max_by,
    min_by,
    struct,
)

from ledgersift.session import get_target_task_count

MAX_RANGES = 20_000


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``.

    Each task computes a local top N and a single task merges the results. Coalescing makes the
    merge scale with the cluster size rather than the number of input files.
    """
    return (
        df.coalesce(get_target_task_count(df.sparkSession))
        .orderBy(*order_by)
        .limit(limit)
    )


def ranked_top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str = "row_no"
) -> DataFrame:
    """Return ``top_rows`` with a 1-based row number as the first column."""
    # The unpartitioned window only sees the rows that remain after the limit.
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return top_rows(df, order_by, limit).select(row_number.alias(rank_col), "*")


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order_by`` values (nulls first).

    Uses an aggregation instead of a window: each task shuffles one row per key, so hot keys do
    not cause skew. If set, ``count_as`` names an extra column with the row count for each key.
    """
    return _deduplicate_by_key(df, key_cols, min_by, order_by, count_as)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the row with the largest ``order_by`` values for each key; see ``first_per_key``."""
    return _deduplicate_by_key(df, key_cols, max_by, order_by, None)


def with_range_index(
    df: DataFrame, value: Column, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``range_no``, the number of boundaries <= ``value``. Boundaries must strictly increase."""
    if not boundaries:
        return df.withColumn("range_no", lit(0))
    bucketizer = Bucketizer(
        splits=[-inf, *boundaries, inf], inputCol="_value", outputCol="range_no"
    )
    bucketed_df = bucketizer.transform(df.withColumn("_value", value.cast("double")))
    return bucketed_df.withColumn("range_no", col("range_no").cast("int")).drop(
        "_value"
    )


def compute_range_boundaries(df: DataFrame, sort_key: Column) -> list[float]:
    """Return boundaries that split the rows into roughly equal-sized ranges, a few per core."""
    num_ranges = min(get_target_task_count(df.sparkSession), MAX_RANGES)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    sort_keys_df = df.select(sort_key.cast("double").alias("position"))
    return sorted(
        set(sort_keys_df.approxQuantile("position", probabilities, 0.25 / num_ranges))
    )


def running_totals(
    df: DataFrame,
    sort_key: Column,
    value_cols: Sequence[str],
    boundaries: Sequence[float] | None = None,
) -> DataFrame:
    """Compute cumulative sums in ascending order of a unique, non-null numeric sort key.

    For each value column, adds ``running_<name>`` (the sum up to and including the current row),
    ``total_<name>`` (the sum over all rows) and ``next_<name>`` (the next row's value).

    Rows are range-partitioned by sort key and summed in parallel, with each range offset by the
    totals of the preceding ranges. The boundaries are fixed in the plan, so task retries are
    deterministic. They only affect load balancing, not the results.
    """
    bucketed_df = with_range_index(
        df,
        sort_key,
        compute_range_boundaries(df, sort_key) if boundaries is None else boundaries,
    )
    range_stats_df = bucketed_df.groupBy("range_no").agg(
        *(F.sum(name).alias(f"_sum_{name}") for name in value_cols),
        *(min_by(name, sort_key).alias(f"_first_{name}") for name in value_cols),
    )

    cross_range_window = Window.orderBy("range_no")
    total_window = cross_range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_range_window = Window.partitionBy("range_no").orderBy(sort_key)
    running_window = in_range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    range_exprs, row_exprs = {}, {}
    for name in value_cols:
        range_sum = col(f"_sum_{name}")
        range_exprs[f"total_{name}"] = F.sum(range_sum).over(total_window)
        range_exprs[f"running_{name}"] = (
            F.sum(range_sum).over(cross_range_window) - range_sum
        )
        range_exprs[f"next_{name}"] = lead(f"_first_{name}").over(cross_range_window)
        row_exprs[f"running_{name}"] = col(f"running_{name}") + F.sum(name).over(
            running_window
        )
        row_exprs[f"next_{name}"] = coalesce(
            lead(name).over(in_range_window), col(f"next_{name}")
        )

    # One row per range, so at most MAX_RANGES rows are broadcast.
    range_lookup_df = range_stats_df.withColumns(range_exprs).select(
        "range_no", *range_exprs
    )
    joined_df = bucketed_df.join(broadcast(range_lookup_df), "range_no", "left")
    return joined_df.withColumns(row_exprs).drop("range_no")


def with_row_index(df: DataFrame, sort_key: Column, index_col: str) -> DataFrame:
    """Add a consecutive 0-based row index, ordered by a unique numeric sort key."""
    counted_df = running_totals(df.withColumn("one", lit(1)), sort_key, ["one"])
    return counted_df.select(*df.columns, (col("running_one") - 1).alias(index_col))


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_by: Sequence[Column],
    count_as: str | None,
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in key_cols))
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_func(values, struct(*order_by)).alias("_row"), count("*").alias("_rows")
    )
    columns = [col(name if name in key_cols else f"_row.{name}") for name in df.columns]
    return deduplicated_df.select(
        *columns, *([col("_rows").alias(count_as)] if count_as else [])
    )
