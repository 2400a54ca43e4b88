"""Approximate ROC curves and area metrics from a score histogram, with guaranteed error bounds.

Transactions are never shuffled or sorted. Each pass counts both classes per score bin. The order
within a bin is unknown, but the counts bound the worst-case error. If that bound exceeds the
tolerance, the bins that contribute to it are split and recounted. Counts are exact, so results
are independent of input order and partitioning. Regardless of the row count, there are at most
``INITIAL_BINS + MAX_PASSES * MAX_SPLITS * SUB_BINS_PER_SPLIT`` bins.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    floor,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
)

from ledgersift.operators.curves import compute_areas_from_steps
from ledgersift.operators.metrics import class_totals
from ledgersift.operators.ordering import with_range_index
from ledgersift.sources.storage import materialise

AREA_TOLERANCE = 0.005
CURVE_GAP = 0.01

INITIAL_BINS = 8192
MAX_SPLITS = 512
SUB_BINS_PER_SPLIT = 32
MAX_PASSES = 20


def estimate_areas(
    score_counts_df: DataFrame, tolerance: float = AREA_TOLERANCE
) -> DataFrame:
    """Estimate ROC AUC and average precision, each with relative error at most ``tolerance``."""
    frauds, legit, tp, fp = (
        col(name).cast("double") for name in ("frauds", "legit", "tp", "fp")
    )
    # Precision is lowest for a fraud ranked right after all legitimate rows in its bin, and
    # highest for the last fraud ranked before them. In a single-score bin, all rows are tied.
    tied_precision = try_divide(tp, tp + fp)
    min_precision = when(
        _has_multiple_scores(), (tp - frauds + 1) / (tp - frauds + 1 + fp)
    ).otherwise(tied_precision)
    max_precision = when(
        _has_multiple_scores(), try_divide(tp, tp + fp - legit)
    ).otherwise(tied_precision)

    def compute_relative_error(abs_error: Column, lower_bound: Column) -> Column:
        return abs_error / greatest(_sum_over_all_bins(lower_bound), lit(1e-100))

    ambiguous_pairs = when(_has_multiple_scores(), frauds * legit).otherwise(0.0)
    error_bounds = {
        "auc_doubt": compute_relative_error(
            ambiguous_pairs / 2, frauds * (col("total_legit") - fp)
        ),
        "precision_doubt": compute_relative_error(
            frauds * (max_precision - min_precision) / 2, frauds * min_precision
        ),
    }

    def select_bins_to_split(bins_df: DataFrame) -> DataFrame:
        errors_df = bins_df.withColumns(error_bounds).withColumns(
            {
                "doubt": greatest(*error_bounds),
                "error": greatest(*map(_sum_over_all_bins, error_bounds)),
            }
        )
        candidates_df = errors_df.filter(
            (col("error") > tolerance) & (col("doubt") > 0)
        )
        return candidates_df.orderBy(desc("doubt"), "lowest")

    return compute_areas_from_steps(
        _refine_bins(score_counts_df, select_bins_to_split),
        (min_precision + max_precision) / 2,
    )


def downsample_roc_points(
    score_counts_df: DataFrame, max_gap: float = CURVE_GAP
) -> DataFrame:
    """Downsample the ROC curve to at most ``4 / max_gap + 2`` exact points.

    Every ROC point is within ``max_gap`` of a returned point. Along the curve, tpr + fpr rises
    from 0 to 2. Bins with multiple scores are split until each spans at most ``max_gap / 2`` of
    that range, then the first bin endpoint in each interval of that width is kept.
    """
    tpr = try_divide("tp", "total_frauds")
    fpr = try_divide("fp", "total_legit")
    span = try_divide("frauds", "total_frauds") + try_divide("legit", "total_legit")

    def select_bins_to_split(bins_df: DataFrame) -> DataFrame:
        return bins_df.filter(_has_multiple_scores() & (span > max_gap / 2)).orderBy(
            span.desc(), "lowest"
        )

    bins_df = _refine_bins(score_counts_df, select_bins_to_split).filter(
        span.isNotNull()
    )
    endpoints_df = bins_df.groupBy(
        floor((tpr + fpr) * (2 / max_gap)), tpr + fpr == 2
    ).agg(
        F.max("lowest").alias("threshold"),
        F.min(tpr).alias("tpr"),
        F.min(fpr).alias("fpr"),
    )
    origin_df = bins_df.limit(1).select(lit(None), lit(0.0), lit(0.0))
    point_no = row_number().over(Window.orderBy(desc_nulls_first("threshold"))) - 1
    points_df = endpoints_df.select("threshold", "tpr", "fpr").union(origin_df)
    return points_df.select(point_no.alias("point_no"), "*")


def _refine_bins(
    score_counts_df: DataFrame, select_bins_to_split: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Refine the histogram until ``select_bins_to_split`` returns no bins.

    The callback must return the bins with the largest error first.
    """
    boundaries = np.empty(0)
    for _ in range(MAX_PASSES):
        bins_df = materialise(
            _count_bins(score_counts_df, boundaries.tolist()), "score-bins"
        ).coalesce(1)
        coarse_bins = (
            select_bins_to_split(bins_df).select("lowest", "highest").take(MAX_SPLITS)
        )
        if not coarse_bins:
            return bins_df
        boundaries = np.union1d(
            boundaries,
            [_boundaries_between(*score_range) for score_range in coarse_bins],
        )
    raise ValueError(
        f"the tolerance was not met in {MAX_PASSES} passes; use the exact curves"
    )


def _count_bins(score_counts_df: DataFrame, boundaries: list[float]) -> DataFrame:
    """Compute class counts per bin and cumulative counts in descending score order.

    ``boundaries`` subdivide the initial equal-width bins.
    """
    score = col("ml_score")
    bins_df = (
        with_range_index(score_counts_df, score, boundaries)
        .groupBy(floor(score * INITIAL_BINS).alias("first_bin"), "range_no")
        .agg(
            F.min(score).alias("lowest"), F.max(score).alias("highest"), *class_totals()
        )
    )
    descending_window = Window.orderBy(desc("lowest"))
    return bins_df.withColumns(
        {
            "tp": F.sum("frauds").over(descending_window),
            "fp": F.sum("legit").over(descending_window),
            "total_frauds": _sum_over_all_bins("frauds"),
            "total_legit": _sum_over_all_bins("legit"),
        }
    )


def _boundaries_between(min_score: float, max_score: float) -> np.ndarray:
    """Return boundaries that give each sub-bin the same number of representable doubles.

    With this spacing, 13 splits are enough to isolate any score.
    """
    min_bits, max_bits = np.abs([min_score, max_score]).view(np.int64).tolist()
    boundary_bits = [
        max_bits - (max_bits - min_bits) * i // SUB_BINS_PER_SPLIT
        for i in range(SUB_BINS_PER_SPLIT)
    ]
    return np.array(boundary_bits, dtype=np.int64).view(np.float64)


def _has_multiple_scores() -> Column:
    return col("lowest") < col("highest")


def _sum_over_all_bins(value: Column | str) -> Column:
    return F.sum(value).over(Window.partitionBy())
