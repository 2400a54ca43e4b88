"""Exact ROC and precision-recall curves and their areas, for any number of distinct scores.

``ranking`` computes the expensive cumulative counts once; the curves and areas reuse its output.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, try_divide, when

from ledgersift.functions.generators import explode_rows
from ledgersift.functions.numbers import total
from ledgersift.functions.risk import TUNED_THRESHOLD
from ledgersift.operators.metrics import aggregate_by_score, class_totals
from ledgersift.operators.ordering import compute_range_boundaries, running_totals
from ledgersift.sources.storage import materialise


def ranking(tallies: DataFrame, cuts: Sequence[float] | None = None) -> DataFrame:
    """Compute cumulative true and false positives for each distinct score, in descending order.

    Returns one row per score (``threshold``), with ``point_no`` starting at 1, plus an origin
    (point 0) that has a null threshold and flags nothing. ``frauds`` and ``legit`` count
    transactions at exactly that score; ``tp`` and ``fp`` count those at or above it. ``next_*``
    holds the next point's counts and ``total_*`` the overall totals.

    Args:
        cuts: Range partition boundaries, as negated scores; may be empty if there are few scores.
            By default the tallies are aggregated by score, materialised in the shared folder
            and split into equal ranges.
    """
    scores = aggregate_by_score(tallies)
    sort_key = -col("ml_score")
    if cuts is None:
        scores = materialise(scores, "scores")
        cuts = compute_range_boundaries(scores, sort_key)
    origin = tallies.sparkSession.range(0, 1, 1, 1).select(lit(inf), *[lit(0)] * 3)
    points = scores.withColumn("points", lit(1)).union(origin)
    return running_totals(points, sort_key, ["frauds", "legit", "points"], cuts).select(
        col("running_points").alias("point_no"),
        when(col("points") == 1, col("ml_score")).alias("threshold"),
        col("running_frauds").alias("tp"),
        col("running_legit").alias("fp"),
        *(
            f"{prefix}{name}"
            for prefix in ("", "next_", "total_")
            for name in ("frauds", "legit")
        ),
    )


def roc_points(ranked: DataFrame) -> DataFrame:
    """Return all ROC curve points; ``plotted`` is false for points between two identical steps."""
    is_redundant = (col("next_frauds") == col("frauds")) & (
        col("next_legit") == col("legit")
    )
    is_plotted = (col("point_no") <= 1) | coalesce(~is_redundant, lit(True))
    return ranked.select(
        "point_no",
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "total_frauds").alias("tpr"),
        try_divide("fp", "total_legit").alias("fpr"),
        is_plotted.alias("plotted"),
    )


def precision_recall_points(ranked: DataFrame) -> DataFrame:
    """Return all precision-recall curve points, starting from precision 1 at recall 0."""
    flagged_count = col("tp") + col("fp")
    is_origin = col("point_no") == 0
    total_count = col("total_frauds") + col("total_legit")
    return ranked.select(
        "point_no",
        "threshold",
        flagged_count.alias("flagged"),
        when(is_origin, 1.0)
        .otherwise(try_divide("tp", flagged_count))
        .alias("precision_value"),
        when(is_origin, 0.0)
        .otherwise(try_divide("tp", "total_frauds"))
        .alias("recall_value"),
        try_divide("total_frauds", total_count).alias("prevalence"),
    )


def areas(ranked: DataFrame) -> DataFrame:
    """Return one row with ROC AUC (ties count half), stepwise average precision and prevalence."""
    return compute_areas_from_steps(ranked, try_divide("tp", col("tp") + col("fp")))


def compute_areas_from_steps(steps: DataFrame, precision: Column) -> DataFrame:
    """Compute ``areas`` from descending score steps, using ``precision`` for each step's frauds."""
    frauds = col("frauds").cast("double")
    legit_ranked_below = col("total_legit") - col("fp") + col("legit") / 2
    sums = steps.agg(
        *class_totals(),
        F.sum(frauds * legit_ranked_below).alias("pairs_won"),
        F.sum(frauds * precision).alias("precisions"),
    )
    total_count = col("frauds") + col("legit")
    return sums.select(
        total_count.alias("txn_count"),
        "frauds",
        try_divide(frauds, total_count).alias("prevalence"),
        try_divide("pairs_won", frauds * col("legit")).alias("roc_auc"),
        when(col("legit") > 0, try_divide("precisions", frauds)).alias(
            "average_precision"
        ),
    )


def operating_points(tallies: DataFrame, target: float = TUNED_THRESHOLD) -> DataFrame:
    """Return the point on each curve whose score is nearest to the ``target`` threshold.

    Ties resolve to the higher score for the ROC curve and the lower for the precision-recall
    curve. The result is empty unless both classes are present. Needs two scans and no ranking.
    """
    score = col("ml_score")
    distance = F.abs(score - target)
    nearest_scores_expr = struct(
        min_by(score, struct(distance, -score)).alias("roc"),
        min_by(score, struct(distance, score)).alias("pr"),
    )
    nearest_scores = tallies.agg(nearest_scores_expr).scalar()

    def aggregate_point(curve: str) -> Column:
        is_flagged = score >= col("nearest")[curve]
        return struct(
            F.min(when(is_flagged, score)).alias("threshold"),
            total(when(is_flagged, col("frauds"))).alias("tp"),
            total(when(is_flagged, col("legit"))).alias("fp"),
        ).alias(curve)

    points = (
        tallies.withColumn("nearest", nearest_scores)
        .agg(aggregate_point("roc"), aggregate_point("pr"), *class_totals())
        .filter((col("frauds") > 0) & (col("legit") > 0))
    )
    curves = explode_rows(
        *({"curve": curve, "point": col(curve)} for curve in ("roc", "pr"))
    )
    tp = col("point.tp")
    fp = col("point.fp")
    is_roc = col("curve") == "roc"
    recall = tp / col("frauds")
    return points.select(curves, "frauds", "legit").select(
        "curve",
        "point.*",
        when(is_roc, fp / col("legit")).otherwise(recall).alias("x_value"),
        when(is_roc, recall).otherwise(tp / (tp + fp)).alias("y_value"),
    )
