"""Binary classification metrics for fraud scores at given thresholds.

Metrics are computed from *tallies*: rows with an ``ml_score`` and its ``frauds`` and ``legit``
transaction counts. ``to_tallies`` creates one per transaction without a shuffle, and
``aggregate_by_score`` pre-aggregates them so a job with many metrics scans its transactions once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    isnan,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from ledgersift.functions.confusion import ConfusionMatrix
from ledgersift.functions.generators import explode_rows
from ledgersift.functions.numbers import safe_divide, total
from ledgersift.functions.risk import (
    DEFAULT_THRESHOLD,
    STREAM_THRESHOLD,
    TUNED_THRESHOLD,
)
from ledgersift.operators.decisions import Policy
from ledgersift.operators.labels import CLASS_NAMES

OPERATING_THRESHOLDS = (DEFAULT_THRESHOLD, STREAM_THRESHOLD, TUNED_THRESHOLD)
TUNING_THRESHOLDS = tuple(step / 10 for step in range(1, 10))
SWEEP_THRESHOLDS = tuple(step / 20 for step in range(2, 20))

DENSITY_BINS = 50


def to_tallies(
    scored: DataFrame, score: str = "ml_score", label_col: str = "is_fraud"
) -> DataFrame:
    """Create one tally per transaction with a score and a 0/1 label, preserving other columns."""
    is_valid = col(label_col).isin(0, 1) & col(score).isNotNull() & ~isnan(score)
    fraud_count = col(label_col).cast("long")
    return scored.filter(is_valid).withColumns(
        {"ml_score": col(score), "frauds": fraud_count, "legit": 1 - fraud_count}
    )


def to_tallies_with_rules(scored: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Apply ``to_tallies`` and add ``rule_fires``, which is true if any business rule matches."""
    return to_tallies(scored).withColumn(
        "rule_fires", coalesce(policy.any_rule(), lit(False))
    )


def aggregate_by_score(tallies: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the tallies by score and any additional ``group_cols``."""
    return tallies.groupBy("ml_score", *group_cols).agg(*class_totals())


def class_totals() -> list[Column]:
    """Return aggregate expressions that sum the ``frauds`` and ``legit`` counts."""
    return [total(name).alias(name) for name in ("frauds", "legit")]


def confusion_counts(tallies: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` at each inclusive ``threshold`` in one pass."""
    predictions = [col("ml_score") >= threshold for threshold in thresholds]
    return _confusion_counts_by_case(
        tallies, "threshold", dict(zip(thresholds, predictions))
    )


def confusion_matrix(
    tallies: DataFrame, threshold: float = TUNED_THRESHOLD
) -> DataFrame:
    """Return the four confusion matrix cells, as counts and as shares of the actual class."""
    tp, fp, fn, tn = ConfusionMatrix.of_columns()
    cells = [
        {
            "actual": actual,
            "predicted": predicted,
            "txn_count": count,
            "class_share": safe_divide(count, counts[0] + counts[1]),
        }
        for actual, counts in enumerate([(tn, fp), (fn, tp)])
        for predicted, count in enumerate(counts)
    ]
    return confusion_counts(tallies, [threshold]).select(explode_rows(*cells))


def binary_metrics(
    tallies: DataFrame, thresholds: Sequence[float] = OPERATING_THRESHOLDS
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, accuracy, FPR and FNR per threshold."""
    counts = ConfusionMatrix.of_columns()
    return confusion_counts(tallies, thresholds).withColumns(
        {
            **counts.quality(),
            "accuracy": counts.accuracy(),
            "false_positive_rate": safe_divide(counts.fp, counts.fp + counts.tn),
            "false_negative_rate": safe_divide(counts.fn, counts.positives()),
        }
    )


def classification_report(
    tallies: DataFrame, threshold: float = TUNED_THRESHOLD
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted means."""
    fraud = ConfusionMatrix.of_columns()
    legit = fraud.of_other_class()
    fraud_metrics = fraud.quality()
    legit_metrics = legit.quality()
    fraud_count = fraud.positives()
    legit_count = legit.positives()
    total_count = fraud.total()
    macro_avg = {
        name: (legit_metrics[name] + fraud_metrics[name]) / 2 for name in fraud_metrics
    }
    weighted_avg = {
        name: safe_divide(
            legit_metrics[name] * legit_count + fraud_metrics[name] * fraud_count,
            total_count,
        )
        for name in fraud_metrics
    }
    accuracy = {**dict.fromkeys(fraud_metrics), "f1_score": fraud.accuracy()}
    report_rows = explode_rows(
        {"report_row": CLASS_NAMES[0], **legit_metrics, "support": legit_count},
        {"report_row": CLASS_NAMES[1], **fraud_metrics, "support": fraud_count},
        {"report_row": "accuracy", **accuracy, "support": total_count},
        {"report_row": "macro avg", **macro_avg, "support": total_count},
        {"report_row": "weighted avg", **weighted_avg, "support": total_count},
    )
    return confusion_counts(tallies, [threshold]).select(report_rows)


def threshold_sweep(
    tallies: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute precision, recall and F1 per threshold.

    ``is_best`` marks the highest F1; ties resolve to the lowest threshold.
    """
    counts = ConfusionMatrix.of_columns()
    metrics = counts.quality()
    per_threshold = confusion_counts(tallies, thresholds).withColumns(metrics)
    # An unpartitioned window is safe here because there is only one row per threshold.
    is_best = row_number().over(Window.orderBy(*_best_first())) == 1
    return per_threshold.select(
        "threshold",
        counts.flagged().alias("flagged"),
        "tp",
        *metrics,
        is_best.alias("is_best"),
    ).orderBy("threshold")


def best_threshold(
    tallies: DataFrame, thresholds: Sequence[float] = TUNING_THRESHOLDS
) -> DataFrame:
    """Return one row of counts and metrics for the lowest threshold that maximises F1."""
    per_threshold = confusion_counts(tallies, thresholds).withColumns(
        ConfusionMatrix.of_columns().quality()
    )
    return per_threshold.orderBy(*_best_first()).limit(1)


def strategy_comparison(
    tallies: DataFrame, threshold: float = TUNED_THRESHOLD
) -> DataFrame:
    """Compare model-only, rules-only and hybrid detection on ``to_tallies_with_rules`` output."""
    model_flag = col("ml_score") >= threshold
    rule_flag = col("rule_fires")
    strategies = {
        "ML-Only": model_flag,
        "Rules-Only": rule_flag,
        "Hybrid": model_flag | rule_flag,
    }
    counts = ConfusionMatrix.of_columns()
    return _confusion_counts_by_case(tallies, "strategy", strategies).select(
        "strategy",
        counts.flagged().alias("flagged"),
        "tp",
        counts.positives().alias("frauds"),
        *(value.alias(name) for name, value in counts.quality().items()),
    )


def score_density(tallies: DataFrame, num_bins: int = DENSITY_BINS) -> DataFrame:
    """Compute a density histogram for each class over its own score range, including empty bins."""
    per_class = explode_rows(
        {"is_fraud": 0, "rows": col("legit")}, {"is_fraud": 1, "rows": col("frauds")}
    )
    scores = tallies.select("ml_score", per_class).filter(col("rows") > 0)
    min_score = F.min("ml_score")
    max_score = F.max("ml_score")
    padding = when(min_score == max_score, 0.5).otherwise(0.0)
    ranges = scores.groupBy("is_fraud").agg(
        (min_score - padding).alias("low"), (max_score + padding).alias("high")
    )

    low = col("low")
    score_range = col("high") - col("low")
    bin_no = least(
        floor((col("ml_score") - low) * num_bins / score_range), lit(num_bins - 1)
    )
    # Only two ranges are broadcast, and collect_list holds at most ``num_bins`` counts for each.
    histograms = (
        scores.join(broadcast(ranges), "is_fraud")
        .groupBy(*ranges.columns, bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*ranges.columns)
        .agg(
            map_from_entries(collect_list(struct("bin_no", "rows"))).alias("counts"),
            F.sum("rows").alias("class_rows"),
        )
    )

    bin_width = score_range / num_bins
    bin_start = low + col("bin_no") * bin_width
    txn_count = coalesce(try_element_at("counts", col("bin_no")), lit(0))
    all_bins = explode(sequence(lit(0), lit(num_bins - 1)))
    return histograms.withColumn("bin_no", all_bins).select(
        "is_fraud",
        "bin_no",
        bin_start.alias("bin_start"),
        (bin_start + bin_width).alias("bin_end"),
        txn_count.alias("txn_count"),
        try_divide(txn_count, col("class_rows") * bin_width).alias("density"),
    )


def _confusion_counts_by_case(
    tallies: DataFrame, case_col: str, predictions: dict[object, Column]
) -> DataFrame:
    """Compute one row of confusion counts per entry in ``predictions``, in a single aggregation."""

    def sum_flagged(class_count: Column) -> Column:
        return array(
            *(
                F.sum(when(is_flagged, class_count))
                for is_flagged in predictions.values()
            )
        )

    sums = tallies.agg(
        lit(list(predictions)).alias(case_col),
        sum_flagged(col("frauds")).alias("tp"),
        sum_flagged(col("legit")).alias("fp"),
        *class_totals(),
    )
    cases = sums.select(inline(arrays_zip(case_col, "tp", "fp")), "frauds", "legit")
    fn = col("frauds") - col("tp")
    tn = col("legit") - col("fp")
    filled = cases.fillna(0, ["tp", "fp"])
    return filled.select(case_col, "tp", "fp", fn.alias("fn"), tn.alias("tn"))


def _best_first() -> list[Column]:
    return [desc("f1_score"), asc("threshold")]
