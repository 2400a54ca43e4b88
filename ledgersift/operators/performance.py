"""Classification metrics for live predictions (``is_fraud_ml``) against labels (``is_fraud_true``).

Only rows where both columns are 0 or 1 are counted. Note that an alert table contains only
flagged transactions, so its predicted negatives are those flagged by a rule but not by the model.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from ledgersift.functions.confusion import ConfusionMatrix, verdict
from ledgersift.functions.display import percent
from ledgersift.functions.times import add_minutes, window_start

HOUR, DAY = 60, 1440

# Maps each confusion matrix cell to its (prediction, label) pair.
_CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (1, 0),
    "true_negatives": (0, 0),
    "false_negatives": (0, 1),
}
_RATIO_COLUMNS = ("precision_value", "recall_value", "f1_score", "accuracy")

METRIC_COLUMNS = ("total_predictions", *_CONFUSION_CELLS, *_RATIO_COLUMNS)


def live_performance(predictions_df: DataFrame) -> DataFrame:
    """Return one row of metrics, rounded to four decimals, and a verdict; empty without labels."""
    labelled_df = predictions_df.filter(col("is_fraud_true").isNotNull())
    counts_df = labelled_df.agg(count("*").alias("labelled"), *_confusion_aggregates())
    metrics_df = _with_metrics(counts_df.filter(col("labelled") > 0))
    rounded_df = metrics_df.withColumns(
        {name: F.round(name, 4) for name in _RATIO_COLUMNS}
    )
    return rounded_df.withColumn("verdict", verdict())


def format_as_percentages(metrics_df: DataFrame) -> DataFrame:
    """Format the ratio columns as percentages."""
    return metrics_df.withColumns({name: percent(col(name)) for name in _RATIO_COLUMNS})


def performance_per_window(
    predictions_df: DataFrame, event_time: Column, window_minutes: int = HOUR
) -> DataFrame:
    """Compute metrics per tumbling window. Uses a single aggregation, so it supports streaming."""
    counts_df = _count_per_window(
        predictions_df, event_time, window_minutes
    ).withColumnRenamed("slot", "window_start")
    windows_df = counts_df.withColumn("window_minutes", lit(window_minutes))
    return _with_metrics(windows_df, "window_minutes", "window_start")


def windowed_performance(
    predictions_df: DataFrame,
    event_time: Column,
    window_sizes: Sequence[int] = (HOUR, DAY),
) -> DataFrame:
    """Compute metrics for several tumbling window sizes (in minutes), counting rows only once."""
    counts_df = _count_per_window(predictions_df, event_time, gcd(*window_sizes))
    exploded_df = counts_df.withColumn(
        "window_minutes", explode(lit(sorted(set(window_sizes))))
    )
    windows_df = exploded_df.withColumn(
        "window_start", window_start(col("slot"), col("window_minutes"))
    )
    return _aggregate_metrics(windows_df, "window_minutes", "window_start")


def rolling_performance(
    predictions_df: DataFrame,
    event_time: Column,
    window_minutes: int = HOUR,
    slide_minutes: int = 5,
) -> DataFrame:
    """Compute metrics and a verdict for sliding windows ending at multiples of ``slide_minutes``.

    Rows are pre-aggregated per slide interval, so only the counts are replicated across windows.
    """
    if window_minutes % slide_minutes:
        raise ValueError(
            f"a window of {window_minutes} minutes is no multiple of its step, {slide_minutes}"
        )
    counts_df = _count_per_window(predictions_df, event_time, slide_minutes)
    offsets = explode(
        sequence(lit(slide_minutes), lit(window_minutes), lit(slide_minutes))
    )
    window_end = add_minutes(col("slot"), col("ahead"))
    windows_df = counts_df.withColumn("ahead", offsets).withColumn(
        "window_end", window_end
    )
    return _aggregate_metrics(windows_df, "window_end").withColumn("verdict", verdict())


def _confusion_aggregates() -> list[Column]:
    predicted = col("is_fraud_ml")
    actual = col("is_fraud_true")
    return [
        count_if((predicted == prediction) & (actual == label)).alias(name)
        for name, (prediction, label) in _CONFUSION_CELLS.items()
    ]


def _count_per_window(
    predictions_df: DataFrame, event_time: Column, window_minutes: int
) -> DataFrame:
    is_valid = (
        col("is_fraud_ml").isin(0, 1)
        & col("is_fraud_true").isin(0, 1)
        & event_time.isNotNull()
    )
    time_bucket = window_start(event_time, window_minutes).alias("slot")
    return (
        predictions_df.filter(is_valid)
        .groupBy(time_bucket)
        .agg(*_confusion_aggregates())
    )


def _aggregate_metrics(counts_df: DataFrame, *key_cols: str) -> DataFrame:
    totals_df = counts_df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in _CONFUSION_CELLS)
    )
    return _with_metrics(totals_df, *key_cols)


def _with_metrics(counts_df: DataFrame, *key_cols: str) -> DataFrame:
    matrix = ConfusionMatrix.of_columns(
        tp="true_positives",
        fp="false_positives",
        fn="false_negatives",
        tn="true_negatives",
    )
    metric_exprs = {
        "total_predictions": matrix.total(),
        "accuracy": matrix.accuracy(),
        **matrix.quality(),
    }
    return counts_df.withColumns(metric_exprs).select(*key_cols, *METRIC_COLUMNS)
