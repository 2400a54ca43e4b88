"""Model evaluation on held-out labelled transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from ledgersift.functions.display import format_decimal
from ledgersift.functions.generators import explode_rows
from ledgersift.models import config, forest, serving
from ledgersift.models.forest_training import rank_feature_importances
from ledgersift.operators import curves, metrics
from ledgersift.operators.labels import filter_usable_rows
from ledgersift.sources.frames import create_small_df
from ledgersift.sources.outputs import OutputVersion, publish
from ledgersift.sources.storage import temporary_copy

# Summary metrics, as mappings from display name to source column.
_AUC_METRICS = {"ROC-AUC": "roc_auc", "Average Precision (PR-AUC)": "average_precision"}
_RATIO_METRICS = {
    "Best Threshold": "threshold",
    "Accuracy": "accuracy",
    "Precision (Fraud)": "precision_value",
    "Recall (Fraud)": "recall_value",
    "F1 Score (Fraud)": "f1_score",
}
_COUNT_METRICS = {
    "True Positives": "tp",
    "False Positives": "fp",
    "False Negatives (missed)": "fn",
    "True Negatives": "tn",
}


def evaluate_model(
    labelled_df: DataFrame,
    model_dir: str,
    output_dir: str,
    threshold: float | None = None,
) -> OutputVersion:
    """Score the usable rows once, then publish summary metrics and the data for each chart.

    ``threshold`` defaults to the value saved with the model.
    """
    spark = labelled_df.sparkSession
    model_path = serving.get_active_model_path(spark, model_dir)
    usable_df = filter_usable_rows(labelled_df)
    model = serving.load_model(spark, model_path)
    threshold = (
        config.read_threshold(spark, model_path) if threshold is None else threshold
    )
    aggregated_df = metrics.aggregate_by_score(
        metrics.to_tallies_with_rules(model.score(usable_df)), "rule_fires"
    )
    with temporary_copy(aggregated_df, "tallies") as score_counts:
        boundaries, feature_tables = None, {}
        if isinstance(model, forest.Forest):
            # A forest of n trees has only n + 1 possible scores, so one partition is enough.
            score_counts, boundaries = score_counts.coalesce(1), []
            feature_tables = {
                "feature_ranking": rank_feature_importances(
                    forest.read_inputs_table(spark, model_path)
                )
            }
        with temporary_copy(
            curves.ranking(score_counts, boundaries), "ranking"
        ) as ranked_df:
            return publish(
                _build_result_tables(score_counts, ranked_df, threshold)
                | feature_tables,
                output_dir,
            )


def tune_threshold(score_counts: DataFrame, model_dir: str) -> DataFrame:
    """Save the threshold with the best F1 to the model config and return its row."""
    best_df = metrics.best_threshold(score_counts)
    row = best_df.first()
    config.write_config(score_counts.sparkSession, model_dir, row.threshold)
    return create_small_df(score_counts.sparkSession, [row], best_df.schema)


def _build_result_tables(
    score_counts: DataFrame, ranked_df: DataFrame, threshold: float
) -> dict[str, DataFrame]:
    summary = _build_summary(score_counts, ranked_df, threshold)
    return {
        "summary": summary,
        "summary.csv": _format_summary(summary),
        "class_report": metrics.classification_report(score_counts, threshold),
        "confusion_matrix": metrics.confusion_matrix(score_counts, threshold),
        "roc_curve": curves.roc_points(ranked_df),
        "precision_recall_curve": curves.precision_recall_points(ranked_df),
        "operating_points": curves.operating_points(score_counts, threshold),
        "threshold_sweep": metrics.threshold_sweep(score_counts),
        "score_density": metrics.score_density(score_counts),
        "strategies": metrics.strategy_comparison(score_counts, threshold),
    }


def _build_summary(
    score_counts: DataFrame, ranked_df: DataFrame, threshold: float
) -> DataFrame:
    """Return both AUCs and the metrics at ``threshold`` as 11 ``(metric, metric_value)`` rows."""
    auc_struct = curves.areas(ranked_df).select(struct(*_AUC_METRICS.values())).scalar()
    metrics_df = metrics.binary_metrics(score_counts, [threshold]).withColumn(
        "areas", auc_struct
    )
    metric_rows = [
        {"metric": display_name, "metric_value": col(column).cast("double")}
        for display_name, column in {
            **_AUC_METRICS,
            **_RATIO_METRICS,
            **_COUNT_METRICS,
        }.items()
    ]
    return metrics_df.select("*", "areas.*").select(explode_rows(*metric_rows))


def _format_summary(summary: DataFrame) -> DataFrame:
    value = col("metric_value")
    is_count = col("metric").isin(*_COUNT_METRICS)
    formatted_value = when(is_count, format_decimal(value, 0)).otherwise(
        format_decimal(value, 4)
    )
    return summary.select(col("metric").alias("Metric"), formatted_value.alias("Value"))
