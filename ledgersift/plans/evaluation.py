"""Queries that evaluate the stored model, or a candidate model from its holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.jobs import evaluation
from ledgersift.operators import curves, metrics, score_bins
from ledgersift.plans.inputs import read_table
from ledgersift.sources.storage import new_scratch_path


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored model, publish the data for every chart, and return the summary."""
    labelled_df = read_table(spark, data_dir, "labelled_transactions")
    snapshot = evaluation.evaluate_model(
        labelled_df, data_dir, new_scratch_path(spark, "evaluation")
    )
    return snapshot.read("summary")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at the tuned threshold."""
    return metrics.confusion_matrix(_tallies(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, accuracy and error rates at the three thresholds in use."""
    return metrics.binary_metrics(_tallies(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class at the tuned threshold, with averages."""
    return metrics.classification_report(_tallies(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at thresholds from 0.10 to 0.95, marking the best F1."""
    return metrics.threshold_sweep(_tallies(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the threshold by F1 and store it as a model configuration."""
    return evaluation.tune_threshold(
        _tallies(spark, data_dir), new_scratch_path(spark, "model")
    )


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model-only, rules-only and hybrid detection strategies."""
    scored_df = read_table(spark, data_dir, "holdout_scores")
    return metrics.strategy_comparison(metrics.to_tallies_with_rules(scored_df))


def score_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score distributions of fraudulent and legitimate transactions."""
    return metrics.score_density(_tallies(spark, data_dir))


def auc_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision."""
    return curves.areas(curves.ranking(_tallies(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the ROC curve, marking those needed for plotting."""
    return curves.roc_points(curves.ranking(_tallies(spark, data_dir)))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the precision-recall curve."""
    return curves.precision_recall_points(curves.ranking(_tallies(spark, data_dir)))


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC and precision-recall points closest to the tuned threshold."""
    return curves.operating_points(_tallies(spark, data_dir))


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision to within 0.5% without sorting the scores."""
    return score_bins.estimate_areas(_tallies(spark, data_dir)).drop("prevalence")


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the ROC curve to a few hundred exact points, with an error of at most 0.01."""
    return score_bins.downsample_roc_points(_tallies(spark, data_dir))


def _tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.to_tallies(read_table(spark, data_dir, "holdout_scores"))
