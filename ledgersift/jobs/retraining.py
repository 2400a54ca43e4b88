"""Retraining after a 'retrain' verdict. A new forest is promoted if it beats the current model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from ledgersift.functions.risk import STREAM_THRESHOLD
from ledgersift.models import serving
from ledgersift.models.config import write_config
from ledgersift.models.encoding import FeatureEncoding
from ledgersift.models.forest_training import ForestParams, fit_forest
from ledgersift.operators import curves, labels, metrics, sampling
from ledgersift.operators.ordering import last_per_key
from ledgersift.reporting import log, report
from ledgersift.schema import FEATURE_COLUMNS, TRANSACTION_KEY_COLUMNS, NUMERIC_COLUMNS
from ledgersift.sources import storage


def retrain(
    labelled_df: DataFrame,
    alerts: DataFrame,
    holdout_df: DataFrame,
    model_dir: str,
    seed: int = sampling.SEED,
    shape: ForestParams = ForestParams(),
) -> DataFrame:
    """Train a forest on labelled history and confirmed alerts, and evaluate it on a holdout set.

    The forest is saved as the next candidate version and promoted if it improves ROC AUC; see
    ``models.serving``. Alerts are deduplicated, keeping the latest labelled record.

    Returns:
        Every usable row by ``source`` and ``source_id``, with ``is_fraud``, its ``split``, the
        ``stored_score`` and ``new_score`` of the two models, and ``promoted``.
    """
    spark = labelled_df.sparkSession
    confirmed_alerts = _filter_valid_rows(
        alerts.withColumnRenamed("is_fraud_true", "is_fraud")
    )
    latest_alerts = last_per_key(
        confirmed_alerts, TRANSACTION_KEY_COLUMNS, [col("alert_id")]
    )
    combined_df = _select_training_rows("labelled", labelled_df, "row_id").union(
        _select_training_rows("alert", latest_alerts, "alert_id")
    )
    test_df = _select_training_rows("holdout", holdout_df, "holdout_id").withColumn(
        "split", lit("test")
    )
    current_model = serving.load_model(spark, model_dir)

    with (
        storage.temporary_copy(combined_df, "known-labels") as staged_df,
        storage.StagingDirectory(
            spark, storage.get_next_version_path(spark, model_dir)
        ) as staging,
    ):
        split_df = sampling.with_undersampling(staged_df, seed=seed)
        with storage.temporary_copy(
            split_df.filter("split = 'train'"), "training-rows"
        ) as train_df:
            counts_per_source = labels.class_counts(
                train_df.select("row_id.source", "is_fraud"), "source"
            )
            report({"Training rows": counts_per_source})
            fitted_forest = fit_forest(
                train_df, FeatureEncoding.learn(train_df), shape, seed, by_cells=True
            )
        candidate_model = fitted_forest.save_and_load(staging.path)

        scored_df = current_model.score(split_df.union(test_df)).withColumnRenamed(
            "ml_score", "stored_score"
        )
        scored_df = candidate_model.score(scored_df).withColumnRenamed(
            "ml_score", "new_score"
        )
        result_df = scored_df.select(
            "row_id.*", "is_fraud", "split", "stored_score", "new_score"
        )
        result_df = storage.materialise(result_df, "retraining-scores")
        current_auc, candidate_auc = (
            _compute_test_auc(result_df, score_column)
            for score_column in ("stored_score", "new_score")
        )
        promoted = (
            None not in (current_auc, candidate_auc) and candidate_auc > current_auc
        )
        write_config(
            spark,
            staging.path,
            STREAM_THRESHOLD,
            promoted=promoted,
            test_roc_auc=candidate_auc,
        )
        staging.publish()
    log.info(
        "Test ROC AUC went from %s to %s; promoted: %s",
        current_auc,
        candidate_auc,
        promoted,
    )
    return result_df.withColumn("promoted", lit(promoted))


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return labels.labelled_rows(df).dropna(subset=NUMERIC_COLUMNS)


def _select_training_rows(source: str, df: DataFrame, id_column: str) -> DataFrame:
    row_id = struct(lit(source).alias("source"), col(id_column).alias("source_id"))
    return _filter_valid_rows(df).select(
        row_id.alias("row_id"), *FEATURE_COLUMNS, "is_fraud"
    )


def _compute_test_auc(scored_df: DataFrame, score_column: str) -> float | None:
    score_counts = metrics.to_tallies(scored_df.filter("split = 'test'"), score_column)
    report(
        {
            f"Test rows by {score_column}": metrics.binary_metrics(
                score_counts, [STREAM_THRESHOLD]
            )
        }
    )
    return curves.areas(curves.ranking(score_counts)).first().roc_auc
