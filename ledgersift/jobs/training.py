"""Training jobs: split the data, fit a model and report metrics on the test set."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgersift.functions.risk import DEFAULT_THRESHOLD, STREAM_THRESHOLD
from ledgersift.jobs.evaluation import tune_threshold
from ledgersift.models.config import write_config
from ledgersift.models.encoding import FeatureEncoding, ScalingParams
from ledgersift.models.forest_training import (
    FULL_DEPTH_PARAMS,
    FittedForest,
    ForestParams,
    fit_forest,
)
from ledgersift.models.logistic import LogisticModel, fit_logistic
from ledgersift.operators import curves, labels, metrics, sampling
from ledgersift.operators.merchants import with_rule_label
from ledgersift.operators.sampling import SEED
from ledgersift.reporting import report
from ledgersift.schema import FEATURE_COLUMNS, NUMERIC_COLUMNS
from ledgersift.session import cached
from ledgersift.sources.frames import create_small_df
from ledgersift.sources.storage import StagingDirectory, materialise, temporary_copy

MERCHANT_MAX_ITERATIONS = 1000
MERCHANT_CATEGORICAL_COLUMNS = ("device_type", "merchant")


def train_forest(
    labelled_df: DataFrame,
    model_dir: str,
    seed: int = SEED,
    shape: ForestParams = ForestParams(),
) -> DataFrame:
    """Train and save the fraud forest on undersampled rows, tuning its threshold on a 20% holdout.

    ``model_dir`` is written atomically and must not already exist. Returns every usable row's
    ``split``, its ``probability`` from the saved model, the ``threshold`` and ``predicted``.
    """
    split_df = sampling.undersampled_split(
        labels.filter_usable_rows(labelled_df), seed=seed
    )
    with StagingDirectory(labelled_df.sparkSession, model_dir) as staging:
        # Fitting makes several passes, so materialise the small training split first.
        with temporary_copy(
            _filter_split(split_df, "train"), "training-rows"
        ) as train_df:
            fitted_forest = fit_forest(
                train_df, FeatureEncoding.learn(train_df), shape, seed
            )
        model = fitted_forest.save_and_load(staging.path)
        test_counts = metrics.aggregate_by_score(
            metrics.to_tallies(model.score(_filter_split(split_df, "test")))
        )
        # A forest of n trees has only n + 1 possible scores, so one partition is enough.
        test_counts = materialise(test_counts, "tallies").coalesce(1)
        threshold = tune_threshold(test_counts, staging.path).first().threshold
        staging.publish()
    report(
        {
            "Test ROC AUC": curves.areas(curves.ranking(test_counts, cuts=[])),
            "Threshold scan": metrics.threshold_sweep(
                test_counts, metrics.TUNING_THRESHOLDS
            ),
            f"Test rows at {threshold}": metrics.classification_report(
                test_counts, threshold
            ),
        }
    )
    return model.score(split_df).select(
        "row_id",
        "is_fraud",
        "split",
        col("ml_score").alias("probability"),
        lit(threshold).alias("threshold"),
        (col("ml_score") >= threshold).cast("int").alias("predicted"),
    )


def fit_undersampled_forest(
    labelled_df: DataFrame,
    seed: int = SEED,
    shape: ForestParams = ForestParams(),
    scaled: bool = True,
) -> FittedForest:
    """Fit a forest on all usable fraud rows and five legitimate rows per fraud, with no holdout.

    If ``scaled`` is false, split thresholds are in the features' original units.
    """
    usable_df = labels.filter_usable_rows(labelled_df)
    encoding = FeatureEncoding.learn(usable_df)
    if not scaled:
        encoding = replace(
            encoding, scales=dict.fromkeys(NUMERIC_COLUMNS, ScalingParams(0.0, 1.0))
        )
    with temporary_copy(
        sampling.undersample(usable_df, seed=seed), "training-rows"
    ) as train_df:
        return fit_forest(train_df, encoding, shape, seed)


def train_for_deployment(
    labelled_df: DataFrame,
    model_dir: str,
    threshold: float = STREAM_THRESHOLD,
    seed: int = SEED,
    shape: ForestParams = ForestParams(),
    scaled: bool = True,
) -> None:
    """Run ``fit_undersampled_forest`` and atomically save the model with the given threshold."""
    with StagingDirectory(labelled_df.sparkSession, model_dir) as staging:
        fit_undersampled_forest(labelled_df, seed, shape, scaled).save(staging.path)
        write_config(labelled_df.sparkSession, staging.path, threshold)
        staging.publish()


def train_deep_trees(labelled_df: DataFrame, model_dir: str, seed: int = SEED) -> None:
    """Train and save a full-depth forest with pure leaves and unscaled split thresholds."""
    train_for_deployment(
        labelled_df, model_dir, seed=seed, shape=FULL_DEPTH_PARAMS, scaled=False
    )


def train_logistic_baseline(
    labelled_df: DataFrame, seed: int = SEED, model_dir: str | None = None
) -> DataFrame:
    """Fit a class-balanced logistic regression on 80% of the usable rows and score all of them."""
    split_df = sampling.stratified_split(
        labels.filter_usable_rows(labelled_df), seed=seed
    )
    with cached(_filter_split(split_df, "train")) as train_df:
        model = fit_logistic(train_df, FeatureEncoding.learn(train_df))
    if model_dir:
        _save_model(labelled_df.sparkSession, model, model_dir, DEFAULT_THRESHOLD)
    predictions = materialise(
        model.predict(split_df).drop(*FEATURE_COLUMNS), "predictions"
    )
    test_counts = metrics.to_tallies(
        _filter_split(predictions, "test"), score="probability"
    )
    report(
        {
            "Classes": labels.class_counts(predictions),
            "Test rows": metrics.classification_report(test_counts, DEFAULT_THRESHOLD),
            "Test ROC AUC": curves.areas(curves.ranking(test_counts)),
        }
    )
    return predictions


def train_baseline_for_deployment(
    labelled_df: DataFrame, model_dir: str, threshold: float = STREAM_THRESHOLD
) -> None:
    """Fit and save a class-balanced logistic model on all usable rows. Requires both classes."""
    with cached(labels.filter_usable_rows(labelled_df)) as train_df:
        labels.require_both_classes(labels.class_sizes(train_df))
        model = fit_logistic(train_df, FeatureEncoding.learn(train_df))
    _save_model(labelled_df.sparkSession, model, model_dir, threshold)


def fit_logistic_coefficients(labelled_df: DataFrame) -> DataFrame:
    """Fit class-balanced logistic coefficients on all usable rows; empty if a class is missing."""
    coefficient_rows = []
    with cached(labels.filter_usable_rows(labelled_df)) as train_df:
        if len(labels.class_sizes(train_df)) == 2:
            model = fit_logistic(train_df, FeatureEncoding.learn(train_df))
            coefficient_rows = [
                (*term, model.objective) for term in model.terms().items()
            ]
    schema = "term string, coefficient double, objective double"
    return create_small_df(labelled_df.sparkSession, coefficient_rows, schema)


def train_merchant_classifier(
    payments: DataFrame, seed: int = SEED, model_dir: str | None = None
) -> DataFrame:
    """Fit a logistic model to the rule labels of 80% of the payments and score both splits."""
    split_df = sampling.exact_split(_apply_rule_labels(payments), seed=seed)
    model = _fit_to_rule_labels(_filter_split(split_df, "train"))
    if model_dir:
        _save_model(payments.sparkSession, model, model_dir, DEFAULT_THRESHOLD)
    predictions = model.predict(split_df)
    test_counts = metrics.to_tallies(
        _filter_split(predictions, "test"), "probability", "rule_label"
    )
    report(
        {
            "Rule labels": labels.label_distribution(split_df, "rule_label"),
            "Test rows": metrics.classification_report(test_counts, DEFAULT_THRESHOLD),
        }
    )
    return predictions


def train_merchant_classifier_for_deployment(
    payments: DataFrame, model_dir: str
) -> None:
    """Fit a logistic model to the rule labels of all payments with an amount, and save it."""
    with cached(_apply_rule_labels(payments).drop("transaction_id")) as train_df:
        model = _fit_to_rule_labels(train_df)
    _save_model(payments.sparkSession, model, model_dir, DEFAULT_THRESHOLD)


def _apply_rule_labels(payments: DataFrame) -> DataFrame:
    features_df = payments.select(
        "transaction_id", "amount", *MERCHANT_CATEGORICAL_COLUMNS
    )
    return with_rule_label(features_df.dropna(subset="amount"), "rule_label")


def _fit_to_rule_labels(train_df: DataFrame) -> LogisticModel:
    # Robust scaling leaves the amount coefficient barely regularised, giving a sharp decision boundary.
    encoding = FeatureEncoding.learn(
        train_df, MERCHANT_CATEGORICAL_COLUMNS, ["amount"], robust=True
    )
    return fit_logistic(
        train_df,
        encoding,
        "rule_label",
        balanced=False,
        max_iterations=MERCHANT_MAX_ITERATIONS,
    )


def _save_model(
    spark: SparkSession, model: LogisticModel, model_dir: str, threshold: float
) -> None:
    with StagingDirectory(spark, model_dir) as staging:
        model.save(spark, staging.path, threshold)
        staging.publish()


def _filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(col("split") == split_name)
