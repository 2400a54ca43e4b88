"""Commands to train, evaluate and apply models."""

from pyspark.sql import SparkSession

from ledgersift.jobs import answering, evaluation, retraining, training
from ledgersift.models.config import read_threshold
from ledgersift.models.forest_training import ForestParams
from ledgersift.models.serving import get_active_model_path, load_forest, load_model
from ledgersift.operators import decisions
from ledgersift.operators.sampling import SEED
from ledgersift.reporting import as_table
from ledgersift.sources.payment_archive import scan_payments
from ledgersift.sources.tables import read_dataset


def train_forest(
    spark: SparkSession,
    labelled: str,
    model: str,
    *,
    seed: int = SEED,
    trees: int = ForestParams.trees,
    max_depth: int = ForestParams.max_depth,
) -> None:
    """Train the random forest fraud model, tune its threshold and save it to a new directory."""
    training.train_forest(
        spark.read.parquet(labelled), model, seed, ForestParams(trees, max_depth)
    )


def train_deep_trees(
    spark: SparkSession, labelled: str, model: str, *, seed: int = SEED
) -> None:
    """Train the random forest until its leaves are pure, and save it to a new directory."""
    training.train_deep_trees(spark.read.parquet(labelled), model, seed)


def retrain(
    spark: SparkSession,
    labelled: str,
    alerts: str,
    holdout: str,
    model: str,
    *,
    seed: int = SEED,
) -> None:
    """Retrain a forest on history and confirmed alerts; promote it in MODEL if it performs better."""
    input_dfs = (read_dataset(spark, path) for path in (labelled, alerts, holdout))
    retraining.retrain(*input_dfs, model, seed)
    print(f"In service: {get_active_model_path(spark, model)}")


def train_baseline(
    spark: SparkSession,
    labelled: str,
    output: str,
    *,
    seed: int = SEED,
    model: str | None = None,
) -> None:
    """Train and test the logistic baseline and write predictions; --model also saves the model."""
    predictions_df = training.train_logistic_baseline(
        spark.read.parquet(labelled), seed, model
    )
    predictions_df.write.parquet(output)


def deploy_baseline(spark: SparkSession, labelled: str, model: str) -> None:
    """Fit the logistic baseline on all labelled rows and save it to a new directory."""
    training.train_baseline_for_deployment(spark.read.parquet(labelled), model)


def train_merchant_classifier(
    spark: SparkSession,
    archive: str,
    output: str,
    *,
    seed: int = SEED,
    model: str | None = None,
) -> None:
    """Train and test the merchant classifier and write predictions; --model also saves the model."""
    predictions_df = training.train_merchant_classifier(
        scan_payments(spark, archive), seed, model
    )
    predictions_df.write.parquet(output)


def deploy_merchant_classifier(spark: SparkSession, archive: str, model: str) -> None:
    """Fit the merchant classifier on rule labels for all payments and save it to a new directory."""
    training.train_merchant_classifier_for_deployment(
        scan_payments(spark, archive), model
    )


def evaluate(
    spark: SparkSession,
    labelled: str,
    model: str,
    output: str,
    *,
    threshold: float | None = None,
) -> None:
    """Evaluate a model, by default at its saved threshold, and publish summary and chart data."""
    snapshot = evaluation.evaluate_model(
        spark.read.parquet(labelled), model, output, threshold
    )
    print(as_table(snapshot.read("summary")))


def score(spark: SparkSession, transactions: str, model: str, output: str) -> None:
    """Add the model score, predicted class and risk level to every transaction in a table."""
    transactions_df = read_dataset(spark, transactions)
    decisions.classify(transactions_df, load_model(spark, model)).write.parquet(output)


def score_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    *,
    threshold: float | None = None,
) -> None:
    """Score single and batch requests into OUTPUT/answers; write rejections to OUTPUT/rejected."""
    responses_df = answering.score_requests(
        spark.read.parquet(requests),
        load_forest(spark, model),
        f"{output}/rejected",
        (
            read_threshold(spark, get_active_model_path(spark, model))
            if threshold is None
            else threshold
        ),
    )
    responses_df.write.parquet(f"{output}/answers")
