"""Model training queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.jobs import retraining, training
from ledgersift.models import serving
from ledgersift.models.config import read_threshold
from ledgersift.models.forest import Forest, read_node_table
from ledgersift.models.forest_training import rank_feature_importances
from ledgersift.models.logistic import LogisticModel
from ledgersift.operators.decisions import Policy
from ledgersift.operators.performance import live_performance
from ledgersift.plans.inputs import read_table, stream_table
from ledgersift.reporting import report
from ledgersift.schema import SCORE_LOG
from ledgersift.sources.storage import new_scratch_path
from ledgersift.sources.tables import ALERTS, Table
from ledgersift.streaming import scoring
from ledgersift.streaming.runs import StreamRunner


def train_fraud_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune and save the fraud forest, and return predictions for all valid rows."""
    labelled = read_table(spark, data_dir, "labelled_transactions")
    return training.train_forest(labelled, new_scratch_path(spark, "model"))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and rank its features by importance, flagging the top quartile."""
    model = training.fit_undersampled_forest(
        read_table(spark, data_dir, "labelled_transactions")
    )
    return rank_feature_importances(model.inputs())


def train_deploy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest, deploy it to the scoring stream and evaluate its predictions."""
    base_dir = new_scratch_path(spark, "deployment")
    model_path = f"{base_dir}/model"
    scores_path = f"{base_dir}/scores"
    training.train_for_deployment(
        read_table(spark, data_dir, "labelled_transactions"), model_path
    )
    scoring.log_scores(
        stream_table(spark, data_dir, "txn_messages"),
        Forest(spark, model_path),
        scores_path,
        StreamRunner(f"{base_dir}/checkpoint", interval=None),
        Policy(model_threshold=read_threshold(spark, model_path)),
    ).awaitTermination()
    scored = spark.read.schema(SCORE_LOG).parquet(scores_path)
    report({"The new model on labelled messages": live_performance(scored)})
    return scored


def train_balanced_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-balanced logistic baseline and evaluate it on a 20% holdout set."""
    return training.train_logistic_baseline(
        read_table(spark, data_dir, "labelled_transactions")
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline on all valid rows and return its coefficients."""
    return training.fit_logistic_coefficients(
        read_table(spark, data_dir, "labelled_transactions")
    )


def train_merchant_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a logistic regression on the rule-based labels of shop payments."""
    return training.train_merchant_classifier(
        read_table(spark, data_dir, "merchant_transactions")
    )


def publish_deep_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the fraud forest until its leaves are pure, save it, and list its nodes for audit."""
    model_path = new_scratch_path(spark, "deep-model")
    training.train_deep_trees(
        read_table(spark, data_dir, "labelled_transactions"), model_path
    )
    return read_node_table(spark, model_path)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on history and confirmed alerts, and promote the new forest if it performs better."""
    serving_dir = new_scratch_path(spark, "models")
    serving.init_serving_folder(spark, serving_dir, data_dir)
    tables = ("labelled_transactions", "fraud_alerts", "holdout_scores")
    return retraining.retrain(
        *(read_table(spark, data_dir, name) for name in tables), serving_dir
    )


def deploy_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic baseline, use it for streaming alerts, and log each decision."""
    base_dir = new_scratch_path(spark, "deployment")
    labelled = read_table(spark, data_dir, "labelled_transactions")
    training.train_baseline_for_deployment(labelled, f"{base_dir}/model")
    model = serving.load_model(spark, f"{base_dir}/model")
    messages = stream_table(spark, data_dir, "txn_messages")
    alerts_table = Table.ensure(spark, f"{base_dir}/alerts", ALERTS)
    runner = StreamRunner(f"{base_dir}/checkpoint", interval=None)
    scoring.alerts_to_table(messages, model, alerts_table, runner).awaitTermination()
    return _read_stream_log(scoring.alert_reasons(messages, model), base_dir)


def flag_shop_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the shop classifier, write flagged payments to CSV, and log predictions."""
    base_dir = new_scratch_path(spark, "shop-deployment")
    payments = read_table(spark, data_dir, "merchant_transactions")
    training.train_merchant_classifier_for_deployment(payments, f"{base_dir}/model")
    model = LogisticModel.load(spark, f"{base_dir}/model")
    messages = stream_table(spark, data_dir, "txn_messages")
    runner = StreamRunner(f"{base_dir}/checkpoint", interval=None)
    scoring.shop_alerts_to_csv(
        messages, model, f"{base_dir}/alerts", runner
    ).awaitTermination()
    predictions = scoring.shop_predictions(messages, model).select(
        "message_id",
        "amount",
        "device_type",
        "merchant",
        "rule_label",
        "probability",
        "predicted",
    )
    return _read_stream_log(predictions, base_dir)


def _read_stream_log(stream: DataFrame, base_dir: str) -> DataFrame:
    runner = StreamRunner(f"{base_dir}/log-checkpoint", interval=None)
    runner.to_files(stream, f"{base_dir}/log").awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{base_dir}/log")
