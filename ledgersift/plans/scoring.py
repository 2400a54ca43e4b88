"""Queries that score transactions and combine scores with the business rules."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.models import forest
from ledgersift.operators import decisions, messages
from ledgersift.plans.inputs import read_table

TRIAL_THRESHOLDS = (0.3, 0.5, 0.6, 0.9)


def score_message_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for all stored messages, as the batch equivalent of the alert stream."""
    transactions = messages.transactions(read_table(spark, data_dir, "txn_messages"))
    return decisions.raise_alerts(transactions, forest.Forest(spark, data_dir))


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's probability, class and risk level for each labelled row."""
    labelled = read_table(spark, data_dir, "labelled_transactions")
    classified = decisions.classify(labelled, forest.Forest(spark, data_dir))
    return classified.select("row_id", "ml_score", "predicted", "risk_level")


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six features by contribution for each transaction."""
    labelled = read_table(spark, data_dir, "labelled_transactions")
    ranked = forest.rank_top_features(labelled, forest.read_inputs(spark, data_dir))
    return ranked.select("row_id", "feature_rank", "feature", "contribution")


def rescore_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore past alerts to show which decisions the saved model would confirm or reverse."""
    alerts = read_table(spark, data_dir, "fraud_alerts")
    return decisions.rescore(alerts, forest.Forest(spark, data_dir))


def hybrid_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive flags, anomaly score, decision and severity from holdout scores and both rules."""
    return decisions.decide(read_table(spark, data_dir, "holdout_scores")).select(
        "holdout_id",
        "is_fraud_ml",
        "high_amount_flag",
        "zero_balance_mismatch",
        "rule_flag",
        "anomaly_score",
        "is_fraud_final",
        "severity",
    )


def severity_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and fraud cases by severity at each candidate threshold."""
    scored = read_table(spark, data_dir, "holdout_scores")
    return decisions.severity_by_threshold(scored, TRIAL_THRESHOLDS)


def rule_hits_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both business rules on labelled history, grouped by transaction type."""
    return decisions.rule_hits_by_type(
        read_table(spark, data_dir, "labelled_transactions")
    )


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, total amount and fraud metrics for the five risk levels."""
    return decisions.risk_band_summary(read_table(spark, data_dir, "holdout_scores"))
