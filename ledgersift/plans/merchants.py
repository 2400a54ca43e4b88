"""Queries on merchant payments and their alerts."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.jobs import dashboards
from ledgersift.operators import labels, merchants, sampling
from ledgersift.plans.inputs import read_table
from ledgersift.reporting import report
from ledgersift.sources.storage import new_scratch_path


def merchant_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived payments with the placeholder label replaced by a rule-based label."""
    labelled_df = merchants.with_rule_label(_read_payments(spark, data_dir))
    report({"Rule labels": labels.label_distribution(labelled_df)})
    return labelled_df


def merchant_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic train/test split of archived payments, approximately 80/20."""
    split_df = sampling.random_split(_read_payments(spark, data_dir))
    return split_df.select(
        "transaction_id", "amount", "device_type", "merchant", "txn_time", "split"
    )


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top ten merchants by payment count, with error within 0.1% of all payments."""
    return merchants.busiest_merchants(_read_payments(spark, data_dir))


def merchant_alert_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the merchant alert dashboard and return its headline metrics."""
    alerts_df = read_table(spark, data_dir, "merchant_alerts")
    snapshot = dashboards.refresh_merchant_monitor(
        alerts_df, new_scratch_path(spark, "merchant-monitor")
    )
    return snapshot.read("headline")


def merchant_alert_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the alerts from the last 80 files in file name order."""
    tail_df = merchants.filter_last_files(
        read_table(spark, data_dir, "merchant_alerts")
    )
    return merchants.with_event_time(tail_df).select(
        "file_name",
        "transaction_id",
        "user_id",
        "amount",
        "txn_location",
        "device_type",
        "merchant",
        "event_time",
        "rule_score",
    )


def recent_merchant_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60 merchant alerts."""
    return merchants.recent_alerts(_read_alerts_with_event_time(spark, data_dir))


def merchant_alerts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merchant alerts per minute, filling gaps with zero."""
    return merchants.alerts_per_minute(_read_alerts_with_event_time(spark, data_dir))


def top_merchants_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants and top ten locations by alert count."""
    return merchants.top_merchants_and_locations(
        _read_alerts_with_event_time(spark, data_dir)
    )


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchant_transactions").drop("file_name")


def _read_alerts_with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchants.with_event_time(read_table(spark, data_dir, "merchant_alerts"))
