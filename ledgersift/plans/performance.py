"""Queries that monitor model performance against labels and measure alert latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgersift.functions.times import epoch_to_timestamp
from ledgersift.jobs import monitoring
from ledgersift.operators import latency, performance
from ledgersift.plans.inputs import read_table
from ledgersift.sources.storage import new_scratch_path
from ledgersift.sources.tables import PERFORMANCE, Table


def live_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model metrics over all labelled alerts and report whether retraining is needed."""
    return performance.live_performance(read_table(spark, data_dir, "fraud_alerts"))


def windowed_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily metrics to the performance table and return them."""
    table = Table.ensure(spark, new_scratch_path(spark, "performance"), PERFORMANCE)
    monitoring.record_performance(read_table(spark, data_dir, "fraud_alerts"), table)
    return table.read().select(*PERFORMANCE.key, *performance.METRIC_COLUMNS)


def rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model metrics and the verdict over a one-hour window sliding every five minutes."""
    alerts_df = read_table(spark, data_dir, "fraud_alerts")
    return performance.rolling_performance(
        alerts_df, epoch_to_timestamp(col("txn_time"))
    )


def alert_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly latency percentiles and the number of alerts stored within five seconds."""
    return latency.hourly_latency(read_table(spark, data_dir, "fraud_alerts"))
