"""Queries over the legacy directory of CSV alert files."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.risk import clean_severity
from ledgersift.jobs import dashboards, ingestion
from ledgersift.operators import alert_files
from ledgersift.plans.inputs import read_table, table_path
from ledgersift.schema import ALERT
from ledgersift.sources.storage import new_scratch_path
from ledgersift.sources.tables import init_store


def read_alert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid CSV line into a typed alert, regardless of its file's schema."""
    alerts_df = alert_files.alert_lines(read_table(spark, data_dir, "alert_files"))
    return alerts_df.withColumn("severity", clean_severity())


def read_shop_alert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop-payment alerts, including the columns specific to their schema."""
    return alert_files.shop_alert_lines(read_table(spark, data_dir, "alert_files"))


def alert_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's size, load status and counts of valid and malformed lines."""
    return alert_files.summarize_files(read_table(spark, data_dir, "alert_files"))


def migrate_alert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into the alert table, skipping duplicates, and return the inserted alerts."""
    store_path = new_scratch_path(spark, "store")
    init_store(spark, store_path, alerts=table_path(data_dir, "fraud_alerts"))
    migration = ingestion.migrate_alert_files(
        read_table(spark, data_dir, "alert_files"), store_path
    )
    return migration.added.select(*ALERT.names)


def alert_files_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the overview dashboard directly from the files and return its summary metrics."""
    files_df = read_table(spark, data_dir, "alert_files")
    snapshot = dashboards.refresh_file_overview(
        files_df, new_scratch_path(spark, "file-overview")
    )
    return snapshot.read("headline").drop("total_amount")
