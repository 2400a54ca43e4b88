"""Ingestion jobs for labelled data, the payment archive and legacy alert files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, monotonically_increasing_id
from pyspark.sql.types import StructType

from ledgersift.operators import alert_files, merchants, messages
from ledgersift.reporting import log, write_and_log_listing
from ledgersift.schema import ALERT, SHOP_ALERT
from ledgersift.sources import csv_files, payment_archive, storage
from ledgersift.sources.tables import init_store


class MigrationResult(NamedTuple):
    """The alerts inserted by a migration, with total and per-file row counts."""

    added: DataFrame
    row_count: int
    per_file: DataFrame


def ingest_labelled(
    spark: SparkSession, csv_path: str, table_path: str, multiline: bool = False
) -> DataFrame:
    """Validate the labelled CSV files, store them as a typed Parquet table and return it."""
    return storage.save(
        csv_files.read_labelled_csv(spark, csv_path, multiline), table_path
    )


def load_payment_archive(spark: SparkSession, input_dir: str) -> DataFrame:
    """Log the files in the payment archive and return their rows as one DataFrame."""
    listing_path = storage.new_scratch_path(spark, "archive-files")
    files = write_and_log_listing(
        "Archive files", payment_archive.list_files(spark, input_dir), listing_path
    )
    log.info("Found %d files in %s", files.count(), input_dir)
    return payment_archive.read_payments(spark, input_dir)


def quarantine(topic_messages: DataFrame, path: str) -> DataFrame:
    """Save and return the messages that cannot be scored, with payload and rejection reason."""
    return storage.save(messages.find_unscorable_messages(topic_messages), path)


def read_alert_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of CSV alerts from any producer, with source file and line order."""
    if csv_files.is_alert_log(spark, input_dir):
        return _read_alert_lines(spark, input_dir, ALERT)
    return alert_files.alert_lines(csv_files.read_text_files(spark, input_dir))


def read_shop_alert_folder(
    spark: SparkSession, input_dir: str, last_n_files: int = 0
) -> DataFrame:
    """Read merchant alerts like ``read_alert_folder``, optionally from only the last N files."""

    def apply_file_limit(df: DataFrame) -> DataFrame:
        return merchants.filter_last_files(df, last_n_files) if last_n_files else df

    if csv_files.is_alert_log(spark, input_dir):
        return apply_file_limit(_read_alert_lines(spark, input_dir, SHOP_ALERT))
    return alert_files.shop_alert_lines(
        apply_file_limit(csv_files.read_text_files(spark, input_dir))
    )


def migrate_folder(
    spark: SparkSession, input_dir: str, store_path: str
) -> MigrationResult:
    """Migrate a directory like ``migrate_alert_files``, reporting skipped files and lines."""
    if csv_files.is_alert_log(spark, input_dir):
        return _migrate_lines(_read_alert_lines(spark, input_dir, ALERT), store_path)
    files = csv_files.read_text_files(spark, input_dir)
    files_with_errors = alert_files.summarize_files(files).filter(
        "bad_lines > 0 OR status != 'ok'"
    )
    write_and_log_listing(
        "Skipped files and lines",
        files_with_errors,
        storage.new_scratch_path(spark, "skipped"),
    )
    return migrate_alert_files(files, store_path)


def migrate_alert_files(files: DataFrame, store_path: str) -> MigrationResult:
    """Insert alerts from CSV files into the store's alert table, skipping existing ones.

    Missing tables are created. All alerts are inserted in one atomic write, so an interrupted
    run adds nothing and is safe to retry.
    """
    return _migrate_lines(alert_files.alert_lines(files), store_path)


def _read_alert_lines(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    alerts = csv_files.read_alert_log(spark, input_dir, schema)
    line_no = monotonically_increasing_id().alias("line_no")
    return alerts.select("_metadata.file_name", line_no, *schema.names)


def _migrate_lines(lines: DataFrame, store_path: str) -> MigrationResult:
    spark = lines.sparkSession
    alert_table = init_store(spark, store_path)["alerts"]
    with (
        storage.temporary_copy(
            alert_files.cast_to_table_schema(lines), "alert-lines"
        ) as typed_df,
        storage.temporary_copy(
            alert_files.filter_new_lines(typed_df, alert_table.read()), "new"
        ) as new_alerts,
    ):
        write_result = alert_table.write(new_alerts)
        counts_per_file = write_and_log_listing(
            "Alerts migrated per file",
            new_alerts.groupBy("file_name").agg(count("*").alias("migrated")),
            storage.new_scratch_path(spark, "migrated-files"),
        )
    log.info("Migrated %d alerts in total", write_result.row_count)
    return MigrationResult(write_result.rows, write_result.row_count, counts_per_file)
