"""Input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift import schema
from ledgersift.sources.storage import new_scratch_path
from ledgersift.sources.tables import TableSpec, Table, stream_dataset
from ledgersift.sources.topics import batch_limit

# Explicit schemas avoid schema inference on every query. The labelled data is deliberately omitted:
# it comes from an external source, and jobs must be able to detect missing columns.
SCHEMAS = {
    "txn_messages": schema.MESSAGE,
    "holdout_scores": schema.HOLDOUT_SCORE,
    "fraud_alerts": schema.STORED_ALERT,
    "alert_files": schema.TEXT_FILE,
    "merchant_transactions": schema.ARCHIVED_PAYMENT,
    "merchant_alerts": schema.FILED_SHOP_ALERT,
    "scoring_requests": schema.SCORING_REQUEST,
    "cached_explanations": schema.EXPLANATION,
    "explanation_updates": schema.EXPLANATION_UPDATE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming DataFrame."""
    return stream_dataset(
        spark, table_path(data_dir, name), SCHEMAS[name], **batch_limit()
    )


def scratch_table(
    spark: SparkSession, spec: TableSpec, data_dir: str, name: str
) -> Table:
    """Create a writable scratch table seeded from an input table, leaving the input unchanged."""
    return Table.ensure(
        spark, new_scratch_path(spark, name), spec, table_path(data_dir, name)
    )
