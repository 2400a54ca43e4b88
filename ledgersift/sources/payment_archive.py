"""Readers for the shop payment archive, a directory of Parquet files with an evolving schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count
from pyspark.sql.types import StructField, StructType

from ledgersift.operators.skew import salted_left_join
from ledgersift.schema import ARCHIVED_PAYMENT, get_wire_name


def scan_payments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all payments in a directory, each with its source ``file_name``.

    Columns are matched by their table or wire name, and are null if missing from a file. The
    explicit schema avoids reading Parquet footers for schema merging. If the directory is
    partitioned by ``file_name``, the partition value takes precedence over the physical file name.
    """
    aliased_fields = [
        field for field in ARCHIVED_PAYMENT if get_wire_name(field.name) != field.name
    ]
    wire_fields = [
        StructField(get_wire_name(field.name), field.dataType)
        for field in aliased_fields
    ]
    raw_df = spark.read.schema(StructType([*ARCHIVED_PAYMENT, *wire_fields])).parquet(
        archive_dir
    )
    columns = {
        field.name: coalesce(field.name, get_wire_name(field.name))
        for field in aliased_fields
    }
    columns["file_name"] = coalesce("file_name", "_metadata.file_name")
    return raw_df.withColumns(columns).select(*ARCHIVED_PAYMENT.names)


def read_payments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read payments with ``scan_payments`` and add ``file_rows``, the count per ``file_name``."""
    payments = scan_payments(spark, archive_dir).select("*", "_metadata.row_index")
    row_counts = payments.groupBy("file_name").agg(count("*").alias("file_rows"))
    return salted_left_join(payments, row_counts, "file_name", col("row_index")).drop(
        "row_index"
    )


def list_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recursively list the ``path`` and ``size_bytes`` of all data files without opening them."""
    files = spark.read.format("binaryFile").load(
        archive_dir, recursiveFileLookup="true"
    )
    return files.select("path", col("length").alias("size_bytes"))
