"""Parse alert CSV files with varying schemas, given as rows of ``file_name`` and ``file_text``.

Spark's CSV reader maps fields by position, so it cannot read a directory whose files order or name
their columns differently. This module parses each file using its own header, and a malformed file
or line does not affect the others. A file may also arrive in chunks that each repeat its header;
each chunk's ``line_offset`` is then added to its line numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_position,
    col,
    get,
    lit,
    lower,
    octet_length,
    posexplode,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from ledgersift.functions.cells import split_cells
from ledgersift.functions.generators import with_column_no_pushdown
from ledgersift.functions.numbers import finite_or_null, parse_number, whole_number
from ledgersift.functions.times import to_epoch_seconds, parse_time
from ledgersift.operators.ordering import first_per_key
from ledgersift.schema import (
    ALERT,
    TRANSACTION_KEY_COLUMNS,
    INT,
    SHOP_ALERT,
    TEXT,
    get_wire_name,
)
from ledgersift.session import get_min_parallelism

MIN_FILE_BYTES = 10
LARGE_FILE_BYTES = 1 << 20

PLACE = ("file_name", "line_no")


def alert_lines(files: DataFrame) -> DataFrame:
    """Parse lines with as many fields as their header into typed alerts with ``PLACE`` columns.

    Columns are matched case-insensitively on the part of their name after the last '/'. Missing
    columns, empty fields and values invalid for their numeric type become null. The header is
    line 0, and files whose header has no ``transaction_id`` are skipped.
    """
    return _parse_typed_lines(files, ALERT, required=["transaction_id"])


def shop_alert_lines(files: DataFrame) -> DataFrame:
    """Parse shop-payment alert files like ``alert_lines``, also requiring a ``merchant`` column."""
    return _parse_typed_lines(
        files, SHOP_ALERT, required=["transaction_id", "merchant"]
    )


def summarize_files(files: DataFrame) -> DataFrame:
    """Return each file's size, status, and counts of valid and malformed lines."""
    body = F.filter(_split_lines(), lambda line, line_no: (line_no > 0) & (line != ""))
    is_chunked = "line_offset" in files.columns
    size = col("file_size") if is_chunked else octet_length("file_text").cast("long")
    valid_count = F.size(
        F.filter("body", lambda line: F.size(split_cells(line)) == F.size("header"))
    )
    file_stats = files.withColumns({"header": _header(), "body": body}).select(
        "file_name",
        size.alias("size_bytes"),
        array_contains("header", "transaction_id").alias("has_header"),
        F.size("body").alias("lines"),
        valid_count.alias("good"),
    )
    if is_chunked:
        per_file = file_stats.groupBy("file_name", "size_bytes", "has_header")
        file_stats = per_file.agg(
            F.sum("lines").alias("lines"), F.sum("good").alias("good")
        )
    status = (
        when(col("size_bytes").isNull(), "unreadable")
        .when(col("size_bytes") < MIN_FILE_BYTES, "tiny")
        .when(~col("has_header"), "no_header")
        .when(col("lines") == 0, "header_only")
        .otherwise("ok")
    )

    def count_if_loadable(line_count: Column) -> Column:
        return when(col("status") == "ok", line_count).otherwise(0).cast("long")

    return file_stats.withColumn("status", status).select(
        "file_name",
        "size_bytes",
        "status",
        count_if_loadable(col("good")).alias("good_lines"),
        count_if_loadable(col("lines") - col("good")).alias("bad_lines"),
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate on transaction id and time, keeping the first by file name and line number."""
    return first_per_key(lines, TRANSACTION_KEY_COLUMNS, [col(name) for name in PLACE])


def cast_to_table_schema(lines: DataFrame) -> DataFrame:
    """Cast lines to the alert table's types: time to epoch seconds and label to an integer."""
    return lines.withColumns(
        {
            "txn_time": to_epoch_seconds(parse_time(col("txn_time"))),
            "is_fraud_true": whole_number(col("is_fraud_true")),
        }
    )


def filter_new_lines(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate lines already cast to the table schema and drop transactions in ``existing``.

    Existing keys go through ``deduplicate_lines`` with null ``PLACE`` columns, so they sort first.
    One shuffle thus covers both deduplication and the anti-join, keys match null-safely, and a
    transaction's duplicates are not all collected in one task. Only existing rows in the lines'
    time range or with a null time are read. ``lines`` is read twice, so it should be materialized.
    """
    txn_time = col("txn_time")
    earliest, latest = lines.agg(F.min(txn_time), F.max(txn_time)).first()
    existing_keys = existing.filter(
        txn_time.isNull() | txn_time.between(earliest, latest)
    ).select(*TRANSACTION_KEY_COLUMNS)
    combined = lines.unionByName(existing_keys, allowMissingColumns=True)
    return deduplicate_lines(combined).filter(col("line_no").isNotNull())


def _parse_typed_lines(
    files: DataFrame, schema: StructType, required: Sequence[str]
) -> DataFrame:
    text_columns = [field.name for field in schema if field.dataType == TEXT]
    numeric_columns = [field.name for field in schema if field.dataType != TEXT]
    layout = {
        "width": F.size("header"),
        "texts": _places(text_columns),
        "numbers": _places(numeric_columns),
    }

    # Parse small files without a shuffle; repartition the lines of large files across all tasks.
    size = octet_length("file_text")
    small_file_lines = _extract_data_lines(
        files.filter(size.between(MIN_FILE_BYTES, LARGE_FILE_BYTES)), required, layout
    )
    large_file_lines = _extract_data_lines(
        files.filter(size > LARGE_FILE_BYTES), required, layout
    )
    lines = small_file_lines.union(
        large_file_lines.repartition(get_min_parallelism(files.sparkSession), *PLACE)
    )

    tokenized = with_column_no_pushdown(lines, "cells", split_cells(col("line")))
    parsed = tokenized.filter(F.size("cells") == col("width")).withColumns(
        {
            "texts": transform("texts", lambda idx: get("cells", idx)),
            "numbers": transform(
                "numbers", lambda idx: parse_number(get("cells", idx))
            ),
        }
    )

    def to_typed_column(field: StructField) -> Column:
        if field.dataType == TEXT:
            text = col("texts")[text_columns.index(field.name)]
            return when(text != "", text)
        number = col("numbers")[numeric_columns.index(field.name)]
        return whole_number(number) if field.dataType == INT else finite_or_null(number)

    return parsed.select(
        *PLACE, *(to_typed_column(field).alias(field.name) for field in schema)
    )


def _extract_data_lines(
    files: DataFrame, required: Sequence[str], layout: dict[str, Column]
) -> DataFrame:
    """Extract data lines and header-derived ``layout`` from files with the ``required`` columns."""
    offset = col("line_offset") if "line_offset" in files.columns else lit(0)
    numbered_lines = posexplode(_split_lines()).alias("place", "line")
    return (
        with_column_no_pushdown(files, "header", _header())
        .filter(array_min(_places(required)) >= 0)
        .withColumns(layout)
        .select("file_name", *layout, offset.alias("offset"), numbered_lines)
        .filter((col("place") > 0) & (col("line") != ""))
        .select(
            "file_name",
            *layout,
            (col("offset") + col("place")).alias("line_no"),
            "line"
        )
    )


def _normalized_text() -> Column:
    return replace("file_text", lit("\r\n"), lit("\n"))


def _split_lines() -> Column:
    return split(_normalized_text(), "\n")


def _header() -> Column:
    cells = split_cells(lower(substring_index(_normalized_text(), "\n", 1)))
    return transform(cells, lambda cell: substring_index(cell, "/", -1))


def _places(columns: Sequence[str]) -> Column:
    """Return each column's zero-based index in the header, or -1 if it is missing."""
    names = lit([get_wire_name(column).lower() for column in columns])
    return transform(names, lambda name: array_position("header", name).cast("int") - 1)
