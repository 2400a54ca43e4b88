"""Helpers for applying vectorized Arrow functions to columns in blocks of bounded size."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from ledgersift.llm.arrays import iter_blocks

# Intermediate arrays are tens of times larger than the input text and should fit in the CPU cache.
BLOCK_BYTES = 1 << 18


def clean_text(column: str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing invalid bytes with U+FFFD and nulls with ``""``."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def blockwise_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on whole rows, up to ``block_bytes`` at a time."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_blocks(batch, block_bytes))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(run, return_type).asNondeterministic()


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of rows. It may return any number of output rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(func, iter_blocks(batch, block_bytes))

    return df.mapInArrow(run, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in fields}).drop(
        temp_col
    )
