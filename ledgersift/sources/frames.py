"""Convert between small Python collections and DataFrames readable without a Python worker."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], columns: StructType | str
) -> DataFrame:
    """Create a DataFrame with a known row count, so the optimizer can prune joins if it's empty."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def iter_bounded_rows(
    df: DataFrame, max_rows: int, entity_name: str
) -> Iterator[tuple]:
    """Collect a model table as tuples. Raise ValueError if it is empty or exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if not 0 < table.num_rows <= max_rows:
        raise ValueError(f"a model must have between 1 and {max_rows} {entity_name}")
    return zip(*table.to_pydict().values())
