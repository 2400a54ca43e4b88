"""Helpers built on generator expressions, which produce rows and are limited to one per select."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def with_column_no_pushdown(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters reference it.

    Predicate pushdown inlines a projected expression into the filter, which would repeat
    expensive parsing for every reference. The optimizer does not push through a generator.
    """
    return df.withColumn(col_name, expr).withColumn(col_name, explode(array(col_name)))


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Explode each input row into ``rows``, which map the same names to columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))
