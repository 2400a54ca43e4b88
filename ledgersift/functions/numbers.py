"""Numeric parsing for dirty input, and arithmetic that never raises."""

from functools import reduce
from math import inf
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

# A plain Spark cast would also accept Java literals such as "1d" and "0x1p3".
_DECIMAL_PATTERN = r"^[ \t0-9.eE+-]++\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, so it would pass any threshold."""
    return nanvl(value, lit(None).cast("double"))


def all_not_null(*cols: Column | str) -> Column:
    """Return whether all columns are non-null."""
    return reduce(and_, map(isnotnull, cols))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < inf, value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid. '1e999' parses as infinity."""
    return when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")


def whole_number(value: Column) -> Column:
    """Cast a double to int if the cast is lossless; otherwise return null."""
    return when(value % 1 == 0, value.try_cast("int"))


def to_binary_label(value: Column) -> Column:
    """Return 0 or 1 as an int, or null for any other value."""
    return when(value == 1, 1).when(value == 0, 0)


def round_half_up(value: Column, decimals: int) -> Column:
    """Match ``round``, using its slow decimal arithmetic only for near-ties and very large values."""
    scale = 10.0**decimals
    scaled = value * scale
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero normalizes -0.0 to 0.0, matching decimal arithmetic.
    return when(use_fast_path, nearest / scale + 0.0).otherwise(
        F.round(value, decimals)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))
