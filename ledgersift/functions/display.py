"""Locale-independent display formatting with half-up rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    format_number,
    format_string,
    lit,
    upper,
    when,
)

from ledgersift.functions.numbers import round_half_up, nan_to_null

MISSING = "N/A"


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string columns and literals, returning null if any column is null."""
    return concat(*map(lit, parts))


def fill_missing(text: Column) -> Column:
    """Replace null with 'N/A'."""
    return coalesce(text, lit(MISSING))


def money(amount: Column, decimals: int = 2) -> Column:
    """Format an amount as currency, e.g. '$1,234.50' or '$-80.00'."""
    formatted = format_number(round_half_up(nan_to_null(amount), decimals), decimals)
    return fill_missing(concat_text("$", formatted))


def format_decimal(value: Column, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` decimal places (at most six)."""
    # Formatting via a decimal cast is several times faster, but overflows for the largest doubles.
    text = value.try_cast(f"decimal(38, {decimals})").cast("string")
    fallback = format_string(f"%.{decimals}f", value)
    return when(nan_to_null(value).isNotNull(), coalesce(text, fallback)).otherwise(
        MISSING
    )


def percent(share: Column, decimals: int = 1) -> Column:
    """Format a fraction as a percentage, e.g. '69.8%'."""
    text = concat_text(format_decimal(share * 100, decimals), "%")
    return when(nan_to_null(share).isNotNull(), text).otherwise(MISSING)


def capitals(text: Column) -> Column:
    """Uppercase using locale-independent Unicode rules; plain ``upper`` follows a Turkish locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def format_flag(
    flag: Column, true_label: str = "Yes", false_label: str = "No"
) -> Column:
    """Map a 1/0 flag to its label, or 'N/A' for any other value."""
    return when(flag == 1, true_label).when(flag == 0, false_label).otherwise(MISSING)


def format_risk_sentence(feature: Column, contribution: Column) -> Column:
    """Format a contribution as a sentence, e.g. 'amount decreases fraud risk by 0.0310'."""
    magnitude = format_decimal(F.abs(contribution), 4)
    return concat_text(
        feature, " ", _risk_direction(contribution), " fraud risk by ", magnitude
    )


def format_risk_bullet(feature: Column, contribution: Column) -> Column:
    """A list item like '  - amount: -0.0310 (decreases fraud risk)'."""
    value = concat_text(
        when(contribution < 0, "-").otherwise("+"),
        format_decimal(F.abs(contribution), 4),
    )
    return concat_text(
        "  - ",
        feature,
        ": ",
        value,
        " (",
        _risk_direction(contribution),
        " fraud risk)",
    )


def _risk_direction(contribution: Column) -> Column:
    return when(contribution > 0, "increases").otherwise("decreases")
