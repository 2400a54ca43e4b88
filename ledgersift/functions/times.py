"""Time arithmetic and conversions between strings, epoch seconds and timestamps.

All functions have microsecond precision and are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    rpad,
    substr,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from ledgersift.schema import TIME

_DATE_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)
_ISO_WITH_OFFSET = _DATE_TIME_PATTERN + r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_ISO_WITHOUT_OFFSET = _DATE_TIME_PATTERN + r"\z"
_EPOCH_PATTERN = r"^[0-9]{1,10}(\.[0-9]+)?\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def is_epoch_string(text: Column) -> Column:
    """Return whether a string is epoch seconds: up to ten digits and an optional fraction."""
    return text.rlike(_EPOCH_PATTERN)


def parse_time(text: Column) -> Column:
    """Parse an epoch-seconds or ISO-8601 string as a timestamp, or null if invalid.

    ISO strings without an offset are treated as UTC. Sub-microsecond digits are truncated.
    """
    seconds = substring_index(text, ".", 1)
    fraction = rpad(substr(text, octet_length(seconds) + 2), 6, "0")
    epoch_timestamp = timestamp_micros(concat(seconds, fraction).try_cast("long"))
    return (
        when(is_epoch_string(text), epoch_timestamp)
        .when(text.rlike(_ISO_WITH_OFFSET), text.try_cast(TIME))
        .when(text.rlike(_ISO_WITHOUT_OFFSET), concat(text, lit("Z")).try_cast(TIME))
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return unix_micros(timestamp) / MICROS_PER_SECOND


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounding to the microsecond (Spark would truncate)."""
    whole_seconds = floor(seconds)
    micros = floor((seconds - whole_seconds) * MICROS_PER_SECOND + 0.5)
    return timestamp_micros(whole_seconds * MICROS_PER_SECOND + micros)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounding down to the whole second."""
    return timestamp_seconds(floor(seconds))


def window_start(timestamp: Column, minutes: int | Column = 1) -> Column:
    """Return the start of the epoch-aligned tumbling window containing a timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _minutes_to_micros(minutes)))


def add_minutes(timestamp: Column, minutes: int | Column) -> Column:
    """Add minutes to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + _minutes_to_micros(minutes))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional seconds from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def _minutes_to_micros(minutes: int | Column) -> Column:
    return lit(minutes).cast("long") * MICROS_PER_MINUTE
