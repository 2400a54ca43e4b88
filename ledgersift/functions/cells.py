"""CSV line splitting for files whose schema is known only from their own header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_QUOTED_FIELD_PATTERN = r'(?s)^"(.*?)"?\z'


def split_cells(line: Column) -> Column:
    """Split a CSV line into fields. Double-quoted fields may contain commas and doubled quotes."""
    cells = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_extract(cell, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)
