"""Job progress reports, sent to the ``ledgersift`` logger at INFO level."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from ledgersift.session import run_concurrently
from ledgersift.sources import storage

log = logging.getLogger("ledgersift")

MAX_PREVIEW_ROWS = 50


def report(summaries: Mapping[str, DataFrame]) -> None:
    """Compute summaries concurrently and log each under its title."""
    spark = next(iter(summaries.values())).sparkSession
    tables = run_concurrently(
        spark, [partial(as_table, summary) for summary in summaries.values()]
    )
    for title, table in zip(summaries, tables):
        log.info("%s\n%s", title, table)


def write_and_log_listing(title: str, df: DataFrame, path: str) -> DataFrame:
    """Save a potentially large result, log a preview and its path, and return the saved data."""
    saved_df = storage.save(df, path)
    log.info("%s (all in %s)\n%s", title, path, as_table(saved_df))
    return saved_df


def as_table(summary: DataFrame, shown: int = MAX_PREVIEW_ROWS) -> str:
    """Format a summary as an aligned text table, truncated to the first ``shown`` rows."""
    rows = summary.take(shown + 1)
    cells = [
        summary.columns,
        *([_format_value(value) for value in row] for row in rows[:shown]),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = [
        "  ".join(cell.rjust(width) for cell, width in zip(row, widths))
        for row in cells
    ]
    if len(rows) > shown:
        lines.append("...")
    return "\n".join(lines)


def _format_value(value: object) -> str:
    return f"{value:.4f}" if isinstance(value, float) else str(value)
