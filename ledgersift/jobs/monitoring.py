"""Performance monitoring for the deployed model, based on labelled alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersift.functions.times import epoch_to_timestamp
from ledgersift.operators import performance
from ledgersift.reporting import log
from ledgersift.sources.tables import Table


def record_performance(
    alerts: DataFrame,
    table: Table,
    window_sizes: Sequence[int] = (performance.HOUR, performance.DAY),
) -> None:
    """Upsert metrics for each window size into the performance table, replacing matching windows."""
    window_metrics = performance.windowed_performance(
        alerts, epoch_to_timestamp(col("txn_time")), window_sizes
    )
    log.info(
        "Recorded %d windows in %s", table.write(window_metrics).row_count, table.path
    )


def format_performance_summary(decisions: DataFrame) -> str:
    """Format the live performance metrics and verdict as text, one per line."""
    metrics_row = performance.format_as_percentages(
        performance.live_performance(decisions)
    ).first()
    if metrics_row is None:
        return "There are no confirmed labels yet."
    return "\n".join(f"{name}: {value}" for name, value in metrics_row.asDict().items())
