"""Streaming jobs that upsert into keyed tables.

None uses a watermark: their state is one row per minute, hour or severity, so arbitrarily late
data still updates the correct group. Rows are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgersift.functions.generators import with_column_no_pushdown
from ledgersift.functions.times import parse_time
from ledgersift.jobs.explaining import get_cache_changes
from ledgersift.models.scoring import Model
from ledgersift.operators import alert_summaries
from ledgersift.operators.decisions import Policy
from ledgersift.operators.performance import HOUR, performance_per_window
from ledgersift.sources.tables import Table
from ledgersift.streaming.runs import StreamRunner
from ledgersift.streaming.scoring import model_decisions

# A year has about half a million minutes, so a few state partitions are enough.
MINUTE_STATE_PARTITIONS = 4


def roll_up_minutes(
    alerts: DataFrame, table: Table, run: StreamRunner
) -> StreamingQuery:
    """Maintain per-minute counts of alerts, confirmed frauds and model flags."""
    rollup_df = alert_summaries.minute_rollup(alerts)
    return run.with_small_state(MINUTE_STATE_PARTITIONS).to_table(rollup_df, table)


def track_severities(
    alerts: DataFrame, table: Table, run: StreamRunner
) -> StreamingQuery:
    """Maintain alert KPIs per severity."""
    return run.with_small_state(1).to_table(
        alert_summaries.figures_by_severity(alerts), table
    )


def track_performance(
    messages: DataFrame,
    model: Model,
    table: Table,
    run: StreamRunner,
    policy: Policy = Policy(),
    window_minutes: int = HOUR,
) -> StreamingQuery:
    """Maintain model metrics per window, over all labelled messages rather than only alerts."""
    decisions_df = model_decisions(messages, model, policy)
    events_df = with_column_no_pushdown(
        decisions_df, "event_time", parse_time(col("txn_time"))
    )
    metrics_df = performance_per_window(events_df, col("event_time"), window_minutes)
    return run.with_small_state(1).to_table(metrics_df, table)


def merge_explanations(
    updates: DataFrame, cache: Table, run: StreamRunner
) -> StreamingQuery:
    """Upsert explanations into the cache; late or duplicate updates never overwrite newer ones."""
    return run.to_table(
        updates, cache, prepare=lambda batch_df: get_cache_changes(cache, batch_df)
    )
