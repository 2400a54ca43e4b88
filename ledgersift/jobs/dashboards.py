"""Dashboard refresh jobs. Each publishes all its panels atomically as a new output version.

A DataFrame's input files are listed when it is created, so all panels in a refresh use the same
snapshot of the data, even while a stream is appending to it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from ledgersift.functions.risk import clean_severity
from ledgersift.operators import alert_files, alert_lists, alert_summaries, merchants
from ledgersift.session import cached
from ledgersift.sources.outputs import OutputVersion, publish
from ledgersift.sources.storage import temporary_copy


def refresh_alert_overview(alerts: DataFrame, output_dir: str) -> OutputVersion:
    """Refresh the analyst overview from the alert table."""
    with _build_overview_panels(alerts) as panels:
        return publish(panels, output_dir)


def refresh_file_overview(files: DataFrame, output_dir: str) -> OutputVersion:
    """Refresh the analyst overview from CSV alert files, parsing and deduplicating them once."""
    return refresh_line_overview(alert_files.alert_lines(files), output_dir)


def refresh_line_overview(lines: DataFrame, output_dir: str) -> OutputVersion:
    """Refresh the analyst overview from already parsed CSV alert lines."""
    deduped_df = alert_files.cast_to_table_schema(alert_files.deduplicate_lines(lines))
    # A line's position in the input files is the tiebreaker, like the ID in the alert table.
    keyed_df = deduped_df.withColumn("alert_id", struct(*alert_files.PLACE)).drop(
        *alert_files.PLACE
    )
    cleaned_df = keyed_df.withColumn("severity", clean_severity())
    with temporary_copy(cleaned_df, "alert-lines") as alerts, _build_overview_panels(
        alerts
    ) as panels:
        return publish(
            {**panels, "score_trend": alert_lists.score_trend(alerts)}, output_dir
        )


def refresh_merchant_monitor(
    alerts: DataFrame, output_dir: str, as_of: datetime | None = None
) -> OutputVersion:
    """Refresh the merchant alert monitor, excluding alerts without a parseable timestamp."""
    # Timestamp parsing is the expensive step, so cache the result for all panels.
    with cached(
        merchants.with_event_time(alerts).drop("txn_time", "file_name")
    ) as timestamped_df:
        panels = {
            "per_minute": merchants.alerts_per_minute(timestamped_df),
            "headline": merchants.monitor_metrics(timestamped_df, as_of),
            "latest_alerts": merchants.recent_alerts(timestamped_df),
            "top_groups": merchants.top_merchants_and_locations(timestamped_df),
        }
        return publish(panels, output_dir)


@contextmanager
def _build_overview_panels(alerts: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Yield the latest alerts plus the metric and chart panels, which share one aggregation."""
    with cached(alert_summaries.aggregate_overview(alerts)) as aggregates:
        latest_alerts = alert_lists.format_for_display(alerts)
        yield {
            **alert_summaries.build_overview_panels(aggregates),
            "latest_alerts": latest_alerts,
        }
