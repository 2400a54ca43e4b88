"""Commands to maintain and search the alert store and refresh its dashboards."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.jobs import dashboards, ingestion, monitoring
from ledgersift.operators import alert_lists, alert_summaries, merchants
from ledgersift.operators.latency import hourly_latency
from ledgersift.reporting import as_table
from ledgersift.sources import tables
from ledgersift.sources.tables import Table, read_dataset


def init_store(
    spark: SparkSession,
    store: str,
    *,
    alerts_from: str | None = None,
    explanations_from: str | None = None,
) -> None:
    """Create the 'alerts', 'performance' and 'explanations' tables in STORE if they do not exist.

    A new table can be initialized from existing Parquet data, which it reads in place.
    """
    tables.init_store(spark, store, alerts=alerts_from, explanations=explanations_from)


def migrate(spark: SparkSession, folder: str, store: str) -> None:
    """Load a directory of CSV alert files into the STORE/alerts table, skipping duplicates."""
    ingestion.migrate_folder(spark, folder, store)


def compact(spark: SparkSession, table: str) -> None:
    """Compact a table's recent writes into sorted files and list the superseded directories."""
    target_table = Table(spark, table)
    target_table.compact(drop_replaced=True)
    print("\n".join(target_table.superseded_folders()))


def performance(spark: SparkSession, alerts: str, *, table: str | None = None) -> None:
    """Print live model performance metrics; with --table, also record them by hour and day."""
    alerts_df = read_dataset(spark, alerts)
    print(monitoring.format_performance_summary(alerts_df))
    if table:
        monitoring.record_performance(
            alerts_df, Table.ensure(spark, table, tables.PERFORMANCE)
        )


def show_latency(spark: SparkSession, alerts: str, *, hours: int = 24) -> None:
    """Show the latency from transaction to stored alert for the most recent hours."""
    latency_df = hourly_latency(read_dataset(spark, alerts))
    print(as_table(latency_df.orderBy("hour_start", ascending=False), hours))


def show_latest_alerts(
    spark: SparkSession, table: str, *, limit: int = alert_lists.DISPLAY_ROWS
) -> None:
    """Show the latest alerts in an alert table, scanning only the most recent days."""
    print(
        as_table(
            alert_lists.format_for_display(
                Table(spark, table).read_newest(limit), limit
            ),
            limit,
        )
    )


def search(
    spark: SparkSession,
    alerts: str,
    *,
    id_pattern: str = "",
    min_score: float = 0.0,
    types: str = "",
    limit: int = alert_lists.SEARCH_ROWS,
) -> None:
    """Show the latest matching alerts and amount stats for all matches; --types is comma-separated."""
    alerts_df = read_dataset(spark, alerts)
    criteria = alert_lists.SearchCriteria(
        id_pattern, min_score, types.split(",") if types else ()
    )
    print(as_table(alert_lists.search_results(alerts_df, criteria, limit), limit))
    _show_metrics(alert_summaries.amount_stats(criteria.matches(alerts_df)))


def show_alert(spark: SparkSession, alerts: str, transaction_id: str) -> None:
    """Show the latest alert for a transaction id."""
    details_df = alert_lists.detail_by_id(read_dataset(spark, alerts))
    print(as_table(details_df.filter(details_df.transaction_id == transaction_id)))


def refresh_overview(
    spark: SparkSession, alerts: str, output: str, *, csv: bool = False
) -> None:
    """Publish the analyst overview dashboard from the alert table or a CSV directory."""
    if csv:
        lines_df = ingestion.read_alert_folder(spark, alerts)
        snapshot = dashboards.refresh_line_overview(lines_df, output)
    else:
        snapshot = dashboards.refresh_alert_overview(
            read_dataset(spark, alerts), output
        )
    _show_metrics(snapshot.read("headline"))


def refresh_merchant_monitor(
    spark: SparkSession,
    alerts: str,
    output: str,
    *,
    csv: bool = False,
    last_files: int = 0,
) -> None:
    """Publish the merchant alert dashboard from a table or CSV directory, or only its last files."""
    if csv:
        alerts_df = ingestion.read_shop_alert_folder(spark, alerts, last_files)
    else:
        alerts_df = spark.read.parquet(alerts)
        alerts_df = (
            merchants.filter_last_files(alerts_df, last_files)
            if last_files
            else alerts_df
        )
    _show_metrics(
        dashboards.refresh_merchant_monitor(alerts_df, output).read("headline")
    )


def _show_metrics(metrics_df: DataFrame) -> None:
    print(as_table(alert_summaries.for_display(metrics_df)))
