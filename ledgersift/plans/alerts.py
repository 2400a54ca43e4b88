"""Analyst queries on the alert table."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.jobs import dashboards
from ledgersift.operators import alert_lists, alert_summaries
from ledgersift.plans.inputs import read_table
from ledgersift.sources.storage import new_scratch_path

EXAMPLE_SEARCH = alert_lists.SearchCriteria(
    id_pattern="TXN_[0-9]*[0-4]$", min_score=0.5, types=("TRANSFER", "CASH_OUT")
)


def alert_table_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the alert overview dashboard and return its headline metrics."""
    output_dir = new_scratch_path(spark, "alert-overview")
    snapshot = dashboards.refresh_alert_overview(
        _read_alerts(spark, data_dir), output_dir
    )
    return snapshot.read("headline").drop("rule_alerts")


def dedup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate alerts, keeping the first stored row of each and its number of copies."""
    return alert_lists.deduplicate_alerts(_read_alerts(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 5000 alerts with all columns."""
    return alert_lists.recent(_read_alerts(spark, data_dir))


def latest_alerts_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 alerts, formatted for display."""
    return alert_lists.format_for_display(_read_alerts(spark, data_dir))


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores of the latest 300 alerts as a time series."""
    return alert_lists.score_trend(_read_alerts(spark, data_dir))


def search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 alerts matching a search by ID pattern, score and type."""
    return alert_lists.search_results(_read_alerts(spark, data_dir), EXAMPLE_SEARCH)


def search_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the amounts of all alerts matching a search by ID pattern, score and type."""
    return alert_summaries.amount_stats(
        EXAMPLE_SEARCH.matches(_read_alerts(spark, data_dir))
    )


def alert_detail_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details of the latest alert for each transaction ID."""
    return alert_lists.detail_by_id(_read_alerts(spark, data_dir))


def alert_type_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transaction types available as search filters."""
    return _read_alerts(spark, data_dir).select("txn_type").distinct()


def score_histogram_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by severity in score bins of width 0.05."""
    return alert_summaries.score_histogram(_read_alerts(spark, data_dir))


def flagged_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model-flagged alerts by severity and score bin, sizing bins to the score range."""
    flagged_df = alert_lists.filter_model_flagged(_read_alerts(spark, data_dir))
    return alert_summaries.score_histogram(
        flagged_df, alert_summaries.choose_bin_count(flagged_df)
    )


def alerts_by_type_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by transaction type and severity."""
    return alert_summaries.counts_by_type(_read_alerts(spark, data_dir))


def alerts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed frauds and model-flagged alerts per minute."""
    return alert_summaries.minute_series(_read_alerts(spark, data_dir))


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_alerts")
