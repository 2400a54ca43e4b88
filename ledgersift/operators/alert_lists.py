"""Search and list individual alerts.

"Newest" always means ordered by transaction time descending, with nulls last and ties going to
the alert that was stored first.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    isnan,
    lit,
    lower,
)

from ledgersift.functions.display import capitals, format_flag, money
from ledgersift.functions.risk import clean_severity, score_or_null, normalize_severity
from ledgersift.functions.times import from_epoch_seconds
from ledgersift.operators.ordering import first_per_key, ranked_top_rows, top_rows
from ledgersift.schema import ALERT, TRANSACTION_KEY_COLUMNS

RECENT_ROWS = 5000
DISPLAY_ROWS = 100
TREND_ROWS = 300
SEARCH_ROWS = 200
CANDIDATE_ROWS = 100


@dataclass(frozen=True)
class SearchCriteria:
    """Filters for an analyst's alert search. A criterion that is empty or 0 is ignored.

    Attributes:
        id_pattern: Case-insensitive regular expression matched anywhere in the transaction id.
        min_score: Minimum model score, inclusive.
        types: Transaction types to include, exactly as stored.
    """

    id_pattern: str = ""
    min_score: float = 0.0
    types: Collection[str] = ()

    def matches(self, alerts: DataFrame) -> DataFrame:
        """Return the alerts that meet all criteria."""
        if self.types:
            alerts = alerts.filter(col("txn_type").isin(*self.types))
        if self.min_score:
            # Unlike a comparison with score_or_null(), this predicate is pushed down to Parquet.
            alerts = alerts.filter(
                (col("ml_score") >= self.min_score) & ~isnan("ml_score")
            )
        if self.id_pattern:
            alerts = alerts.filter(
                col("transaction_id").rlike(f"(?iu){self.id_pattern}")
            )
        return alerts


def filter_model_flagged(alerts: DataFrame) -> DataFrame:
    """Return the alerts flagged by the model, regardless of the rule flag."""
    return alerts.filter(col("is_fraud_ml") == 1)


def newest(alerts: DataFrame, limit: int) -> DataFrame:
    """Return the newest alerts with a 1-based ``row_no`` and ``event_time``; NaN scores become null.

    A first pass over the time column finds the cutoff time. That filter is pushed down to the
    Parquet reader, which then skips the other columns of nearly all row groups.
    """
    txn_time = col("txn_time")
    latest_times = top_rows(
        alerts.select(txn_time), [txn_time.desc_nulls_last()], limit
    )
    non_null_count, cutoff = latest_times.agg(count(txn_time), F.min(txn_time)).first()
    candidates = (
        alerts.filter(txn_time >= cutoff) if non_null_count == limit else alerts
    )
    return ranked_top_rows(candidates, _newest_first(), limit).withColumns(
        {"ml_score": score_or_null(), "event_time": from_epoch_seconds(txn_time)}
    )


def get_latest_per_id(alerts: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the newest alert per transaction id. Senders reuse ids, so the key can be skewed."""
    txn_time = col("txn_time")
    alerts_with_id = alerts.filter(col("transaction_id").isNotNull())
    order = [txn_time.isNull(), -txn_time, col("alert_id")]
    return first_per_key(alerts_with_id, ["transaction_id"], order, count_as)


def recent(alerts: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the newest alerts with all their fields."""
    return newest(alerts, limit).select("row_no", "alert_id", *ALERT.names)


def format_for_display(alerts: DataFrame, limit: int = DISPLAY_ROWS) -> DataFrame:
    """Return the newest alerts with human-readable column names and values."""
    return newest(alerts, limit).select(
        "row_no",
        "transaction_id",
        "event_time",
        col("txn_type").alias("transaction_type"),
        money(col("amount")).alias("amount_text"),
        col("ml_score").alias("fraud_score"),
        coalesce(capitals(col("severity")), lit("UNKNOWN")).alias("risk_level"),
        format_flag(col("is_fraud_ml")).alias("ai_flagged"),
        format_flag(col("rule_flag")).alias("rule_triggered"),
        format_flag(col("is_fraud_final")).alias("fraud_alert"),
        format_flag(col("is_fraud_true")).alias("confirmed_fraud"),
    )


def score_trend(alerts: DataFrame, limit: int = TREND_ROWS) -> DataFrame:
    """Return the scores of the newest alerts with a non-null transaction time."""
    latest_alerts = newest(alerts.filter(col("txn_time").isNotNull()), limit)
    columns = [
        "row_no",
        "alert_id",
        "event_time",
        "transaction_id",
        "txn_type",
        "amount",
        "ml_score",
    ]
    return latest_alerts.select(*columns, clean_severity().alias("severity"))


def search_results(
    alerts: DataFrame, criteria: SearchCriteria, limit: int = SEARCH_ROWS
) -> DataFrame:
    """Return the newest matching alerts, with the total number of matches in ``match_count``."""
    matches = criteria.matches(alerts)
    return newest(matches, limit).select(
        "row_no",
        "alert_id",
        "transaction_id",
        "event_time",
        "txn_type",
        "amount",
        "ml_score",
        normalize_severity().alias("severity"),
        "is_fraud_ml",
        "is_fraud_true",
        matches.agg(count("*")).scalar().alias("match_count"),
    )


def detail_by_id(alerts: DataFrame) -> DataFrame:
    """Return the detail view for each transaction id. Id filters are pushed down to the scan."""
    details = alerts.select(
        "transaction_id",
        "alert_id",
        "txn_time",
        "txn_type",
        "amount",
        score_or_null().alias("ml_score"),
        normalize_severity().alias("severity"),
        format_flag(col("is_fraud_true"), "FRAUD", "LEGIT").alias("ground_truth"),
    )
    return get_latest_per_id(details, count_as="alerts_with_id")


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the first stored alert per transaction, with its occurrence count in ``copies``."""
    cleaned = alerts.withColumn("ml_score", score_or_null()).select(
        "alert_id", *ALERT.names
    )
    return first_per_key(
        cleaned, TRANSACTION_KEY_COLUMNS, [col("alert_id")], count_as="copies"
    )


def explanation_candidates(alerts: DataFrame, limit: int = CANDIDATE_ROWS) -> DataFrame:
    """Select candidate alerts for explanation under each of three policies.

    'model_or_critical' selects all model-flagged or critical alerts, falling back to the oldest.
    'model_or_severe' also includes high severity, and 'model_only' ignores severity; both select
    their newest matches, falling back to the newest alerts overall if nothing matches.
    """
    is_flagged = col("is_fraud_ml") == 1
    is_critical = lower("severity") == "critical"
    is_high = lower("severity") == "high"
    oldest_first = [asc_nulls_first("txn_time"), desc("alert_id")]

    def apply_policy(
        policy: str, condition: Column, apply_limit: bool, fallback_order: list[Column]
    ) -> DataFrame:
        matches = alerts.filter(condition)
        is_fallback = matches.isEmpty()
        if is_fallback:
            selected = top_rows(alerts, fallback_order, limit)
        else:
            selected = (
                top_rows(matches, _newest_first(), limit) if apply_limit else matches
            )
        return selected.select(
            lit(policy).alias("policy"),
            "alert_id",
            *TRANSACTION_KEY_COLUMNS,
            lit(is_fallback).alias("is_fallback"),
        )

    candidates = [
        apply_policy(
            "model_or_critical",
            is_flagged | is_critical,
            apply_limit=False,
            fallback_order=oldest_first,
        ),
        apply_policy(
            "model_or_severe",
            is_flagged | is_critical | is_high,
            apply_limit=True,
            fallback_order=_newest_first(),
        ),
        apply_policy(
            "model_only", is_flagged, apply_limit=True, fallback_order=_newest_first()
        ),
    ]
    return reduce(DataFrame.union, candidates)


def _newest_first() -> list[Column]:
    return [desc_nulls_last("txn_time"), asc("alert_id")]
