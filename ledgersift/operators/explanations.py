"""Operations on the analyst report cache, which holds one report per transaction id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from ledgersift.functions import payloads
from ledgersift.functions.display import format_risk_bullet, format_risk_sentence
from ledgersift.functions.generators import with_column_no_pushdown
from ledgersift.operators.alert_lists import filter_model_flagged, get_latest_per_id
from ledgersift.operators.ordering import last_per_key
from ledgersift.operators.skew import salted_left_join

TOP_CONTRIBUTIONS = 6
VERSION_COLUMNS = ("explanation_id", "generated_at", "update_id")


def has_report() -> Column:
    """Return whether ``explanation`` is non-null and non-empty."""
    return coalesce(col("explanation") != "", lit(False))


def with_cached_reports(alerts: DataFrame, cache: DataFrame) -> DataFrame:
    """Left join alerts to their cached reports; ``cache_hit`` marks a non-empty report."""
    reports = cache.select("transaction_id", "explanation", "generated_at")
    joined = salted_left_join(alerts, reports, "transaction_id", col("alert_id"))
    return joined.withColumn("cache_hit", has_report())


def alerts_to_report(alerts: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the latest model-flagged alert per transaction id, left joined to the cache."""
    latest_alerts = get_latest_per_id(
        filter_model_flagged(alerts), count_as="flagged_alerts"
    )
    return latest_alerts.join(cache, "transaction_id", "left")


def pending_reports(alerts: DataFrame, cache: DataFrame) -> DataFrame:
    """Return model-flagged ids whose report is missing or empty, each with the alert to explain."""
    cache_status = cache.select("transaction_id", has_report().alias("usable"))
    projected_alerts = alerts.select(
        "transaction_id", "txn_time", "alert_id", "is_fraud_ml"
    )
    latest_alerts = alerts_to_report(projected_alerts, cache_status)
    reason = when(col("usable").isNull(), "not_cached").otherwise("blank")
    return latest_alerts.filter(~coalesce("usable", lit(False))).select(
        "transaction_id", reason.alias("reason"), "flagged_alerts", "alert_id"
    )


def resolve_latest_updates(updates: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each id's latest update if newer than the cache, with the cached ``explanation_id``.

    Ties on ``generated_at`` resolve to the higher ``update_id``, with a null cached ``update_id``
    ranking lowest. Updates that have already been applied are skipped. ``cache`` only needs the
    ``VERSION_COLUMNS`` for the ids in ``updates``.
    """
    version_cols = [col("generated_at"), col("update_id")]
    valid_updates = updates.filter(col("transaction_id").isNotNull())
    latest_updates = last_per_key(valid_updates, ["transaction_id"], version_cols)
    cached_versions = cache.select(
        "transaction_id", "explanation_id", struct(*version_cols).alias("cached")
    )
    is_newer = col("cached").isNull() | (struct(*version_cols) > col("cached"))
    return (
        latest_updates.join(cached_versions, "transaction_id", "left")
        .filter(is_newer)
        .drop("cached")
    )


def with_top_contributions(
    cache: DataFrame, limit: int = TOP_CONTRIBUTIONS
) -> DataFrame:
    """Add ``contributions``: the top ``limit`` entries of the JSON object in ``shap_values``.

    Entries are structs with ``feature`` and ``contribution``, sorted by descending absolute value
    and then by name. Entries without a finite number are dropped, and malformed JSON yields null.
    """

    def to_sortable_struct(entry: Column) -> Column:
        contribution = entry["value"]
        sort_key = (-F.abs(contribution)).alias("order")
        return struct(
            sort_key, entry["key"].alias("feature"), contribution.alias("contribution")
        )

    entries = payloads.deduplicate_keys(col("_entries"))
    valid_entries = F.filter(entries, lambda entry: entry["value"].isNotNull())
    top_entries = F.slice(
        sort_array(transform(valid_entries, to_sortable_struct)), 1, limit
    )
    parsed = cache.withColumn(
        "_entries", payloads.parse_numeric_entries(col("shap_values"))
    )
    return with_column_no_pushdown(parsed, "contributions", top_entries).drop(
        "_entries"
    )


def contribution_sentences(cache: DataFrame) -> DataFrame:
    """Rank each id's top cached contributions and format them as sentences and bullet points."""
    feature = col("entry.feature")
    contribution = col("entry.contribution")
    entries = posexplode("contributions").alias("place", "entry")
    return (
        with_top_contributions(cache)
        .select("transaction_id", entries)
        .select(
            "transaction_id",
            (col("place") + 1).alias("feature_rank"),
            feature,
            contribution,
            format_risk_sentence(feature, contribution).alias("sentence"),
            format_risk_bullet(feature, contribution).alias("prompt_line"),
        )
    )
