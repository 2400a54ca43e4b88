"""Jobs that update the analyst report cache and the Shapley value table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, from_json, lit, when

from ledgersift.models import shapley
from ledgersift.models.analysts import Analyst
from ledgersift.models.forest import Forest
from ledgersift.operators import explanations, prompts
from ledgersift.operators.alert_lists import get_latest_per_id
from ledgersift.operators.skew import broadcast_if_small, ensure_min_parallelism
from ledgersift.reporting import log
from ledgersift.schema import FEATURE_COLUMNS
from ledgersift.sources import storage
from ledgersift.sources.tables import Table


def get_cache_changes(cache: Table, updates: DataFrame) -> DataFrame:
    """Return the updates to apply, reading only the cached version columns for their IDs."""
    cached_versions = cache.read_keys(updates, *explanations.VERSION_COLUMNS)
    return explanations.resolve_latest_updates(updates, cached_versions)


def upsert_reports(updates: DataFrame, cache: Table) -> DataFrame:
    """Atomically upsert reports into the cache, writing only changed rows.

    Returns the merged cache with each row's ``outcome``: 'inserted', 'updated' or 'kept'.
    """
    existing_df = cache.read()
    write_result = cache.write(get_cache_changes(cache, updates))
    log.info("Merged %d reports into %s", write_result.row_count, cache.path)
    is_new = col("explanation_id") >= write_result.first_new_id
    changed_df = write_result.rows.withColumn(
        "outcome", when(is_new, "inserted").otherwise("updated")
    )
    unchanged_df = existing_df.join(write_result.rows, "transaction_id", "left_anti")
    return changed_df.unionByName(unchanged_df.withColumn("outcome", lit("kept")))


def generate_reports(
    alerts: DataFrame, cache: Table, analyst: Analyst, forest: Forest | None = None
) -> DataFrame:
    """Generate and cache a report for each model-flagged transaction ID that lacks one.

    If ``forest`` is given, each alert's Shapley values are also added to the prompt and cached,
    using all complete alerts as the background dataset.

    Returns one row per flagged ID: the ``alert_id`` of its latest flagged alert, its report, and
    the report's ``source``: 'cache', 'generated' or 'failed'. Failures are retried on the next run.
    """
    flagged_df = storage.materialise(
        explanations.alerts_to_report(alerts, cache.read()), "report-cases"
    )
    pending_df = flagged_df.filter(~explanations.has_report())
    prompt_inputs = pending_df
    if forest is not None:
        prompt_inputs = shapley.with_shapley_json(
            ensure_min_parallelism(pending_df, "alert_id"), alerts, forest
        )
    new_reports = _generate_and_cache_reports(prompt_inputs, cache, analyst)

    output_columns = ["transaction_id", "alert_id", "explanation", "generated_at"]
    cache_hits = flagged_df.filter(explanations.has_report()).select(
        *output_columns, lit("cache").alias("source")
    )
    attempted_df = pending_df.select(*output_columns[:2]).join(
        new_reports, "transaction_id", "left"
    )
    source = when(explanations.has_report(), "generated").otherwise("failed")
    return cache_hits.union(attempted_df.select(*output_columns, source))


def explain_transactions(
    requested_df: DataFrame,
    alerts: DataFrame,
    cache: Table,
    analyst: Analyst,
    forest: Forest,
) -> DataFrame:
    """Explain the latest alert for each requested ``transaction_id``, regardless of its trigger.

    Returns one row per ID: the ``alert_id``, its Shapley values against all complete alerts as
    ``shap_<feature>``, its report, and the report's ``source``: 'cache', 'generated', 'failed' or
    'no_alert'. Only missing reports are generated and cached.
    """
    ids = requested_df.select("transaction_id").dropna().distinct()
    latest_alerts = get_latest_per_id(
        alerts.join(broadcast_if_small(ids), "transaction_id", "left_semi")
    )
    enriched_df = latest_alerts.join(
        cache.read_keys(ids, "explanation"), "transaction_id", "left"
    )
    with storage.temporary_copy(enriched_df, "chosen-alerts") as staged_df:
        shapley_df = shapley.with_shapley_json(
            ensure_min_parallelism(staged_df, "alert_id"), alerts, forest
        )
        explained_df = storage.materialise(shapley_df, "report-cases")
    new_reports = _generate_and_cache_reports(
        explained_df.filter(~explanations.has_report()), cache, analyst
    )

    source = (
        when(col("alert_id").isNull(), "no_alert")
        .when(explanations.has_report(), "cache")
        .when(col("new").isNotNull(), "generated")
        .otherwise("failed")
    )
    report = when(explanations.has_report(), col("explanation")).otherwise(col("new"))
    shap_values = from_json("shap_values", "map<string, double>")
    return (
        ids.join(explained_df, "transaction_id", "left")
        .join(
            new_reports.selectExpr("transaction_id", "explanation AS new"),
            "transaction_id",
            "left",
        )
        .select(
            "transaction_id",
            "alert_id",
            source.alias("source"),
            report.alias("explanation"),
            *(
                shap_values[feature].alias(f"shap_{feature}")
                for feature in FEATURE_COLUMNS
            ),
        )
    )


def explain_all_alerts(alerts: DataFrame, forest: Forest, path: str) -> DataFrame:
    """Save and return Shapley values for all complete alerts, which also form the background."""
    features_df = ensure_min_parallelism(
        alerts.select("alert_id", *FEATURE_COLUMNS), "alert_id"
    )
    return storage.save(
        shapley.ranked_shapley_values(features_df, features_df, forest).drop(
            *FEATURE_COLUMNS
        ),
        path,
    )


def _generate_and_cache_reports(
    alerts: DataFrame, cache: Table, analyst: Analyst
) -> DataFrame:
    """Request a report for each alert, then cache and return the successful ones."""
    requests = prompts.with_prompt(prompts.with_contribution_lines(alerts))
    reports = analyst.write_reports(requests).filter(explanations.has_report())
    version_columns = {
        "generated_at": current_timestamp(),
        "update_id": lit(None).cast("long"),
    }
    write_result = cache.write(reports.withColumns(version_columns))
    log.info("Cached %d new reports in %s", write_result.row_count, cache.path)
    return write_result.rows
