"""Queries that explain alerts with Shapley values and analyst reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.jobs import explaining
from ledgersift.models import shapley
from ledgersift.models.analysts import TemplateAnalyst
from ledgersift.models.forest import Forest
from ledgersift.operators import alert_lists, explanations, prompts
from ledgersift.plans.inputs import read_table, scratch_table
from ledgersift.schema import FEATURE_COLUMNS
from ledgersift.sources.storage import new_scratch_path
from ledgersift.sources.tables import EXPLANATIONS


def explain_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select candidate alerts for explanation under each of three policies."""
    return alert_lists.explanation_candidates(_read_alerts(spark, data_dir))


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic Shapley background sample of 200 alerts with no missing features."""
    return shapley.background_sample(_read_alerts(spark, data_dir))


def shapley_alert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature Shapley values for the latest 100 model-flagged alerts."""
    alerts_df = _read_alerts(spark, data_dir)
    flagged_df = alert_lists.filter_model_flagged(
        shapley.filter_complete_rows(alerts_df)
    )
    latest_df = alert_lists.newest(flagged_df, alert_lists.CANDIDATE_ROWS).select(
        "alert_id", *FEATURE_COLUMNS
    )
    background_df = shapley.background_sample(alerts_df)
    return shapley.ranked_shapley_values(
        latest_df, background_df, Forest(spark, data_dir)
    ).drop(*FEATURE_COLUMNS)


def approx_shapley_all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Shapley values for every alert, with all alerts as the background. Values are exact."""
    path = new_scratch_path(spark, "shapley-values")
    shapley_df = explaining.explain_all_alerts(
        _read_alerts(spark, data_dir), Forest(spark, data_dir), path
    )
    return shapley_df.drop("feature_rank")


def lookup_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join alerts to their cached reports."""
    alerts_df = _read_alerts(spark, data_dir).select("alert_id", "transaction_id")
    return explanations.with_cached_reports(alerts_df, _read_cache(spark, data_dir))


def pending_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model-flagged transaction IDs that still need a report."""
    return explanations.pending_reports(
        _read_alerts(spark, data_dir), _read_cache(spark, data_dir)
    )


def explanation_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format cached feature contributions as ranked sentences describing their effect on risk."""
    return explanations.contribution_sentences(_read_cache(spark, data_dir))


def analyst_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report prompt for each model-flagged alert."""
    return prompts.analyst_prompts(
        _read_alerts(spark, data_dir), _read_cache(spark, data_dir)
    )


def generate_analyst_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a report for each model-flagged ID, generating it from a template on a cache miss."""
    cache = scratch_table(spark, EXPLANATIONS, data_dir, "cached_explanations")
    return explaining.generate_reports(
        _read_alerts(spark, data_dir), cache, TemplateAnalyst()
    )


def generate_shapley_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a report per model-flagged ID; new reports cite the stored model's Shapley values."""
    cache = scratch_table(spark, EXPLANATIONS, data_dir, "cached_explanations")
    alerts_df = _read_alerts(spark, data_dir)
    forest = Forest(spark, data_dir)
    return explaining.generate_reports(alerts_df, cache, TemplateAnalyst(), forest)


def report_chosen_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Shapley values and a report for each ID with analyst updates, flagged or not."""
    selected_df = read_table(spark, data_dir, "explanation_updates")
    cache = scratch_table(spark, EXPLANATIONS, data_dir, "cached_explanations")
    alerts_df = _read_alerts(spark, data_dir)
    forest = Forest(spark, data_dir)
    return explaining.explain_transactions(
        selected_df, alerts_df, cache, TemplateAnalyst(), forest
    )


def upsert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending reports into the cache and return the outcome for each transaction ID."""
    cache = scratch_table(spark, EXPLANATIONS, data_dir, "cached_explanations")
    updates_df = read_table(spark, data_dir, "explanation_updates")
    return explaining.upsert_reports(updates_df, cache).drop("update_id")


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_alerts")


def _read_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cached_explanations")
