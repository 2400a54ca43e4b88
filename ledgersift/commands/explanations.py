"""Commands to explain flagged transactions with Shapley values and analyst reports."""

from pyspark.sql import SparkSession

from ledgersift.jobs import answering, explaining
from ledgersift.models.analysts import (
    Analyst,
    HostedAnalyst,
    TemplateAnalyst,
    create_chat_client,
)
from ledgersift.models.config import read_threshold
from ledgersift.models.serving import get_active_model_path, load_forest
from ledgersift.operators import alert_lists
from ledgersift.sources import tables
from ledgersift.sources.frames import create_small_df
from ledgersift.sources.tables import Table, read_dataset


def explain_requests(
    spark: SparkSession, requests: str, alerts: str, model: str, output: str
) -> None:
    """Compute Shapley values for explain requests, using sampled past alerts as background data."""
    responses_df = answering.explain_requests(
        spark.read.parquet(requests),
        read_dataset(spark, alerts),
        load_forest(spark, model),
        f"{output}/rejected",
        read_threshold(spark, get_active_model_path(spark, model)),
    )
    responses_df.write.parquet(f"{output}/answers")


def explain_alerts(spark: SparkSession, alerts: str, model: str, output: str) -> None:
    """Compute and write Shapley values for every alert."""
    explaining.explain_all_alerts(
        read_dataset(spark, alerts), load_forest(spark, model), output
    )


def write_reports(
    spark: SparkSession,
    alerts: str,
    cache: str,
    *,
    model: str | None = None,
    url: str | None = None,
    language_model: str | None = None,
) -> None:
    """Generate and cache missing reports for flagged ids, using a hosted LLM or a template.

    With --model, the reports use that forest's Shapley values.
    """
    analyst = _create_analyst(url, language_model)
    cache_table = Table.ensure(spark, cache, tables.EXPLANATIONS)
    forest = load_forest(spark, model) if model else None
    explaining.generate_reports(
        read_dataset(spark, alerts), cache_table, analyst, forest
    )


def show_alert_reports(
    spark: SparkSession,
    alerts: str,
    cache: str,
    model: str,
    transaction_ids: list[str],
    *,
    url: str | None = None,
    language_model: str | None = None,
) -> None:
    """Show the latest alert and report for each id, generating the report only on a cache miss."""
    df = read_dataset(spark, alerts)
    reports_df = explaining.explain_transactions(
        create_small_df(spark, list(zip(transaction_ids)), "transaction_id string"),
        df,
        Table.ensure(spark, cache, tables.EXPLANATIONS),
        _create_analyst(url, language_model),
        load_forest(spark, model),
    )
    details_df = alert_lists.detail_by_id(
        df.filter(df.transaction_id.isin(transaction_ids))
    )
    joined_df = details_df.drop("alert_id").join(reports_df, "transaction_id", "right")
    for row in joined_df.orderBy("transaction_id").collect():
        print(
            *(f"{name}: {value}" for name, value in row.asDict().items()), "", sep="\n"
        )


def merge_reports(spark: SparkSession, updates: str, cache: str) -> None:
    """Upsert analyst reports into the cache, keeping the latest for each id."""
    cache_table = Table.ensure(spark, cache, tables.EXPLANATIONS)
    explaining.upsert_reports(spark.read.parquet(updates), cache_table)


def _create_analyst(url: str | None, language_model: str | None) -> Analyst:
    if bool(url) != bool(language_model):
        raise SystemExit("--url and --language-model must be given together")
    return (
        HostedAnalyst(create_chat_client(url, language_model))
        if url
        else TemplateAnalyst()
    )
