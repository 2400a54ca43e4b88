"""Commands to run checkpointed streaming queries, until stopped or once over the available data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift import schema
from ledgersift.functions.risk import STREAM_THRESHOLD
from ledgersift.jobs import rehearsal
from ledgersift.models.config import read_threshold
from ledgersift.models.logistic import LogisticModel
from ledgersift.models.serving import load_model
from ledgersift.operators import decisions
from ledgersift.sources import tables
from ledgersift.sources.tables import Table, stream_dataset
from ledgersift.sources.topics import BATCH_BYTES, batch_limit, open_topic
from ledgersift.streaming import archives, live_tables, scoring
from ledgersift.streaming.runs import DEFAULT_TRIGGER_INTERVAL, StreamRunner

ONCE = "once"


def stream_to_csv(
    spark: SparkSession,
    source: str,
    model: str,
    folder: str,
    checkpoint: str,
    *,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
    threshold: float = STREAM_THRESHOLD,
) -> None:
    """Score the message stream and append alerts to a CSV directory."""
    messages = open_topic(source, batch_bytes).stream(spark)
    policy = decisions.Policy(threshold)
    scorer = load_model(spark, model)
    runner = _build_run_config(checkpoint, interval)
    scoring.alerts_to_csv(messages, scorer, folder, runner, policy).awaitTermination()


def stream_to_table(
    spark: SparkSession,
    source: str,
    model: str,
    table: str,
    checkpoint: str,
    *,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
    threshold: float = STREAM_THRESHOLD,
) -> None:
    """Score the message stream and write alerts to the alert table, creating it if needed."""
    messages = open_topic(source, batch_bytes).stream(spark)
    policy = decisions.Policy(threshold)
    alert_table = Table.ensure(spark, table, tables.ALERTS)
    runner = _build_run_config(checkpoint, interval)
    scorer = load_model(spark, model)
    scoring.alerts_to_table(
        messages, scorer, alert_table, runner, policy
    ).awaitTermination()


def stream_shop_alerts(
    spark: SparkSession,
    source: str,
    model: str,
    folder: str,
    checkpoint: str,
    *,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Score streamed shop payments and append alerts to the merchant dashboard's CSV directory."""
    messages = open_topic(source, batch_bytes).stream(spark)
    runner = _build_run_config(checkpoint, interval)
    classifier = LogisticModel.load(spark, model)
    threshold = read_threshold(spark, model)
    scoring.shop_alerts_to_csv(
        messages, classifier, folder, runner, threshold
    ).awaitTermination()


def rehearse(
    spark: SparkSession,
    labelled: str,
    model: str,
    output: str,
    *,
    topic: str | None = None,
) -> None:
    """Replay labelled history through the pipeline end to end and trace every transaction.

    A Kafka --topic requires the option startingOffsets=earliest.
    """
    sink = open_topic(topic) if topic else None
    rehearsal.rehearse(
        spark.read.parquet(labelled), load_model(spark, model), output, sink
    )


def stream_payments(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    *,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Archive shop payments from the message stream."""
    messages = open_topic(source, batch_bytes).stream(spark)
    runner = _build_run_config(checkpoint, interval)
    archives.archive_shop_payments(messages, folder, runner).awaitTermination()


def stream_quarantine(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    *,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Quarantine messages that cannot be scored, along with the rejection reason."""
    messages = open_topic(source, batch_bytes).stream(spark)
    runner = _build_run_config(checkpoint, interval)
    archives.quarantine_messages(messages, folder, runner).awaitTermination()


def stream_dedup(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    *,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
    horizon: str | None = None,
) -> None:
    """Deduplicate messages by transaction; --horizon, such as '7 days', limits state retention."""
    messages = open_topic(source, batch_bytes).stream(spark)
    runner = _build_run_config(checkpoint, interval)
    archives.deduplicate_messages(messages, folder, runner, horizon).awaitTermination()


def stream_minutes(
    spark: SparkSession,
    alerts: str,
    table: str,
    checkpoint: str,
    *,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Update a table of per-minute counts as alerts arrive."""
    alerts_df = _read_stream(
        spark, alerts, schema.STORED_ALERT, checkpoint, batch_bytes
    )
    rollup_table = Table.ensure(spark, table, tables.MINUTE_ROLLUP)
    live_tables.roll_up_minutes(
        alerts_df, rollup_table, _build_run_config(checkpoint, interval)
    ).awaitTermination()


def stream_severities(
    spark: SparkSession,
    alerts: str,
    table: str,
    checkpoint: str,
    *,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Update a table of KPIs by severity as alerts arrive."""
    alerts_df = _read_stream(
        spark, alerts, schema.STORED_ALERT, checkpoint, batch_bytes
    )
    kpi_table = Table.ensure(spark, table, tables.SEVERITY_KPIS)
    live_tables.track_severities(
        alerts_df, kpi_table, _build_run_config(checkpoint, interval)
    ).awaitTermination()


def stream_performance(
    spark: SparkSession,
    source: str,
    model: str,
    table: str,
    checkpoint: str,
    *,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Track a model's hourly performance metrics over all labelled messages."""
    messages = open_topic(source, batch_bytes).stream(spark)
    runner = _build_run_config(checkpoint, interval)
    scorer = load_model(spark, model)
    metrics_table = Table.ensure(spark, table, tables.PERFORMANCE)
    live_tables.track_performance(
        messages, scorer, metrics_table, runner
    ).awaitTermination()


def stream_reports(
    spark: SparkSession,
    updates: str,
    cache: str,
    checkpoint: str,
    *,
    interval: str = DEFAULT_TRIGGER_INTERVAL,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Upsert analyst reports into the cache as they arrive."""
    updates_df = _read_stream(
        spark, updates, schema.EXPLANATION_UPDATE, checkpoint, batch_bytes
    )
    cache_table = Table.ensure(spark, cache, tables.EXPLANATIONS)
    live_tables.merge_explanations(
        updates_df, cache_table, _build_run_config(checkpoint, interval)
    ).awaitTermination()


def _read_stream(
    spark: SparkSession,
    path: str,
    columns: StructType,
    checkpoint: str,
    batch_bytes: int,
) -> DataFrame:
    return stream_dataset(spark, path, columns, checkpoint, **batch_limit(batch_bytes))


def _build_run_config(checkpoint: str, interval: str) -> StreamRunner:
    return StreamRunner(checkpoint, None if interval == ONCE else interval)
