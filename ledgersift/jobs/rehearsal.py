"""End-to-end backtest on historical labelled data, with per-transaction reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct, when

from ledgersift.jobs import publishing
from ledgersift.models.scoring import Model
from ledgersift.operators import alert_summaries, messages, performance
from ledgersift.operators.ordering import with_row_index
from ledgersift.reporting import report
from ledgersift.sources import outputs, storage
from ledgersift.sources.tables import init_store
from ledgersift.sources.topics import FolderTopic, Topic
from ledgersift.streaming.runs import StreamRunner
from ledgersift.streaming.scoring import alerts_to_table


def rehearse(
    labelled_df: DataFrame, model: Model, output_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish all rows, stream alerts to a table and return the ``reconcile_alerts`` result.

    ``output_dir`` holds the ``store``, the stream's ``checkpoint``, the ``results`` with headline
    metrics and live performance, and the ``topic`` unless one is provided. Rerunning with the same
    directory does not republish the rows, and the stream resumes from its checkpoint.
    """
    spark = labelled_df.sparkSession
    topic = topic or FolderTopic(f"{output_dir}/topic")
    alert_table = init_store(spark, f"{output_dir}/store")["alerts"]
    marker_path = f"{output_dir}/published.json"
    if not storage.exists(spark, marker_path):
        publishing.publish_labelled(labelled_df, topic)
        storage.write_json(spark, marker_path, {"published": True})
    runner = StreamRunner(f"{output_dir}/checkpoint", interval=None)
    alerts_to_table(topic.stream(spark), model, alert_table, runner).awaitTermination()

    alerts = alert_table.read()
    results = {
        "headline": alert_summaries.headline(alerts),
        "performance": performance.live_performance(alerts),
        "transactions": reconcile_alerts(labelled_df, alerts),
    }
    output_version = outputs.publish(results, f"{output_dir}/results")
    reconciled_df = output_version.read("transactions")
    report(
        {
            "Headline": output_version.read("headline"),
            "Live performance": output_version.read("performance"),
            "Outcomes": reconciled_df.groupBy("outcome").count(),
        }
    )
    return reconciled_df


def reconcile_alerts(labelled_df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each published row's ID, stored alert summary and ``outcome`` against its label.

    Unlike the alert table alone, this includes false negatives (frauds that raised no alert).
    """
    indexed_df = with_row_index(
        labelled_df.select("row_id", "is_fraud"), col("row_id"), "place"
    )
    published_df = indexed_df.withColumn(
        "transaction_id", messages.format_transaction_id(col("place"))
    )
    alerts_per_transaction = alerts.groupBy("transaction_id").agg(
        count("*").alias("stored_alerts"),
        min_by(struct("ml_score", "severity"), "alert_id").alias("alert"),
    )
    has_alert = col("stored_alerts") > 0
    outcome = (
        when(col("is_fraud") == 1, when(has_alert, "caught").otherwise("missed"))
        .when(col("is_fraud") == 0, when(has_alert, "false_alarm").otherwise("cleared"))
        .otherwise("unlabelled")
    )
    reconciled_df = published_df.join(
        alerts_per_transaction, "transaction_id", "left"
    ).fillna(0, "stored_alerts")
    return reconciled_df.select(
        "row_id", "transaction_id", "stored_alerts", "alert.*", outcome.alias("outcome")
    )
