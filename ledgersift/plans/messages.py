"""Queries that read the raw message topic or publish labelled transactions to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgersift.jobs import ingestion, publishing
from ledgersift.operators import messages
from ledgersift.plans.inputs import read_table
from ledgersift.schema import FEATURE_COLUMNS
from ledgersift.sources.storage import new_scratch_path
from ledgersift.sources.topics import FolderTopic


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the nine typed transaction fields from every message that is a JSON object."""
    return messages.transactions(
        read_table(spark, data_dir, "txn_messages"), keep=["message_id"]
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be scored so they are not silently dropped."""
    messages_df = read_table(spark, data_dir, "txn_messages")
    return ingestion.quarantine(messages_df, new_scratch_path(spark, "quarantine"))


def message_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's ISO or epoch event time to UTC and compute its arrival delay."""
    return messages.parse_event_times(read_table(spark, data_dir, "txn_messages"))


def reused_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate transaction IDs as harmless resends or reuse that makes lookups unsafe."""
    return messages.find_reused_ids(read_table(spark, data_dir, "txn_messages"))


def publish_labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every labelled row as a JSON message, then read the topic back and parse it."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publishing.publish_labelled(
        read_table(spark, data_dir, "labelled_transactions"), topic
    )
    parsed_df = messages.transactions(topic.read(spark), keep=["payload"])
    label = col("is_fraud_true").cast("int")
    return parsed_df.select("transaction_id", "payload", *FEATURE_COLUMNS, label)


def replay_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a random sample of labelled rows with 20% fraud to exercise the live metrics."""
    labelled_df = read_table(spark, data_dir, "labelled_transactions")
    return publishing.replay_class_mix(
        labelled_df, FolderTopic(new_scratch_path(spark, "topic"))
    )
