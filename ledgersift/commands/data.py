"""Commands to ingest data, prepare it for training and publish it to a topic."""

from pyspark.sql import SparkSession

from ledgersift.jobs import ingestion, publishing
from ledgersift.operators import labels, merchants, sampling
from ledgersift.operators.sampling import REPLAY_FRAUD_SHARE, SEED
from ledgersift.reporting import as_table
from ledgersift.sources import storage
from ledgersift.sources.payment_archive import scan_payments
from ledgersift.sources.topics import open_topic


def ingest_labelled(
    spark: SparkSession, csv: str, table: str, *, multiline: bool = False
) -> None:
    """Validate labelled CSV files and write them to a typed table."""
    ingestion.ingest_labelled(spark, csv, table, multiline)


def profile(spark: SparkSession, labelled: str) -> None:
    """Show column types, column completeness and the label distribution of the labelled data."""
    df = spark.read.parquet(labelled)
    print(as_table(labels.profile(df), len(df.columns)))
    print(as_table(labels.label_distribution(df)))


def sample(
    spark: SparkSession,
    labelled: str,
    output: str,
    *,
    size: int = sampling.SAMPLE_SIZE,
    seed: int = SEED,
    cap: bool = False,
) -> None:
    """Write a reproducible sample; with --cap, downsample only if there are over 500,000 rows."""
    df = spark.read.parquet(labelled)
    sample_df = (
        sampling.cap_rows(df, seed=seed)
        if cap
        else sampling.sample_rows(df, size, seed)
    )
    print(as_table(labels.label_distribution(storage.save(sample_df, output))))


def split(
    spark: SparkSession,
    labelled: str,
    output: str,
    *,
    test_share: float = sampling.TEST_SHARE,
    seed: int = SEED,
) -> None:
    """Write a stratified split of the usable rows to OUTPUT/split=train and OUTPUT/split=test.

    With the default --test-share and the same seed, the test set matches the training holdout.
    """
    usable_df = labels.filter_usable_rows(spark.read.parquet(labelled))
    split_df = sampling.stratified_split(usable_df, test_share, seed)
    split_df.write.parquet(output, partitionBy="split")
    print(
        as_table(
            labels.class_counts(spark.read.schema(split_df.schema).parquet(output))
        )
    )


def label_payments(spark: SparkSession, archive: str, output: str) -> None:
    """Label archived shop payments using the amount and device rules, and write the result."""
    labelled_df = storage.save(
        merchants.with_rule_label(scan_payments(spark, archive)), output
    )
    print(as_table(labels.label_distribution(labelled_df)))


def publish(
    spark: SparkSession, labelled: str, sink: str, *, omit_label: bool = False
) -> None:
    """Publish each labelled transaction as a JSON message."""
    publishing.publish_labelled(
        spark.read.parquet(labelled), open_topic(sink), not omit_label
    )


def replay(
    spark: SparkSession,
    labelled: str,
    sink: str,
    *,
    fraud_share: float = REPLAY_FRAUD_SHARE,
    draws: int | None = None,
    seed: int = SEED,
) -> None:
    """Publish a random sample of labelled transactions, oversampling fraud."""
    df = spark.read.parquet(labelled)
    publishing.replay_class_mix(df, open_topic(sink), fraud_share, draws, seed)
