"""Jobs that publish historical labelled transactions to the scoring stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersift.operators import messages, sampling
from ledgersift.operators.labels import require_labelled_columns
from ledgersift.operators.ordering import with_row_index
from ledgersift.schema import FEATURE_COLUMNS, require_columns
from ledgersift.sources.storage import materialise
from ledgersift.sources.topics import Topic


def publish_labelled(
    labelled_df: DataFrame, topic: Topic, with_label: bool = True
) -> None:
    """Publish each row as a JSON message, with sequential IDs from 'txn_0' in ``row_id`` order."""
    required_columns = [
        "row_id",
        *FEATURE_COLUMNS,
        *(["is_fraud"] if with_label else []),
    ]
    require_columns(labelled_df.columns, required_columns, "the labelled data")
    indexed_df = with_row_index(
        labelled_df.select(*required_columns), col("row_id"), "place"
    )
    topic.write(messages.encode(indexed_df, "place", with_label))


def replay_class_mix(
    labelled_df: DataFrame,
    topic: Topic,
    fraud_fraction: float = sampling.REPLAY_FRAUD_SHARE,
    num_samples: int | None = None,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Publish and return a random sample with fraud heavily oversampled relative to real traffic."""
    sampled_df = sampling.sample_with_class_ratio(
        require_labelled_columns(labelled_df), fraud_fraction, num_samples, seed
    )
    sampled_df = materialise(sampled_df, "replay")
    topic.write(messages.encode(sampled_df, "draw_no"))
    return sampled_df.select(
        "draw_no",
        messages.format_transaction_id(col("draw_no")).alias("transaction_id"),
        "row_id",
        *FEATURE_COLUMNS,
        col("is_fraud").alias("is_fraud_true"),
    )
