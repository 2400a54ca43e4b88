"""Streaming jobs that route raw messages to Parquet sinks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgersift.operators.messages import (
    parse_identified_transactions,
    parse_shop_payments,
    find_unscorable_messages,
)
from ledgersift.schema import TRANSACTION_KEY_COLUMNS
from ledgersift.streaming.runs import StreamRunner


def archive_shop_payments(
    messages: DataFrame, folder: str, run: StreamRunner
) -> StreamingQuery:
    """Parse shop payments from the messages and append them to the payment archive."""
    return run.to_files(parse_shop_payments(messages, keep=["message_id"]), folder)


def quarantine_messages(
    messages: DataFrame, folder: str, run: StreamRunner
) -> StreamingQuery:
    """Append unscorable messages to the quarantine folder, with payload and rejection reason."""
    return run.to_files(find_unscorable_messages(messages), folder)


def deduplicate_messages(
    messages: DataFrame, folder: str, run: StreamRunner, horizon: str | None = None
) -> StreamingQuery:
    """Append one message per transaction, deduplicating on its id and timestamp strings.

    Without a ``horizon``, deduplication state is kept indefinitely. With one, such as '7 days',
    a watermark expires each key that long after its arrival, which bounds the state.
    """
    transactions_df = parse_identified_transactions(
        messages, keep=["message_id", "broker_time"]
    )
    batch_deduped_df = _deduplicate_within_batches(
        transactions_df, TRANSACTION_KEY_COLUMNS
    )
    if horizon is None:
        deduped_df = batch_deduped_df.dropDuplicates(TRANSACTION_KEY_COLUMNS)
    else:
        watermarked_df = batch_deduped_df.withWatermark("broker_time", horizon)
        deduped_df = watermarked_df.dropDuplicatesWithinWatermark(
            TRANSACTION_KEY_COLUMNS
        )
    return run.with_large_state().to_files(deduped_df, folder)


def _deduplicate_within_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    On a stream, ``dropDuplicates`` shuffles every row, so a message that is resent in a loop
    would become a hot key. This map-side step reduces thousands of duplicates to one.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)
