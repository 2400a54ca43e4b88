"""Streaming query execution: checkpoints, triggers, state store settings and idempotent sinks."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgersift.reporting import log
from ledgersift.session import SHUFFLE_PARTITIONS
from ledgersift.sources.tables import MicroBatchId, Table

DEFAULT_TRIGGER_INTERVAL = "5 seconds"
COMPACTION_INTERVAL = 100

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query with a checkpoint and trigger. Reusing the checkpoint resumes it.

    Attributes:
        interval: The trigger interval. If None, the query processes the available data and stops.
        settings: Spark configuration overrides for this query only.
    """

    checkpoint: str
    interval: str | None = DEFAULT_TRIGGER_INTERVAL
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_small_state(self, num_partitions: int) -> Self:
        """Limit state partitions for small state: each costs a commit per batch, even if empty."""
        return self._with_defaults({SHUFFLE_PARTITIONS: str(num_partitions)})

    def with_large_state(self) -> Self:
        """Use RocksDB with changelog checkpointing, for state that grows with the data."""
        return self._with_defaults(
            {
                f"{_STATE_STORE}.providerClass": _ROCKSDB_PROVIDER,
                f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
                f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
            }
        )

    def to_files(
        self, df: DataFrame, folder: str, file_format: str = "parquet", **options: str
    ) -> StreamingQuery:
        """Append to a file sink. Spark's metadata log exposes each batch to readers exactly once."""
        writer = df.writeStream.format(file_format).options(path=folder, **options)
        return self._start(df.sparkSession, writer)

    def to_table(
        self,
        df: DataFrame,
        table: Table,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> StreamingQuery:
        """Write each micro-batch's new or updated rows to a table. Replays are idempotent."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = table.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch = MicroBatchId(stream_id, batch_id)
            table.refresh()
            if table.has_batch(batch):
                # A replayed batch must still be evaluated, or the state store would miss it.
                batch_df.write.format("noop").save(mode="append")
                return
            result = table.write(prepare(batch_df) if prepare else batch_df, batch)
            log.info(
                "Batch %d: wrote %d rows to %s", batch_id, result.row_count, table.path
            )
            if table.uncompacted_writes >= compact_every:
                table.compact()

        writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
        return self._start(df.sparkSession, writer)

    def _with_defaults(self, settings: Mapping[str, str]) -> Self:
        return replace(self, settings={**settings, **self.settings})

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A streaming query copies the session configuration when it starts.
        with _override_conf(spark, self.settings):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
