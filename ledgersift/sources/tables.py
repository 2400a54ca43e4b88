"""Versioned Parquet sink for mutable tables: alerts, explanations and rollups.

Plain Parquet appends are neither atomic nor idempotent. Here every write goes to a staging
directory that is then renamed to the table's next version, together with a JSON state file that
lists the folders to read. This gives atomic commits, snapshot isolation for readers and optimistic
concurrency: one of two concurrent writers fails instead of overwriting the other.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    date_from_unix_date,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from ledgersift import schema
from ledgersift.operators.ordering import last_per_key
from ledgersift.operators.skew import broadcast_if_small
from ledgersift.session import get_target_task_count
from ledgersift.sources import storage
from ledgersift.sources.frames import create_small_df

_STATE_FILE = "_state.json"
_START_FILE = "table_start.json"
_ADDED, _COMPACTED = "added", "compacted"
_DATA_FOLDER_PATTERN = rf".*/(\d+/({_ADDED}|{_COMPACTED}))/"
_DAY, _SECONDS_PER_DAY = "utc_day", 86_400

# monotonically_increasing_id() stores the row index within a partition in the low 33 bits.
_ROW_IDS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and storage layout.

    Attributes:
        key: Non-null primary key columns. A table without a key is append-only.
        id_column: Populated with a unique id for every new row.
        clock_column: Populated with the write timestamp.
        sort_columns: Sort order of compacted files, enabling data skipping on these columns.
        time_column: Epoch seconds column used to partition compacted files by UTC day.
    """

    schema: StructType
    key: Sequence[str] = ()
    id_column: str | None = None
    clock_column: str | None = None
    sort_columns: Sequence[str] = ()
    time_column: str | None = None


ALERTS = TableSpec(
    schema.STORED_ALERT,
    id_column="alert_id",
    clock_column="created_at",
    sort_columns=("txn_time", "alert_id"),
    time_column="txn_time",
)
PERFORMANCE = TableSpec(
    schema.PERFORMANCE,
    key=("window_minutes", "window_start"),
    id_column="performance_id",
    clock_column="recorded_at",
)
EXPLANATIONS = TableSpec(
    schema.EXPLANATION, key=("transaction_id",), id_column="explanation_id"
)
MINUTE_ROLLUP = TableSpec(schema.MINUTE_ROLLUP, key=("minute_start",))
SEVERITY_KPIS = TableSpec(schema.SEVERITY_KPIS, key=("severity",))

# The tables of an alert store, keyed by subfolder name.
STORE_TABLE_SPECS = {
    "alerts": ALERTS,
    "performance": PERFORMANCE,
    "explanations": EXPLANATIONS,
}


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch so that a replay after a restart can be detected."""

    stream_id: str
    batch_id: int


class WriteResult(NamedTuple):
    """The rows committed by one write. Ids from ``first_new_id`` onward are newly assigned."""

    rows: DataFrame
    row_count: int
    first_new_id: int


@dataclass(frozen=True)
class _TableState:
    """Snapshot metadata stored in each version's JSON state file.

    Attributes:
        adopted: Path of the external data that the table was initialized from.
        settled: The external data, plus folders that need no further compaction.
        recent: Later folders, oldest first. In a keyed table, their rows supersede earlier ones.
        next_id: The next available id; None until the external data is scanned for its maximum.
        last_batches: The last batch id committed by each stream.
        file_count: Number of data files written by this version.
    """

    adopted: str | None = None
    settled: Sequence[str] = ()
    recent: Sequence[str] = ()
    next_id: int | None = None
    last_batches: Mapping[str, int] = field(default_factory=dict)
    file_count: int = 1

    @property
    def folders(self) -> list[str]:
        return [*self.settled, *self.recent]


class Table:
    """A table snapshot as of the last open or refresh, plus this instance's own writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        version = storage.get_latest_version(spark, path)
        if version is None:
            raise FileNotFoundError(f"{path} holds no table")
        self._open(version)

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        seed_path: str | None = None,
    ) -> Self:
        """Open a table, creating it if it does not exist.

        A new table is initialized from the Parquet data at ``seed_path``, which is read in
        place and never copied or modified.
        """
        if storage.get_latest_version(spark, path) is None:
            if storage.has_data(spark, path):
                raise FileExistsError(
                    f"{path} holds plain files; start a new table from them"
                )
            seed_uri = seed_path and storage.qualify_path(spark, seed_path)
            state = (
                _TableState(seed_uri, settled=[seed_uri])
                if seed_uri
                else _TableState(next_id=1)
            )
            with storage.StagingDirectory(
                spark, f"{path}/{storage.version_name(0)}"
            ) as staging:
                _publish_version(spark, staging, spec, state)
        return cls(spark, path)

    @property
    def uncompacted_writes(self) -> int:
        """The number of folders that the next compaction would merge."""
        return len(self._state.recent)

    def refresh(self) -> None:
        """Load the latest version. Versions are contiguous, so no directory listing is needed."""
        version = self.version
        while storage.exists(self.spark, self._version_path(version + 1)):
            version += 1
        if version != self.version:
            self._open(version)

    def has_batch(self, batch: MicroBatchId) -> bool:
        """Return whether a micro-batch has already been committed."""
        return self._state.last_batches.get(batch.stream_id, -1) >= batch.batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot. For a keyed table, return the latest row per key."""
        base_folders = self._state.settled
        recent_folders = self._state.recent
        if not self.layout.key or not recent_folders:
            return self._scan(self._state.folders)
        return self._on_top_of(base_folders, self._changes(), recent_folders)

    def read_keys(self, keys_df: DataFrame, *columns: str) -> DataFrame:
        """Look up ``columns`` for the given keys, filtering out other rows before deduplication."""
        key, state = list(self.layout.key), self._state
        base_df = self._scan(state.settled).select(
            *key, *columns, lit("").alias("_write")
        )
        recent_dfs = [
            self._scan(folders).select(*key, *columns, "_metadata.file_path")
            for folders in _split_compacted_folders(state.recent)
            if folders
        ]
        lookup_df = broadcast_if_small(keys_df.select(key).distinct())
        matched_df = reduce(DataFrame.union, recent_dfs, base_df).join(
            lookup_df, key, "left_semi"
        )
        return last_per_key(matched_df, key, [col("_write")]).drop("_write")

    def read_since(self, day: date) -> DataFrame:
        """Read an append-only table from a UTC day onward, pruning earlier partitions."""
        df = self._scan(self._state.folders, since=day)
        start_seconds = (day - date(1970, 1, 1)).total_seconds()
        return df.filter(col(self.layout.time_column) >= start_seconds)

    def read_newest(self, count: int) -> DataFrame:
        """Read enough recent days to cover the latest ``count`` rows. The result is unordered."""
        files = "\n".join(
            self._scan(_split_compacted_folders(self._state.folders)[0]).inputFiles()
        )
        days = sorted(
            set(re.findall(rf"/{_DAY}=(\d{{4}}-\d\d-\d\d)/", files)), reverse=True
        )
        num_days = 1
        while num_days < len(days):
            df = self.read_since(date.fromisoformat(days[num_days - 1]))
            if df.limit(count).count() == count:
                return df
            num_days *= 2
        return self.read()

    def read_appended(self) -> DataFrame:
        """Read an append-only table, excluding its seed data."""
        state = self._state
        return self._scan(
            [folder for folder in state.folders if folder != state.adopted]
        )

    def read_stream(self, checkpoint: str | None = None, **options: str) -> DataFrame:
        """Stream every existing and future row exactly once.

        Args:
            checkpoint: The stream's checkpoint location. If given, a new stream starts from the
                current snapshot and records that snapshot there. Otherwise, the stream replays the
                table's full write history.

        Raises:
            FileNotFoundError: If superseded folders were removed before the stream had read them.
        """
        data_glob = f"{self.path}/[0-9]*/{{{_ADDED},{_COMPACTED}}}"
        seed_uri = self._state.adopted
        start = {"version": 0, "folders": [seed_uri] if seed_uri else []}
        if checkpoint:
            start_file = f"{checkpoint}/{_START_FILE}"
            if not storage.has_data(self.spark, f"{checkpoint}/offsets"):
                snapshot = {"version": self.version, "folders": self._state.folders}
                storage.write_json(self.spark, start_file, snapshot)
            if storage.exists(self.spark, start_file):
                start = storage.read_json(self.spark, start_file)
            self._require_unread_files(checkpoint, start["version"], start["folders"])
        elif storage.count_glob_matches(self.spark, data_glob) < self.version:
            raise FileNotFoundError(
                f"early writes to {self.path} are gone; name a checkpoint"
            )

        folder = regexp_extract("_metadata.file_path", _DATA_FOLDER_PATTERN, 1)
        is_new = folder.endswith(_ADDED) & (
            folder > storage.version_name(start["version"] + 1)
        )
        reader = self.spark.readStream.schema(self.layout.schema).options(**options)
        table_df = reader.parquet(data_glob, recursiveFileLookup=True)
        table_df = table_df.filter(folder.isin(start["folders"]) | is_new)
        if seed_uri not in start["folders"]:
            return table_df
        return table_df.unionByName(
            _stream_files(self.spark, seed_uri, self.layout.schema, options)
        )

    def write(self, df: DataFrame, batch: MicroBatchId | None = None) -> WriteResult:
        """Atomically append or upsert rows. Empty input does not create a version.

        For a keyed table, the input must be unique by key; each row replaces the existing row for
        its key and inherits that row's id unless it supplies one. Only the input rows are written.
        """
        spec, state = self.layout, self._state
        folder = f"{storage.version_name(self.version + 1)}/{_ADDED}"
        first_id = self._next_id() if spec.id_column else 0
        with self._staging() as staging, self._with_inherited_ids(df) as with_ids_df:
            self._complete(with_ids_df, first_id).write.parquet(
                f"{staging.path}/{_ADDED}"
            )
            staged_df = self._scan([f"{staging.path}/{_ADDED}"])
            id_column = spec.id_column or lit(0)
            row_count, last_id = staged_df.agg(F.count("*"), F.max(id_column)).first()
            if row_count == 0:
                return WriteResult(self._scan([]), 0, first_id)
            batches = {**state.last_batches, **dict([batch] if batch else [])}
            next_id = max(first_id, last_id + 1)
            recent_folders = [*state.recent, folder]
            self._advance(
                staging, recent=recent_folders, next_id=next_id, last_batches=batches
            )
        return WriteResult(self._scan([folder]), row_count, first_id)

    def compact(self, drop_replaced: bool = False) -> None:
        """Compact recent writes into sorted files, leaving older data untouched.

        In a keyed table, superseded older rows stay on disk and are filtered out on read.
        ``drop_replaced`` rewrites the whole table without them.
        """
        state, key = self._state, self.layout.key
        if not state.recent:
            return
        folder = f"{storage.version_name(self.version + 1)}/{_COMPACTED}"
        if not key:
            df = self._changes()
            base_folders = [*state.settled, folder]
            recent_folders = []
        elif drop_replaced:
            df = self.read()
            base_folders = [folder]
            recent_folders = []
        else:
            df = self._changes()
            base_folders = state.settled
            recent_folders = [folder]
        partition_cols = {}
        if self.layout.time_column:
            epoch_day = floor(col(self.layout.time_column) / _SECONDS_PER_DAY)
            partition_cols[_DAY] = date_from_unix_date(epoch_day.try_cast("int"))
        df = df.withColumns(partition_cols)
        sort_cols = [*partition_cols, *(self.layout.sort_columns or key)]
        with self._staging() as staging:
            sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
            sorted_df.write.parquet(
                f"{staging.path}/{_COMPACTED}", partitionBy=list(partition_cols)
            )
            self._advance(staging, settled=base_folders, recent=recent_folders)

    def superseded_folders(self) -> list[str]:
        """List the data folders that only older snapshots and lagging streams still need.

        Deleting them is left to your retention policy. Their parent version folders must be kept.
        """
        names = map(storage.version_name, range(1, self.version))
        folders = [f"{name}/{kind}" for name in names for kind in (_ADDED, _COMPACTED)]
        stale_paths = (
            f"{self.path}/{folder}"
            for folder in sorted({*folders} - {*self._state.folders})
        )
        return [path for path in stale_paths if storage.exists(self.spark, path)]

    def _open(self, version: int) -> None:
        metadata = self._saved(version)
        self.layout = TableSpec(
            StructType.fromJson(metadata["layout"].pop("schema")), **metadata["layout"]
        )
        self.version, self._state = version, _TableState(**metadata["state"])

    def _saved(self, version: int) -> dict:
        return storage.read_json(
            self.spark, f"{self._version_path(version)}/{_STATE_FILE}"
        )

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{storage.version_name(version)}"

    def _require_unread_files(
        self, checkpoint: str, version: int, folders: Sequence[str]
    ) -> None:
        """Check that every file a stream needs is either in its source log or still in the table.

        A file stream silently skips files deleted before it lists them. It needs the ``folders`` of
        its starting snapshot at ``version``, and all later writes.
        """
        logged_counts = _count_checkpointed_files(self.spark, checkpoint, folders)
        # Files are processed oldest first, so only the last logged write can be partially read.
        first_version = max([version + 1, *map(_parse_folder_version, logged_counts)])
        new_folders = (
            f"{storage.version_name(v)}/{_ADDED}"
            for v in range(first_version, self.version + 1)
        )
        for folder in (*folders, *new_folders):
            if folder == self._state.adopted or storage.exists(
                self.spark, f"{self.path}/{folder}"
            ):
                continue
            state = _TableState(**self._saved(_parse_folder_version(folder))["state"])
            if (
                folder in state.folders
                and logged_counts.get(folder, 0) < state.file_count
            ):
                raise FileNotFoundError(
                    f"{self.path}/{folder} was removed before the stream had read it; "
                    "rebuild the stream's result with a new checkpoint"
                )

    def _changes(self) -> DataFrame:
        """Read the recent folders, deduplicating only the writes since the last compaction."""
        if not self.layout.key or len(self._state.recent) == 1:
            return self._scan(self._state.recent)
        compacted, uncompacted = _split_compacted_folders(self._state.recent)
        latest_df = last_per_key(
            self._scan(uncompacted), self.layout.key, [col("_metadata.file_path")]
        )
        return self._on_top_of(compacted, latest_df, uncompacted)

    def _on_top_of(
        self,
        base_folders: Sequence[str],
        updates_df: DataFrame,
        update_folders: Sequence[str],
    ) -> DataFrame:
        """Merge ``updates_df``, read from ``update_folders``, over the base rows by key."""
        if not base_folders:
            return updates_df
        key = list(self.layout.key)
        unchanged_df = self._scan(base_folders).join(
            self._scan(update_folders).select(key), key, "left_anti"
        )
        return updates_df.unionByName(unchanged_df)

    def _scan(self, folders: Sequence[str], since: date | None = None) -> DataFrame:
        def resolve_paths(names: Sequence[str]) -> list[str]:
            # The table's own folders are stored as relative paths so that it can be relocated.
            return [
                f"{self.path}/{name}" if name[0].isdigit() else name for name in names
            ]

        partitioned, unpartitioned = (
            _split_compacted_folders(folders)
            if self.layout.time_column
            else ([], folders)
        )
        reader = self.spark.read.schema(self.layout.schema)
        dfs = []
        if unpartitioned:
            dfs.append(reader.parquet(*resolve_paths(unpartitioned)))
        if partitioned:
            # Each compaction is a separate partition root, which Spark would otherwise reject.
            df = reader.option("ignoreInvalidPartitionPaths", True).parquet(
                *resolve_paths(partitioned)
            )
            dfs.append((df.filter(col(_DAY) >= since) if since else df).drop(_DAY))
        return reduce(
            DataFrame.union,
            dfs or [create_small_df(self.spark, [], self.layout.schema)],
        )

    def _next_id(self) -> int:
        if self._state.next_id is not None:
            return self._state.next_id
        return (self.read().agg(F.max(self.layout.id_column)).first()[0] or 0) + 1

    def _complete(self, df: DataFrame, first_id: int) -> DataFrame:
        spec = self.layout
        if spec.clock_column:
            df = df.withColumn(spec.clock_column, current_timestamp())
        if spec.id_column:
            df = self._with_ids(df, first_id)
        schema.require_columns(df.columns, spec.schema.names, f"a write to {self.path}")
        return df.to(spec.schema)

    @contextmanager
    def _with_inherited_ids(self, df: DataFrame) -> Iterator[DataFrame]:
        key = list(self.layout.key)
        id_column = self.layout.id_column
        if not (key and id_column) or id_column in df.columns:
            yield df
        elif not self._state.folders:
            yield df.withColumn(id_column, lit(None).cast("long"))
        else:
            # Materialize the input: it is read twice, and computing it may call a paid service.
            table_columns = [
                column for column in df.columns if column in self.layout.schema.names
            ]
            with storage.temporary_copy(
                df.select(table_columns), "upserts"
            ) as upserts_df:
                yield upserts_df.join(
                    self.read_keys(upserts_df, id_column), key, "left"
                )

    def _with_ids(self, df: DataFrame, first_id: int) -> DataFrame:
        key = self.layout.key
        id_column = self.layout.id_column
        num_tasks = get_target_task_count(self.spark)
        new_id = _generate_unique_id(first_id, num_tasks)
        return df.coalesce(num_tasks).withColumn(
            id_column, coalesce(id_column, new_id) if key else new_id
        )

    def _staging(self) -> storage.StagingDirectory:
        return storage.StagingDirectory(
            self.spark, self._version_path(self.version + 1)
        )

    def _advance(self, staging: storage.StagingDirectory, **changes: object) -> None:
        patterns = (
            f"{staging.path}/{subdir}/part-*" for subdir in ("*", f"*/{_DAY}=*")
        )
        file_count = sum(
            storage.count_glob_matches(self.spark, pattern) for pattern in patterns
        )
        state = replace(self._state, file_count=file_count, **changes)
        _publish_version(self.spark, staging, self.layout, state)
        self.version, self._state = self.version + 1, state


def init_store(
    spark: SparkSession, store_path: str, **seed_paths: str | None
) -> dict[str, Table]:
    """Open the tables in ``STORE_TABLE_SPECS``, creating missing ones from their ``seed_paths``."""
    return {
        name: Table.ensure(spark, f"{store_path}/{name}", spec, seed_paths.get(name))
        for name, spec in STORE_TABLE_SPECS.items()
    }


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``Table`` or plain Parquet dataset at ``path``."""
    if storage.get_latest_version(spark, path) is None:
        return spark.read.parquet(path)
    return Table(spark, path).read()


def stream_dataset(
    spark: SparkSession,
    path: str,
    read_schema: StructType,
    checkpoint: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream the ``Table`` or plain Parquet dataset at ``path``."""
    if storage.get_latest_version(spark, path) is None:
        return _stream_files(spark, path, read_schema, options)
    return Table(spark, path).read_stream(checkpoint, **options)


def _split_compacted_folders(folders: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split folders into compacted and uncompacted lists."""
    compacted = [name for name in folders if re.fullmatch(rf"\d+/{_COMPACTED}", name)]
    return compacted, [name for name in folders if name not in compacted]


def _parse_folder_version(folder: str) -> int:
    return int(folder.partition("/")[0])


def _count_checkpointed_files(
    spark: SparkSession, checkpoint: str, folders: Sequence[str]
) -> dict[str, int]:
    """Count the files in a stream's source log for each given folder and the latest logged one."""
    log_glob = f"{checkpoint}/sources/*/[0-9]*"
    if not storage.count_glob_matches(spark, log_glob):
        return {}
    files_df = spark.read.json(log_glob, "path string").filter(
        col("path").rlike(_DATA_FOLDER_PATTERN)
    )
    folder = regexp_extract("path", _DATA_FOLDER_PATTERN, 1).alias("folder")
    counts_df = files_df.distinct().groupBy(folder).count()
    latest_df = counts_df.orderBy(desc("folder")).limit(1)
    return dict(
        counts_df.filter(col("folder").isin(list(folders))).union(latest_df).collect()
    )


def _generate_unique_id(first_id: int, num_tasks: int) -> Column:
    """Generate unique ids by interleaving them across partitions, avoiding a shuffle or count."""
    row_index = monotonically_increasing_id() % _ROW_IDS_PER_TASK
    return lit(first_id) + row_index * num_tasks + spark_partition_id()


def _publish_version(
    spark: SparkSession,
    staging: storage.StagingDirectory,
    spec: TableSpec,
    state: _TableState,
) -> None:
    serialized_spec = {**vars(spec), "schema": spec.schema.jsonValue()}
    metadata = {"layout": serialized_spec, "state": asdict(state)}
    storage.write_json(spark, f"{staging.path}/{_STATE_FILE}", metadata)
    staging.publish()


def _stream_files(
    spark: SparkSession, path: str, read_schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Stream Parquet data. File sources need a directory or glob, so a single file uses a glob."""
    parent, slash, name = path.rpartition("/")
    source = f"{parent}{slash}{{{name}}}" if storage.is_file(spark, path) else path
    return spark.readStream.schema(read_schema).options(**options).parquet(source)
