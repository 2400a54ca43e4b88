"""Helpers for small files and directories on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_VERSION_DIGITS = 10


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a directory with at least one non-hidden entry."""
    return is_file(spark, path) or count_glob_matches(spark, f"{path}/[^._]*") > 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is absolute and includes the scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def version_name(version: int) -> str:
    """Return a version's directory name, zero-padded so that names sort in numeric order."""
    return f"{version:0{_VERSION_DIGITS}d}"


def list_versions(
    spark: SparkSession, base_dir: str, newest: int | None = None
) -> list[int]:
    """List a directory's versions in ascending order, limited to the last ``newest`` if given."""
    fs, pattern = _get_filesystem_and_path(
        spark, f"{base_dir}/{'[0-9]' * _VERSION_DIGITS}"
    )
    statuses = fs.globStatus(pattern) or []
    start = 0 if newest is None else max(len(statuses) - newest, 0)
    return [
        int(statuses[index].getPath().getName())
        for index in range(start, len(statuses))
    ]


def get_latest_version(spark: SparkSession, base_dir: str) -> int | None:
    """Return the highest version number in a directory, or None if it has no versions."""
    return max(list_versions(spark, base_dir, newest=1), default=None)


def get_next_version_path(spark: SparkSession, base_dir: str) -> str:
    """Return the path of the next version's subdirectory."""
    latest_version = get_latest_version(spark, base_dir)
    return f"{base_dir}/{version_name(0 if latest_version is None else latest_version + 1)}"


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave that unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return (
        f"{(root or _get_local_temp_root()).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise a DataFrame to shared storage so that it survives executor loss.

    The new directory is deleted when the application exits.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, purpose)
    saved_df = save(rows, scratch_dir)
    fs, hadoop_path = _get_filesystem_and_path(rows.sparkSession, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return saved_df


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch path on shared storage and delete it when the context exits."""
    scratch_dir = new_scratch_path(spark, purpose)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_copy(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a materialised copy of a DataFrame and delete it when the context exits."""
    with temporary_folder(rows.sparkSession, purpose) as scratch_dir:
        yield save(rows, scratch_dir)


class StagingDirectory:
    """A hidden staging directory that is either atomically renamed to the target or discarded.

    Readers never see partial output, and an existing target is never overwritten.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._target = target
        self._name = f"_staging-{uuid.uuid4().hex}"
        self.path = f"{qualify_path(spark, target).rpartition('/')[0]}/{self._name}"

    def __enter__(self) -> Self:
        self._require_free_target()
        return self

    def __exit__(self, *error: object) -> None:
        fs, staging_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(staging_path, True)

    def publish(self) -> None:
        """Rename to the target path. Raise FileExistsError if another writer published first."""
        self._require_free_target()
        fs, staging_path = _get_filesystem_and_path(self._spark, self.path)
        if not fs.rename(
            staging_path, _get_filesystem_and_path(self._spark, self._target)[1]
        ):
            raise OSError(f"could not rename {self.path} to {self._target}")
        # If a concurrent writer just created the target, the rename moves the staging directory
        # inside it, where it stays hidden.
        if exists(self._spark, f"{self._target}/{self._name}"):
            raise FileExistsError(f"{self._target} already exists")

    def _require_free_target(self) -> None:
        if exists(self._spark, self._target):
            raise FileExistsError(f"{self._target} already exists")


@cache
def _get_local_temp_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='ledgersift-')}"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
