"""Spark session setup for the CLI, and execution helpers that work with any session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_TASKS_PER_CORE = 4
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Microsecond timestamps carry min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. These settings affect performance, not results."""
    conf = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("ledgersift").config(map=conf).getOrCreate()


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_min_parallelism(spark: SparkSession) -> int:
    """Return the minimum number of tasks a shuffle stage needs to fully use the cluster."""
    return max(get_core_count(spark), int(spark.conf.get(SHUFFLE_PARTITIONS)))


def get_target_task_count(spark: SparkSession) -> int:
    """Return a target of several tasks per core for load balancing, regardless of data size."""
    return _TASKS_PER_CORE * get_min_parallelism(spark)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all, and raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        # Each thread needs its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
