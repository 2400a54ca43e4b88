"""Versioned sets of related outputs, such as the panels of one dashboard refresh."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgersift.session import run_concurrently
from ledgersift.sources import storage


@dataclass(frozen=True)
class OutputVersion:
    """A published set of outputs, stored as a directory with one subdirectory per output."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        """Read an output by name."""
        path = f"{self.path}/{name}"
        if name.endswith(".csv"):
            return self.spark.read.csv(path, header=True)
        return self.spark.read.parquet(path)


def publish(outputs: Mapping[str, DataFrame], base_dir: str) -> OutputVersion:
    """Write outputs concurrently and publish them atomically as the directory's next version.

    Names that end in ``.csv`` are written as CSV with a header, all others as Parquet.
    """
    spark = next(iter(outputs.values())).sparkSession
    path = storage.get_next_version_path(spark, base_dir)
    with storage.StagingDirectory(spark, path) as staging:
        writes = [
            partial(_write, rows, f"{staging.path}/{name}")
            for name, rows in outputs.items()
        ]
        run_concurrently(spark, writes)
        staging.publish()
    return OutputVersion(spark, path)


def get_latest_output_version(spark: SparkSession, base_dir: str) -> OutputVersion:
    """Return the latest published version in a directory."""
    latest_version = storage.get_latest_version(spark, base_dir)
    if latest_version is None:
        raise FileNotFoundError(f"nothing has been published in {base_dir}")
    return OutputVersion(spark, f"{base_dir}/{storage.version_name(latest_version)}")


def _write(rows: DataFrame, path: str) -> None:
    if path.endswith(".csv"):
        rows.write.csv(path, header=True)
    else:
        rows.write.parquet(path)
