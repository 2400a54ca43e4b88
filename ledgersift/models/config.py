"""Read and write a saved model's JSON config, which holds its features and decision threshold."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from ledgersift.functions.risk import TUNED_THRESHOLD
from ledgersift.schema import NUMERIC_COLUMNS
from ledgersift.sources import storage

CONFIG_FILE = "config.json"


def read_config(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Return a model's configuration, or an empty dict if the file does not exist."""
    path = f"{model_dir}/{CONFIG_FILE}"
    return storage.read_json(spark, path) if storage.exists(spark, path) else {}


def read_threshold(spark: SparkSession, model_dir: str) -> float:
    """Return a model's configured decision threshold, defaulting to ``TUNED_THRESHOLD``."""
    return read_config(spark, model_dir).get("threshold", TUNED_THRESHOLD)


def write_config(
    spark: SparkSession,
    model_dir: str,
    threshold: float,
    categorical: Sequence[str] = ("txn_type",),
    numerical: Sequence[str] = NUMERIC_COLUMNS,
    **metadata: Any,
) -> None:
    """Write a model's configuration."""
    config = {
        "features": [*categorical, *numerical],
        "categorical": list(categorical),
        "numerical": list(numerical),
        "threshold": threshold,
    }
    storage.write_json(spark, f"{model_dir}/{CONFIG_FILE}", config | metadata)
