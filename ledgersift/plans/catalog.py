"""Registry of built-in queries, keyed by name for the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgersift.discovery import get_public_functions
from ledgersift.plans import (
    alert_files,
    alerts,
    evaluation,
    explanations,
    merchants,
    messages,
    performance,
    preparation,
    requests,
    scoring,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    messages,
    alert_files,
    preparation,
    training,
    evaluation,
    scoring,
    requests,
    streams,
    alerts,
    performance,
    explanations,
    merchants,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions of the query modules, keyed by name."""
    return get_public_functions(MODULES)
