"""Test helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
from pyspark import TaskContext
from pyspark.sql.types import StructType

from ledgersift.schema import MESSAGE
from ledgersift.sources.frames import create_small_df
from ledgersift.sources.tables import stream_dataset
from ledgersift.streaming.runs import StreamRunner


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark, schema_or_ddl, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    tuples = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_df(spark, tuples, schema)


def create_messages_df(spark, payloads, first_id=0):
    """Create a messages DataFrame with the given payloads and sequential IDs."""
    arrival_time = parse_utc("2025-03-11T12:00:00")
    rows = [
        (message_id, None, arrival_time, payload)
        for message_id, payload in enumerate(payloads, first_id)
    ]
    return create_df(spark, MESSAGE, rows)


def collect_dicts(df):
    """Collect a DataFrame as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples."""
    return [tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))]


def values(df, column):
    """Collect a single column as a list."""
    return [value for (value,) in collect_tuples(df, column)]


def split_scores_by_class(pairs):
    """Split (score, label) pairs into arrays of fraud scores and legitimate scores."""
    return (
        np.array([score for score, label in pairs if label == class_label])
        for class_label in (1, 0)
    )


def reference_auc(pairs):
    """Compute ROC AUC by pairwise comparison of fraud and legitimate scores."""
    fraud_scores, legit_scores = split_scores_by_class(pairs)
    return float(
        np.mean(
            (fraud_scores[:, None] > legit_scores)
            + (fraud_scores[:, None] == legit_scores) / 2
        )
    )


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that lists of dicts or tuples match in any order, comparing doubles to nine digits."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(got, wanted), f"\n     got {got}\nexpected {wanted}"


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def fail_first_task_attempts(df):
    """Return the same rows, but fail each task's first attempt after it emits all its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def run_stream_with_restart(spark, tmp_path, schema, first_df, second_df, start_query):
    """Run a stream, simulate a failure just before it commits, then add input and restart it."""
    source = str(tmp_path / "source")
    checkpoint = tmp_path / "checkpoint"
    for df in (first_df, second_df):
        df.write.parquet(source, mode="append")
        start_query(
            stream_dataset(spark, source, schema), StreamRunner(str(checkpoint), None)
        ).awaitTermination()
        if df is first_df:
            for name in ("0", ".0.crc"):
                (checkpoint / "commits" / name).unlink()


def get_executed_plan(df):
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, **values_by_name):
    """Temporarily override ``spark.sql`` settings. Use '__' for each dot in a config key."""
    overrides = {
        f"spark.sql.{name.replace('__', '.')}": new_value
        for name, new_value in values_by_name.items()
    }
    originals = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in originals.items():
            spark.conf.set(name, value)


def _to_value_list(value):
    return list(value.values()) if isinstance(value, dict) else list(value)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, (dict, list, tuple)) and isinstance(wanted, (dict, list, tuple)):
        return len(got) == len(wanted) and all(
            map(_values_match, _to_value_list(got), _to_value_list(wanted))
        )
    return got == wanted


def _sort_key(value):
    if isinstance(value, (dict, list, tuple)):
        # Put doubles last in the sort key because their trailing digits may differ.
        parts = sorted(_to_value_list(value), key=lambda part: isinstance(part, float))
        return "".join(f"{_sort_key(part)}|" for part in parts)
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return f"{value + 0.0:.17e}" if isinstance(value, float) else repr(value)
