"""Check that each catalog query with DuckDB reference SQL returns the same rows as that SQL."""

import importlib
import importlib.util
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgersift.plans.catalog import all_queries
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_matches_sql


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_REFERENCE_SQL = [
    query for query in all_queries().values() if get_reference_sql(query)
]


@pytest.fixture(scope="module")
def empty_data(tiny_data, tmp_path_factory):
    """Return a data directory with the model tables and empty copies of all other tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(tiny_data).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem.startswith("model_") else table[:0], data_dir / path.name
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def awkward_data(spark, tiny_data, tmp_path_factory):
    """Return a data directory with the model tables and synthetic edge cases in all other tables."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for path in Path(tiny_data).glob("model_*.parquet"):
        shutil.copyfile(path, data_dir / path.name)
    write_edge_case_tables(spark, data_dir, seed=1)
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_data, query):
    assert_matches_sql(
        query(spark, awkward_data), get_reference_sql(query), awkward_data
    )


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, small_data, query):
    assert_matches_sql(query(spark, small_data), get_reference_sql(query), small_data)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_empty_tables(spark, empty_data, query):
    assert_matches_sql(query(spark, empty_data), get_reference_sql(query), empty_data)
