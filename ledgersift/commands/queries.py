"""Commands to list and run the built-in queries."""

import inspect

from pyspark.sql import SparkSession

from ledgersift.plans.catalog import all_queries
from ledgersift.reporting import as_table


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a built-in query on a directory of tables; preview the result or write it to --output."""
    catalog = all_queries()
    if name not in catalog:
        raise SystemExit(
            f"unknown query {name!r}; 'ledgersift list-queries' names them all"
        )
    result_df = catalog[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        print(as_table(result_df))


def list_queries(spark: SparkSession) -> None:
    """List the built-in queries and their descriptions."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")
