"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)``, returns a DataFrame and is listed in ``catalog``. Queries
that run a job write its output to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules provide equivalent DuckDB SQL, which the tests use as a reference.
"""
