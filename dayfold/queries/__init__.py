"""Predefined queries that run each job against an extract, a directory with one Parquet table per input.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new sandbox
and never modify the extract. Each query module's ``*_sql`` counterpart defines the equivalent DuckDB SQL,
which the tests use to compute expected results.
"""
