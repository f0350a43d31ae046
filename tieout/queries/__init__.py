"""Predefined queries that run every job and report against a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that load data use an isolated store
under the session's scratch directory, so the tables in ``data_dir`` are never modified. Each query module has
a matching ``*_sql`` module with the equivalent DuckDB SQL; the tests compare their results.
"""
