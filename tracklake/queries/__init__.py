"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the tables of :mod:`tracklake.model` as ``<name>.parquet`` and is never modified.
Queries that write data use a new folder under ``spark.checkpoint.dir``.

The ``*_SQL`` constant next to a query is a reference implementation in plain DuckDB SQL, not
designed to scale. It documents the logic, and the tests compare the two results.
"""
