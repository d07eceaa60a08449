"""Predefined queries over a directory of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame; other parameters have defaults.
Modules ending in ``_sql`` define the equivalent queries in DuckDB SQL, and the tests compare the results.
"""
