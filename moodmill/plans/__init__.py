"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Companion ``*_sql`` modules provide DuckDB reference implementations for queries that can be expressed
in SQL. Tests compare the Spark results against them.
"""
