"""Predefined queries over a directory of the standard Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. The ``*_sql`` module
next to a query module provides brute-force DuckDB SQL reference implementations for the tests.
"""
