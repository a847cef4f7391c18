"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a warehouse or a directory of Parquet tables and is never modified: a query that wraps
a job runs it against a new warehouse in the cluster's checkpoint directory and returns the stored
output. Dates default to the January 2018 close and can be overridden with keyword arguments.

Each module ``NAME`` has a matching ``NAME_sql`` module with equivalent DuckDB SQL, used by the tests.
"""
