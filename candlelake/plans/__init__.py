"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a dataset directory, as described in ``sources.datasets``. Queries that write tables
run the production jobs in a scratch lake and read the output back. The companion ``*_sql`` modules
define equivalent DuckDB SQL, used as the reference in tests.
"""
