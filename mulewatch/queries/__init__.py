"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of Parquet input tables.

Queries that also write tables accept an ``output_dir``, which defaults to a new subdirectory of the checkpoint directory.
The ``*_sql`` modules define the same results in DuckDB SQL, as an independent reference implementation for the tests.
"""
