"""Predefined jobs and reports over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output use a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL,
the matching ``*_sql`` module provides a DuckDB reference query, and the tests compare the two.
"""
