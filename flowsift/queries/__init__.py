"""Predefined jobs over a directory of Parquet tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output use a new workspace under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
equivalent DuckDB queries, which the tests use as an independent reference.
"""
