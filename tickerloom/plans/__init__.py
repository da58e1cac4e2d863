"""Predefined queries that take `(spark, data_dir)` and read the standard Parquet tables.

Queries that wrap a full job run it in a new directory under `spark.checkpoint.dir` and return
its output. The `*_sql` modules hold the equivalent DuckDB reference queries used by the tests.
"""
