"""Predefined queries over a folder of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new folder
under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries, which
the tests use as a reference.
"""
