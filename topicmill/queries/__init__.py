"""Predefined jobs and reports over a folder of Parquet tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Intermediate output is written to a
new folder under ``spark.checkpoint.dir``; to customize paths and settings, call the ``plans``
directly. Each ``*_SQL`` constant is the DuckDB equivalent of the query above it.
"""
