"""Standard queries: each analysis with its default settings, taking a SparkSession and a table directory.

The directory contains ``feed_actions``, ``message_actions``, ``feed_lines``, ``message_lines``,
``experiments`` and ``campaigns``, each as ``<name>.parquet``. Queries that run a job write to new
output directories under ``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference.
"""
