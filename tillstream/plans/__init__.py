"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the data directory. Any tables, topics and checkpoints they need are created
in a new workspace under ``spark.checkpoint.dir``. Each module's companion ``_sql`` module computes
the same results in DuckDB SQL, as an independent reference for the tests.
"""
