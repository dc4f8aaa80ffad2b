"""Data sources and sinks: topics, tables and plain Parquet directories."""
