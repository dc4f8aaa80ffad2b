"""Batch jobs that write to a topic or a table."""
