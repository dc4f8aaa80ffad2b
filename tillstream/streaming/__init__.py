"""Structured Streaming jobs that recover from their checkpoints without data loss or duplicates."""
