"""Validate, publish, ingest, maintain and analyse e-commerce event data with Spark."""

__version__ = "0.1.0"
