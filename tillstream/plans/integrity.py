"""Event table integrity checks: completeness, duplicates, ordering and latency."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import duplicates, timing
from tillstream.operators.cleaning import clean_events
from tillstream.scratch import save, create_workspace
from tillstream.sources.datasets import open_recorded_topic, stored_events


def topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event table against the topic's valid messages, by hour."""
    topic_events = clean_events(open_recorded_topic(spark, data_dir).read())
    return duplicates.reconcile_by_hour(topic_events, stored_events(spark, data_dir))


def drop_redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the event table."""
    deduplicated = duplicates.deduplicate_events(stored_events(spark, data_dir))
    return save(deduplicated, create_workspace(spark, "deduplicated").path)


def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs shared by distinct events, where deduplicating on the ID alone would lose data."""
    return duplicates.id_collisions(stored_events(spark, data_dir))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose events were sent out of event-time order, with their maximum lateness."""
    return timing.out_of_order_by_user(stored_events(spark, data_dir))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event-to-topic and topic-to-table latency."""
    return timing.latency_by_day(stored_events(spark, data_dir))


def micro_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct ingest micro-batches from the event table to show stalls and catch-up periods."""
    return timing.micro_batches(stored_events(spark, data_dir))
