"""Validate outgoing events and publish them to a new topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.publish import publish_drafts, publish_valid, publish_whole_runs
from tillstream.operators.publishing import (
    decode_published_messages,
    prepare_payload_messages,
    prepare_stored_event_messages,
)
from tillstream.operators.validation import check_datetimes, validate_payloads
from tillstream.plans.ingest import IngestRun
from tillstream.schema import DEFAULT_TOPIC, EVENT_IDENTITY
from tillstream.scratch import save, create_workspace
from tillstream.sources.datasets import load, stored_events
from tillstream.sources.folders import union_by_name
from tillstream.sources.topics import FileTopic
from tillstream.sources.versioned import VersionedTable

_PUBLISHED_COLUMNS = (
    "key_hex",
    "event_id",
    "user_id",
    "event_type",
    "product_id",
    "amount",
    "time_text",
)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run strict validation on each outbox payload and list all of its violations."""
    validated = validate_payloads(
        load(spark, data_dir, "outbox_payloads"), F.col("payload")
    )
    return validated.select("payload_id", "is_valid", "violations")


def check_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each payload's timestamp is a full date-time with a time zone, and parse it."""
    checked = check_datetimes(
        load(spark, data_dir, "outbox_payloads"), F.col("payload")
    )
    return checked.select("payload_id", "time_text", "is_datetime", "instant")


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each producer run until its first invalid draft; return the published messages."""
    workspace = create_workspace(spark, "publish")
    stopped_runs = publish_drafts(
        load(spark, data_dir, "event_drafts"), workspace / "topic", DEFAULT_TOPIC
    )
    stopped_runs.write.parquet(workspace / "stopped_runs")
    published = decode_published_messages(
        FileTopic(spark, workspace / "topic").read(with_run=True)
    )
    return published.select(
        F.col("msg_offset").alias("draft_id"), "run_id", *_PUBLISHED_COLUMNS
    )


def publish_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only fully valid runs; count submitted, invalid and published payloads per run."""
    workspace = create_workspace(spark, "publish")
    topic = FileTopic(spark, workspace / "topic")
    run_results = publish_whole_runs(
        prepare_payload_messages(load(spark, data_dir, "outbox_payloads")), topic
    )
    run_results.filter(F.col("bad") > 0).write.parquet(workspace / "refused_runs")
    counts = (
        topic.read(with_run=True).groupBy("run_id").agg(F.count("*").alias("published"))
    )
    return (
        run_results.drop("violations")
        .join(counts, "run_id", "left")
        .fillna(0, ["published"])
    )


def republish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the event table and return the messages. Invalid rows are saved separately."""
    workspace = create_workspace(spark, "publish")
    topic = FileTopic(spark, workspace / "topic")
    invalid = publish_valid(
        prepare_stored_event_messages(stored_events(spark, data_dir)), topic
    )
    invalid.write.parquet(workspace / "set_aside")
    published = decode_published_messages(topic.read()).select(*_PUBLISHED_COLUMNS)
    return published.withColumn("user_id", F.col("user_id").cast("int"))


def publish_ingest_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payload as rejected by the producer, dropped by ingest or stored."""
    workspace = create_workspace(spark, "publish")
    run = IngestRun(spark, workspace / "topic")
    invalid = publish_valid(
        prepare_payload_messages(load(spark, data_dir, "outbox_payloads")), run.topic
    )
    rejected = save(invalid, workspace / "refused")
    quarantine = VersionedTable(spark, workspace / "quarantine")
    run.catch_up(keep=["msg_offset"], quarantine=quarantine)

    payload_id = F.col("msg_offset").alias("payload_id")
    return union_by_name(
        run.table.read().select(
            payload_id, F.lit("stored").alias("outcome"), *EVENT_IDENTITY
        ),
        quarantine.read().select(payload_id, F.lit("dropped").alias("outcome")),
        rejected.select("payload_id", F.lit("refused").alias("outcome")),
    )
