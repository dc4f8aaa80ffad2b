"""From the recorded topic to the event table, including rehearsals of restarts and upkeep."""

from datetime import UTC, datetime, timedelta
from itertools import islice

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import instant, utc_date
from tillstream.jobs.recover import recover_quarantined
from tillstream.operators import cleaning
from tillstream.schema import DEFAULT_TOPIC, EVENT_IDENTITY, POSITION_COLUMNS
from tillstream.scratch import create_workspace
from tillstream.settings import DEFAULT_RETENTION_HOURS, DEFAULT_TRIGGER
from tillstream.sources.datasets import open_recorded_topic, table_path
from tillstream.sources.replay import (
    NUM_REPLAY_BATCHES,
    Replay,
    assign_time_buckets,
    assign_replay_batches,
)
from tillstream.sources.snapshots import Batch
from tillstream.sources.tables import read_events
from tillstream.sources.topics import FileTopic, StartingOffsets
from tillstream.sources.versioned import ADDED_IN_COL, VersionedTable
from tillstream.streaming.batches import AVAILABLE_NOW
from tillstream.streaming.ingest import ingest, start_ingest
from tillstream.streaming.progress import ProgressLog

FIRST_START = datetime(2025, 4, 6, 17, tzinfo=UTC)


class PlannedCrash(RuntimeError):
    """Raised on purpose, to rehearse recovery."""


class IngestRun:
    """An event table and its checkpoint in a fresh workspace, fed from a folder of messages."""

    def __init__(self, spark: SparkSession, messages_path: str):
        self.folder = create_workspace(spark, "ingest")
        self.topic = FileTopic(spark, messages_path)
        self.table = VersionedTable(spark, self.folder / "events")
        self.checkpoint = self.folder / "checkpoint"

    def catch_up(self, start: StartingOffsets = "earliest", **options: object) -> None:
        """Start from the checkpoint, ingest what has arrived, and stop."""
        start_ingest(
            self.topic,
            self.table,
            self.checkpoint,
            trigger=AVAILABLE_NOW,
            start=start,
            **options,
        ).awaitTermination()


def replay_messages(
    spark: SparkSession, data_dir: str, count: int = NUM_REPLAY_BATCHES
) -> Replay:
    return Replay.in_order_of(
        open_recorded_topic(spark, data_dir).read(), "msg_ts", count
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: the whole topic as clean events with their positions, in one batch."""
    return cleaning.clean_events(
        open_recorded_topic(spark, data_dir).read(), keep=POSITION_COLUMNS
    )


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that ingest drops, with their size and the reasons."""
    rejected = cleaning.rejected_messages(open_recorded_topic(spark, data_dir).read())
    size = F.octet_length("msg_value").cast("bigint").alias("value_bytes")
    return rejected.select(*POSITION_COLUMNS, "msg_ts", size, "reasons")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into a new event table, and read that back."""
    folder = create_workspace(spark, "ingest")
    ingest(
        spark,
        table_path(data_dir, "topic_messages"),
        DEFAULT_TOPIC,
        folder / "events",
        folder / "checkpoint",
        trigger=AVAILABLE_NOW,
        start="earliest",
    ).awaitTermination()
    return read_events(spark, folder / "events")


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after restarts that follow a clean stop, a crash and no new input.

    The crash comes at the worst moment: the table has the micro-batch, the checkpoint does not.
    """

    def crash(batch: Batch) -> None:
        raise PlannedCrash(f"after writing micro-batch {batch.number}")

    with replay_messages(spark, data_dir) as replay:
        run = IngestRun(spark, replay.inbox)
        replay.deliver()
        run.catch_up()
        replay.deliver()
        try:
            run.catch_up(after_batch=crash)
        except StreamingQueryException as failure:
            if PlannedCrash.__name__ not in str(failure):
                raise
        for _ in replay:
            run.catch_up()
        run.catch_up()
    return run.table.read()


def stream_start_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = FIRST_START
) -> DataFrame:
    """The event table of a job that first started at ``first_start`` and skipped the backlog.

    The later messages arrive in two lots while the job is stopped, and none of them is skipped.
    """
    messages = open_recorded_topic(spark, data_dir).read()
    before_start = F.col("msg_ts") < instant(first_start)
    later_lot = 1 + assign_time_buckets(
        messages.filter(~before_start), "msg_ts", NUM_REPLAY_BATCHES - 1
    )
    placed = assign_replay_batches(
        messages, F.when(before_start, 0).otherwise(later_lot), NUM_REPLAY_BATCHES
    )
    with Replay(
        placed, F.col("instalment"), NUM_REPLAY_BATCHES, messages.columns
    ) as replay:
        run = IngestRun(spark, replay.inbox)
        for _ in replay:
            run.catch_up(start="latest")
    return run.table.read()


def stream_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many messages were stored and how many quarantined for which first reason."""
    with replay_messages(spark, data_dir) as replay:
        run = IngestRun(spark, replay.inbox)
        quarantine = VersionedTable(spark, run.folder / "quarantine")
        for _ in replay:
            run.catch_up(quarantine=quarantine)
    stored = run.table.read().select(F.col("kafka_ts").alias("msg_ts"))
    outcome = F.coalesce(F.get("reasons", 0), F.lit("stored"))
    return (
        stored.unionByName(quarantine.read(), allowMissingColumns=True)
        .groupBy(utc_date("msg_ts").alias("msg_day"), outcome.alias("outcome"))
        .agg(F.count("*").alias("messages"))
    )


def quarantine_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after two recoveries from its quarantine, with the ``recovered`` rows."""
    run = IngestRun(spark, table_path(data_dir, "topic_messages"))
    quarantine = VersionedTable(spark, run.folder / "quarantine")
    run.catch_up(quarantine=quarantine)
    ingested = run.table.latest_version()
    for _ in range(2):
        recover_quarantined(quarantine, run.table)
    rows = run.table.read(with_added_in=True)
    return rows.withColumn("recovered", F.col(ADDED_IN_COL) > ingested).drop(
        ADDED_IN_COL
    )


def stream_ingest_with_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after ingest, a compaction, more ingest, a due vacuum and more ingest."""
    with replay_messages(spark, data_dir, count=4) as replay:
        run = IngestRun(spark, replay.inbox)
        for _ in islice(replay, 2):
            run.catch_up()
        run.table.compact()
        past_retention = datetime.now(UTC) + timedelta(
            hours=DEFAULT_RETENTION_HOURS + 1
        )
        replay.deliver()
        run.catch_up()
        run.table.vacuum(now=past_retention)
        for _ in replay:
            run.catch_up()
    run.table.history().write.parquet(run.folder / "history")
    return run.table.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table when ingest stores each event once, across micro-batches and restarts."""
    with replay_messages(spark, data_dir) as replay:
        run = IngestRun(spark, replay.inbox)
        for _ in replay:
            run.catch_up(drop_redeliveries=True)
    return run.table.read().select(*EVENT_IDENTITY, "kafka_ts")


def stream_progress_report(
    spark: SparkSession, data_dir: str, trigger: str = DEFAULT_TRIGGER
) -> DataFrame:
    """Per timed micro-batch: the rows read and dropped, the time taken and the backlog left.

    Each instalment of the topic arrives while the micro-batch for the one before is running.
    """
    messages = open_recorded_topic(spark, data_dir).read()
    placed = assign_replay_batches(
        messages,
        assign_time_buckets(messages, "msg_ts", NUM_REPLAY_BATCHES),
        NUM_REPLAY_BATCHES,
    )
    with Replay(
        placed, F.col("instalment"), NUM_REPLAY_BATCHES, messages.columns
    ) as replay:
        run = IngestRun(spark, replay.inbox)
        arrivals = iter(replay)
        progress = ProgressLog(run.topic, run.folder / "progress")
        next(arrivals)
        query = start_ingest(
            run.topic,
            run.table,
            run.checkpoint,
            trigger=trigger,
            start="earliest",
            progress=progress,
            after_batch=lambda _: next(arrivals, None),
        )
        try:
            while progress.recorded < NUM_REPLAY_BATCHES:
                if query.awaitTermination(0.1):
                    break
        finally:
            query.stop()
    return progress.report(trigger)
