"""The main streaming job, which ingests JSON messages from a topic into the event table."""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.cleaning import (
    events_or_rejections,
    kept_events,
    parse_messages,
)
from tillstream.schema import POSITION_COLUMNS, STORED_COLUMNS
from tillstream.scratch import cached
from tillstream.settings import DEFAULT_TRIGGER, Settings
from tillstream.sources.snapshots import Batch
from tillstream.sources.tables import Table, open_table
from tillstream.sources.topics import StartingOffsets, Topic, open_topic
from tillstream.streaming.batches import BackgroundMaintenance, start_foreach_batch
from tillstream.streaming.progress import ProgressLog

log = logging.getLogger(__name__)

# Name of the observed metrics (``received`` and ``dropped``) in each query progress report.
OBSERVATION_NAME = "ingest"

# Hourly at the default trigger interval.
MAINTENANCE_INTERVAL_BATCHES = 360


def ingest(
    spark: SparkSession,
    source: str | None = None,
    topic: str | None = None,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    *,
    trigger: str | None = None,
    table_format: str | None = None,
    start: StartingOffsets = "latest",
    batch_limit: int | None = None,
    quarantine_path: str | None = None,
    progress_path: str | None = None,
    drop_redeliveries: bool | str = False,
    upkeep_every: int = MAINTENANCE_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Start ingestion, reading unspecified settings from the environment (see ``Settings``).

    Every ``upkeep_every`` micro-batches (0 to disable), a background thread compacts the tables
    and deletes files that this run wrote and replaced, once they are past retention. See
    ``start_ingest`` for the other options.
    """
    settings = Settings.resolve(
        source=source,
        topic=topic,
        table_path=table_path,
        checkpoint_path=checkpoint_path,
        trigger=trigger,
        table_format=table_format,
    )
    table = open_table(spark, settings.require("table_path"), settings.table_format)
    quarantine = None
    if quarantine_path:
        quarantine = open_table(spark, quarantine_path, settings.table_format)
    source_topic = open_topic(
        spark, settings.source, settings.topic, batch_limit=batch_limit
    )
    progress = ProgressLog(source_topic, progress_path) if progress_path else None
    tables = [
        *filter(None, (table, quarantine)),
        *(progress.tables if progress else ()),
    ]
    maintenance = BackgroundMaintenance(
        tables, upkeep_every, timedelta(hours=settings.retention_hours)
    )
    return start_ingest(
        source_topic,
        table,
        settings.require("checkpoint_path"),
        trigger=settings.trigger,
        start=start,
        quarantine=quarantine,
        progress=progress,
        drop_redeliveries=drop_redeliveries,
        after_batch=maintenance if upkeep_every else None,
    )


def start_ingest(
    topic: Topic,
    table: Table,
    checkpoint: str,
    *,
    trigger: str = DEFAULT_TRIGGER,
    start: StartingOffsets = "latest",
    keep: Sequence[str] = (),
    quarantine: Table | None = None,
    progress: ProgressLog | None = None,
    drop_redeliveries: bool | str = False,
    after_batch: Callable[[Batch], object] | None = None,
) -> StreamingQuery:
    """Append valid events from the topic to the table, committing one version per micro-batch.

    ``start`` sets the starting offsets for the first run only. ``keep`` lists additional message
    columns to store. ``quarantine`` receives rejected messages with their rejection reasons, and
    ``progress`` records per-batch metrics. ``drop_redeliveries`` deduplicates events, either over
    the whole stream or within an interval such as ``"7 days"``. ``after_batch`` is called after
    each micro-batch is committed, and again if that micro-batch is replayed.
    """
    passthrough_cols = list(
        dict.fromkeys([*keep, *(POSITION_COLUMNS if progress else ())])
    )
    if passthrough_cols and drop_redeliveries:
        raise ValueError(
            "an event that is stored once has no single message to keep or to count"
        )
    if progress and start == "latest":
        progress.start_at_end()
    metrics = (
        F.count("*").alias("received"),
        F.count_if(~F.col("kept")).alias("dropped"),
    )
    parsed_df = parse_messages(topic.stream(checkpoint, start)).observe(
        OBSERVATION_NAME, *metrics
    )
    include_rejected = quarantine or progress
    stream_df = (events_or_rejections if include_rejected else kept_events)(
        parsed_df, passthrough_cols
    )
    if drop_redeliveries:
        stream_df = deduplicate_events(
            stream_df, None if drop_redeliveries is True else drop_redeliveries
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        started_at = datetime.now(UTC)
        is_rejected = F.isnotnull("rejected")
        with cached(batch_df) if include_rejected else nullcontext():
            valid_df = (
                batch_df.filter(~is_rejected).select(*keep, *STORED_COLUMNS)
                if include_rejected
                else batch_df
            )
            table.append(valid_df, batch)
            if quarantine:
                quarantine.append(
                    batch_df.filter(is_rejected).select("rejected.*"), batch
                )
            log.info(
                "micro-batch %d of %s is in %s", batch.number, topic.name, table.path
            )
            if after_batch:
                after_batch(batch)
            if progress:
                progress.record(
                    batch_df.withColumn("dropped", is_rejected), batch, started_at
                )

    return start_foreach_batch(stream_df, write_batch, checkpoint, trigger, "update")


def start_append(
    stream_df: DataFrame, table: Table, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append an already typed stream to the table, adding any new columns to its schema."""
    return start_foreach_batch(stream_df, table.append, checkpoint, trigger)


def deduplicate_events(
    events: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Deduplicate an event stream that is written in update mode.

    Duplicates differ only in message time and processing time. Each costs one state store lookup,
    regardless of table size. State is unbounded unless ``watermark_delay`` sets the processing
    time after which an event may be evicted. Events are never dropped for arriving late.
    """
    key_cols = [
        name for name in events.columns if name not in ("kafka_ts", "ingested_at")
    ]
    if watermark_delay:
        return events.withWatermark(
            "ingested_at", watermark_delay
        ).dropDuplicatesWithinWatermark(key_cols)
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. It emits every
    # event updated by the micro-batch; new events are those with a single processing time.
    return (
        events.groupBy(key_cols)
        .agg(
            F.min("kafka_ts").alias("kafka_ts"),
            F.min("ingested_at").alias("ingested_at"),
            F.max("ingested_at").alias("last_seen"),
        )
        .filter(F.col("ingested_at") == F.col("last_seen"))
        .select(*events.columns)
    )
