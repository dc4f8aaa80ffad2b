"""Jobs that recover missing events from retained topic messages or from the quarantine table."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstream.functions.times import HOUR, floor_time, instant
from tillstream.operators.cleaning import clean_events, kept_events
from tillstream.operators.duplicates import DELIVERY_COLUMNS, missing_deliveries
from tillstream.operators.periods import Periods
from tillstream.operators.repair import repair_messages
from tillstream.scratch import create_workspace
from tillstream.session import get_shuffle_partitions
from tillstream.sources.snapshots import Batch
from tillstream.sources.tables import Table
from tillstream.sources.topics import Topic
from tillstream.sources.versioned import VersionedTable
from tillstream.storage import create_parquet_writer


def merge_replay(
    topic: Topic, table: Table, before: datetime | None = None, *, times: int = 1
) -> None:
    """Replay the topic and insert any events missing from the table in a single commit.

    Only table rows that overlap the topic in message time are compared. A message that the ingest
    job has not yet read would be written by both jobs. To avoid duplicates, restart ingest first
    and set ``before`` to a timestamp that it has already passed.

    The topic is read and cleaned once. Its events are replayed ``times`` times, each time against
    the table's current state.
    """
    messages = topic.read()
    if before:
        messages = messages.filter(F.col("msg_ts") < instant(before))
    with create_workspace(messages.sparkSession, "replay") as workspace:
        events = _save_uncompressed(
            clean_events(messages).select(*DELIVERY_COLUMNS), workspace.path
        )
        periods, duplicate_bound = _get_periods_and_duplicate_bound(events)
        for _ in range(times):
            overlapping = table.read().filter(periods.overlap("kafka_ts"))
            missing = missing_deliveries(events, overlapping, duplicate_bound)
            table.append(
                missing.withColumn("ingested_at", F.current_timestamp()),
                skip_empty=True,
            )


def _save_uncompressed(events: DataFrame, path: str) -> DataFrame:
    """Write events as uncompressed Parquet and read them back.

    Spark sizes input partitions by bytes, so compression would increase memory use per task.
    """
    create_parquet_writer(events).parquet(path, compression="none")
    return events.sparkSession.read.schema(events.schema).parquet(path)


def _get_periods_and_duplicate_bound(events: DataFrame) -> tuple[Periods, float]:
    """Compute the message time periods and an upper bound on copies per delivery in one pass.

    Each hour is hash-bucketed by message time, so all copies of a delivery share a bucket.
    """
    bucket = F.pmod(
        F.xxhash64("kafka_ts"), 4 * get_shuffle_partitions(events.sparkSession)
    )
    counts = events.groupBy(floor_time("kafka_ts", HOUR).alias("hour"), bucket).count()
    observation = Observation()
    periods = Periods.covering(
        counts.observe(observation, F.max("count").alias("events")), "hour"
    )
    # Spark optimizes away a plan that turns out to be empty, along with its observed metrics.
    return periods, math.inf if periods.ranges == [] else observation.get["events"]


def recover_quarantined(quarantine: VersionedTable, table: VersionedTable) -> None:
    """Move repairable quarantined messages into the event table exactly once.

    The event table records the last quarantine version applied, so a crash between the append and
    the quarantine cleanup creates no duplicates. Ingest may keep running. Unrepairable messages
    stay in quarantine unchanged.
    """

    def get_unrepairable(messages: DataFrame) -> DataFrame:
        return (
            repair_messages(messages).filter(~F.col("kept")).select(*messages.columns)
        )

    snapshot = quarantine.snapshot()
    if (
        not snapshot.rows
        or repair_messages(quarantine.read(snapshot.version)).filter("kept").isEmpty()
    ):
        return
    last_applied = table.snapshot().batches.get(quarantine.path, -1)
    repaired = repair_messages(quarantine.read(snapshot.version, after=last_applied))
    table.append(kept_events(repaired), Batch(quarantine.path, snapshot.version))
    quarantine.keep_only(snapshot, get_unrepairable)
