"""Event table lifecycle: versioning, schema evolution, merges, compaction and vacuum."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import instant
from tillstream.jobs.recover import merge_replay
from tillstream.jobs.rollup import MinuteRollup
from tillstream.operators import upkeep
from tillstream.operators.panels import kpis
from tillstream.scratch import materialize, create_workspace
from tillstream.session import tuned
from tillstream.settings import DEFAULT_RETENTION_HOURS
from tillstream.sources.datasets import (
    SCHEMAS,
    load,
    open_recorded_topic,
    stored_events,
    table_path,
)
from tillstream.sources.folders import stream_files, with_utc_times
from tillstream.sources.versioned import ADDED_IN_COL, VersionedTable
from tillstream.streaming.batches import AVAILABLE_NOW
from tillstream.streaming.ingest import start_append

# The ingest times at which the event table's second and third versions begin.
VERSION_STARTS = (datetime(2025, 3, 12, tzinfo=UTC), datetime(2025, 3, 21, tzinfo=UTC))

# Load the table as small files to simulate the output of frequent micro-batches.
MIN_SMALL_FILES = 24
MAX_SMALL_FILE_ROWS = 250_000

# When the directory listing was captured.
LISTED_AT = datetime(2025, 3, 31, tzinfo=UTC)


def load_in_versions(
    events: DataFrame, version_starts: Sequence[datetime] = VERSION_STARTS
) -> VersionedTable:
    """Copy events to a new table as many small files, with one version per ingest time range."""
    spark = events.sparkSession
    table = VersionedTable(spark, create_workspace(spark, "table").path)
    rows_per_file = min(
        math.ceil(events.count() / MIN_SMALL_FILES), MAX_SMALL_FILE_ROWS
    )
    batches = []
    for start, end in pairwise([None, *version_starts, None]):
        df = events.filter(F.col("ingested_at") >= instant(start)) if start else events
        batches.append(df.filter(F.col("ingested_at") < instant(end)) if end else df)
    table.append_each(batches, rows_per_file)
    return table


def table_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table as of version 0, version 1 and the current version."""
    table = load_in_versions(stored_events(spark, data_dir))
    versions = {"0": table.read(0), "1": table.read(1), "current": table.read()}
    labelled = (
        df.select(F.lit(name).alias("read_as"), "*") for name, df in versions.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the event table and return it with row versions and file counts before and after."""
    table = load_in_versions(stored_events(spark, data_dir))
    before = table.snapshot()
    after = table.compact() or before
    return table.read(with_added_in=True).withColumns(
        {
            "files_before": F.lit(before.files).cast("bigint"),
            "files_after": F.lit(after.files).cast("bigint"),
        }
    )


def event_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit history after three appends and a compaction, newest first."""
    table = load_in_versions(stored_events(spark, data_dir))
    table.compact()
    return table.history()


def table_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacuum a compacted table before retention expires, then after: a dry run and two real runs.

    Return one row per stage with the deleted and remaining file counts and the table's KPIs.
    """
    table = load_in_versions(stored_events(spark, data_dir))
    compacted_at = datetime.fromisoformat(
        (table.compact() or table.snapshot()).committed_at
    )
    expiry = compacted_at + timedelta(hours=DEFAULT_RETENTION_HOURS)
    pre_expiry = expiry - timedelta(hours=1)
    post_expiry = expiry + timedelta(hours=1)
    stage_metrics = []
    for stage, now in (
        ("early", pre_expiry),
        ("dry_run", post_expiry),
        ("due", post_expiry),
        ("again", post_expiry),
    ):
        expired_files = table.vacuum(now=now, dry_run=stage == "dry_run")
        metrics = kpis(table.read()).select(
            F.lit(stage).alias("stage"),
            expired_files.agg(F.count_if("deleted")).scalar().alias("files_deleted"),
            table.files_on_disk().agg(F.count("*")).scalar().alias("files_on_disk"),
            "total_events",
            "unique_users",
            "purchase_revenue",
        )
        stage_metrics.append(materialize(metrics))
    return reduce(DataFrame.unionByName, stage_metrics)


def table_append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stream of imported events that adds a column, and return the event table."""
    workspace = create_workspace(spark, "table")
    table = VersionedTable(spark, workspace / "events")
    table.append(stored_events(spark, data_dir))
    source_path = table_path(data_dir, "imported_events")
    imported = with_utc_times(
        stream_files(spark, source_path, SCHEMAS["imported_events"])
    )
    start_append(
        imported, table, workspace / "checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return table.read()


def replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the replayed topic twice and return the event table with an ``inserted`` flag."""
    table = VersionedTable(spark, create_workspace(spark, "table").path)
    # Only a tuned session writes the timestamp statistics that let a replay skip older rows.
    with tuned(spark):
        original = table.append(stored_events(spark, data_dir))
    merge_replay(open_recorded_topic(spark, data_dir), table, times=2)
    events = table.read(with_added_in=True)
    return events.withColumn("inserted", F.col(ADDED_IN_COL) > original.version).drop(
        ADDED_IN_COL
    )


def minute_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute rollup after upserting the same late batch of imported events twice."""
    rollup = MinuteRollup(spark, create_workspace(spark, "rollup").path)
    rollup.fold_in(stored_events(spark, data_dir), batch_no=0)
    for _ in range(2):
        rollup.fold_in(load(spark, data_dir, "imported_events"), batch_no=1)
    return rollup.read()


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the large table's last ten operations, with metrics for files added and removed."""
    commits = load(spark, data_dir, "table_commits")
    entries = load(spark, data_dir, "commit_files")
    return upkeep.recent_operations(commits, entries)


def vacuum_dry_run(
    spark: SparkSession, data_dir: str, now: datetime = LISTED_AT
) -> DataFrame:
    """List the large table's files that a vacuum with seven-day retention would delete."""
    return upkeep.find_vacuum_candidates(
        load(spark, data_dir, "folder_files"),
        load(spark, data_dir, "commit_files"),
        load(spark, data_dir, "table_commits"),
        cutoff=now - timedelta(hours=DEFAULT_RETENTION_HOURS),
    )


def compaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the large table's small live files to compaction groups."""
    return upkeep.group_small_files(load(spark, data_dir, "commit_files"))


def folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the large table's directory against its commit log.

    Report missing and orphaned files, and replaced files that hold duplicate rows.
    """
    listing = load(spark, data_dir, "folder_files")
    entries = load(spark, data_dir, "commit_files")
    return upkeep.audit_folder(listing, entries)
