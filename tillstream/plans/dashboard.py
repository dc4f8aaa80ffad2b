"""Dashboard queries over the event table, for individual panels and full refreshes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.dashboard import REFRESH_SECONDS, Dashboard, iter_at_interval
from tillstream.jobs.export import export_in_display_order, read_export
from tillstream.operators import panels
from tillstream.operators.cleaning import clean_events
from tillstream.plans.ingest import IngestRun, replay_messages
from tillstream.scratch import create_workspace
from tillstream.sources.datasets import open_recorded_topic, stored_events, table_path


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI tiles as raw values and display text."""
    return panels.with_kpi_text(panels.kpis(stored_events(spark, data_dir)))


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each event type, ordered by descending count."""
    return panels.with_shares(
        panels.type_counts(stored_events(spark, data_dir))
    ).orderBy("place")


def events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by minute and type for the timeline panel."""
    return panels.minute_counts(stored_events(spark, data_dir))


def topic_events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by minute and type from raw topic messages, bypassing the event table."""
    return panels.minute_counts(
        clean_events(open_recorded_topic(spark, data_dir).read())
    )


def purchase_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of purchase amounts with 30 equal-width bins."""
    return panels.amount_histogram(stored_events(spark, data_dir))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest events with their display text."""
    candidates_df = panels.latest_candidates(stored_events(spark, data_dir))
    return panels.with_event_text(panels.newest_events(candidates_df))


def export_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full event table in display order and read it back with row numbers."""
    workspace = create_workspace(spark, "export")
    export_in_display_order(stored_events(spark, data_dir), workspace.path)
    return read_export(spark, workspace.path)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all panels from a single snapshot of the event table and return the stored result."""
    workspace = create_workspace(spark, "dashboard")
    dashboard = Dashboard(spark, table_path(data_dir, "stored_events"), workspace.path)
    dashboard.refresh()
    return dashboard.panels()


def topic_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, refreshing the panels after each ingested micro-batch.

    The ``last_ingested`` tile is excluded because it differs on every run.
    """
    with replay_messages(spark, data_dir) as replay:
        run = IngestRun(spark, replay.inbox)
        dashboard = Dashboard(spark, run.table.path, run.folder / "dashboard")
        for _ in replay:
            run.catch_up(after_batch=lambda _: dashboard.refresh())
    is_last_ingested_tile = (F.col("panel") == "kpi") & (
        F.col("label") == "last_ingested"
    )
    return dashboard.panels().filter(~is_last_ingested_tile)


def dashboard_reads_during_writes(
    spark: SparkSession, data_dir: str, seconds: float = REFRESH_SECONDS
) -> DataFrame:
    """Refresh the dashboard at a fixed interval during concurrent ingestion, compaction and vacuum.

    Returns one row per refresh. A refresh is ``consistent`` if its event count equals the number
    appended up to the version it read, with no partial writes or duplicates from compaction.
    """
    refresh_log = []
    with replay_messages(spark, data_dir) as replay, ThreadPoolExecutor(3) as pool:
        run = IngestRun(spark, replay.inbox)
        dashboard = Dashboard(spark, run.table.path, run.folder / "dashboard")
        batches = iter(replay)
        next(batches)
        run.catch_up()
        for refresh_no in iter_at_interval(seconds):
            has_new_batch = next(batches, None) is not None
            ingest_future = pool.submit(run.catch_up)
            compaction_future = pool.submit(run.table.compact)
            # Safe to vacuum: no version this refresh can read references already replaced files.
            vacuum_future = pool.submit(run.table.remove_replaced, datetime.now(UTC))
            refresh_result = dashboard.refresh()
            ingest_future.result()
            compaction_result = compaction_future.result()
            compacted_segments = compaction_result.removed if compaction_result else []
            refresh_log.append(
                {
                    "refresh_no": refresh_no,
                    "table_version": refresh_result.table_version,
                    "events_shown": refresh_result.total_events,
                    "events_appended": _count_appended_events(
                        run, refresh_result.table_version
                    ),
                    "files_compacted": sum(
                        segment.files for segment in compacted_segments
                    ),
                    "folders_vacuumed": len(vacuum_future.result()),
                }
            )
            if not has_new_batch:
                break
    refreshes_df = spark.createDataFrame(pa.Table.from_pylist(refresh_log))
    return refreshes_df.withColumn(
        "consistent", F.col("events_shown") == F.col("events_appended")
    )


def _count_appended_events(run: IngestRun, version: int) -> int:
    history_df = run.table.history(limit=run.table.snapshot().version + 1)
    appends_df = history_df.filter(
        (F.col("op_name") == "append") & (F.col("table_version") <= version)
    )
    return appends_df.agg(F.sum("records_added")).first()[0]
