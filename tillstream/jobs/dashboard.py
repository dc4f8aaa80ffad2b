"""Dashboard job that materializes the data for every panel for a front end to display."""

import itertools
import logging
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.rollup import MINUTE_KEYS, add_minute_counts
from tillstream.operators.summary import (
    build_panel_rows,
    build_timeline_rows,
    merge_summaries,
    summary_minutes,
    summary_stats,
    aggregate_events,
    with_recent_events,
)
from tillstream.scratch import cached
from tillstream.session import run_concurrently
from tillstream.sources.delta import DeltaTable
from tillstream.sources.keyed import KeyedTable, to_keyed_rows
from tillstream.sources.snapshots import Batch
from tillstream.sources.tables import find_table, read_events
from tillstream.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

REFRESH_SECONDS = 5

# How long replaced panel data is retained so that a front end can finish reading it.
PANEL_RETENTION = timedelta(minutes=10)

# The timeline is compacted when it reaches this many segment directories.
TIMELINE_FOLDERS = 30

_TIMELINE = "timeline"


@dataclass(frozen=True)
class RefreshResult:
    """The result of one refresh. ``notice`` is "no data" or "no purchases" where applicable."""

    table_version: int | None
    total_events: int
    notice: str | None


class Dashboard:
    """Computes panel data from the event table at ``table_path`` and writes it to ``output_dir``.

    All panels come from one snapshot of the event table and are published atomically: the
    ``panels`` table stores the small panels and references the matching version of the ``timeline``
    table. For a versioned Parquet table, a refresh is incremental: it reads only the rows added
    since the last refresh and writes only the affected minutes.
    """

    def __init__(self, spark: SparkSession, table_path: str, output_dir: str):
        self._spark = spark
        self._path = table_path.rstrip("/")
        self._summary = VersionedTable(spark, f"{output_dir}/summary")
        self._timeline = KeyedTable(spark, f"{output_dir}/{_TIMELINE}")
        self._panels = VersionedTable(spark, f"{output_dir}/panels")
        self._shown: RefreshResult | None = None

    def panels(self) -> DataFrame:
        """Return ``panel``, ``label``, ``moment`` and ``figure`` as of the last refresh."""
        snapshot = self._panels.snapshot()
        small_panels = self._panels.read(snapshot.version)
        return small_panels.union(
            build_timeline_rows(self._timeline.read(snapshot.batches[_TIMELINE]))
        )

    def refresh(self) -> RefreshResult:
        version = self._catch_up()
        if self._shown and version is not None and version == self._shown.table_version:
            return self._shown
        if len(self._timeline.snapshot().segments) >= TIMELINE_FOLDERS:
            self._timeline.compact()
        summary = self._summary.read()
        timeline_batch = Batch(_TIMELINE, self._timeline.latest_version())
        stats = summary_stats(summary)
        self._panels.replace(
            build_panel_rows(summary, (stats.least, stats.greatest)), timeline_batch
        )
        for table in (self._summary, self._timeline, self._panels):
            table.remove_replaced(datetime.now(UTC) - PANEL_RETENTION)

        notice = None
        if not stats.purchases:
            notice = "no purchases" if stats.events else "no data"
            log.warning("%s in %s yet", notice, self._path)
        self._shown = RefreshResult(version, stats.events, notice)
        return self._shown

    def _catch_up(self) -> int | None:
        """Update the summary and timeline, and return the event table's version if it has one."""
        event_table = find_table(self._spark, self._path)
        if not isinstance(event_table, VersionedTable | DeltaTable):
            self._take_in(read_events(self._spark, self._path), None, afresh=True)
            return None
        latest_version = event_table.latest_version()
        # First complete any refresh that was interrupted after writing one of the two tables.
        for version in (max(self._versions_seen()), latest_version):
            last_applied = min(self._versions_seen())
            batch = Batch(self._path, version)
            if last_applied >= version:
                continue
            if (
                isinstance(event_table, VersionedTable)
                and last_applied >= event_table.snapshot().base_version
            ):
                self._take_in(
                    event_table.read(version, after=last_applied), batch, afresh=False
                )
            else:
                self._take_in(event_table.read(version), batch, afresh=True)
        return latest_version

    def _versions_seen(self) -> list[int]:
        tables = (self._summary, self._timeline)
        return [table.snapshot().batches.get(self._path, -1) for table in tables]

    def _take_in(self, events: DataFrame, batch: Batch | None, afresh: bool) -> None:
        def write_timeline() -> None:
            if afresh:
                self._timeline.replace(
                    to_keyed_rows(summary_minutes(aggregates), MINUTE_KEYS), batch
                )
            else:
                add_minute_counts(self._timeline, summary_minutes(aggregates), batch)

        def write_summary() -> None:
            batch_summary = with_recent_events(aggregates, events)
            previous_summaries = [] if afresh else [self._summary.read()]
            self._summary.replace(
                merge_summaries(batch_summary, *previous_summaries), batch
            )

        with cached(aggregate_events(events)) as aggregates:
            run_concurrently(self._spark, write_timeline, write_summary)


def iter_at_interval(seconds: float = REFRESH_SECONDS) -> Iterator[int]:
    """Yield iteration numbers from 1, starting iterations at least ``seconds`` apart."""
    for iteration in itertools.count(1):
        next_start = time.monotonic() + seconds
        yield iteration
        time.sleep(max(0.0, next_start - time.monotonic()))
