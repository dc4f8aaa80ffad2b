"""Helpers for exactly-once ``foreachBatch`` writes and periodic table maintenance."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.session import tuned
from tillstream.sources.snapshots import Batch
from tillstream.sources.tables import Table
from tillstream.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Pass instead of a trigger interval to process all available data and then stop.
AVAILABLE_NOW = "available-now"


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], object],
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its ``Batch`` identifier.

    After a crash, Spark replays the unfinished micro-batch with the same identifier, which lets
    tables write idempotently. A new checkpoint gets a new query ID, so its batches are never
    mistaken for replays.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, Batch(query_id.result(), batch_id))

    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
    )
    with tuned(stream_df.sparkSession):
        query = writer.start()
    query_id.set_result(str(query.id))
    return query


def routine_upkeep(
    table: Table, batch: Batch, every: int, retention: timedelta
) -> None:
    """Once per ``every`` micro-batches, compact the table and delete this run's expired files."""
    if (batch.number + 1) % every == 0:
        table.compact()
        if isinstance(table, VersionedTable):
            table.remove_replaced(datetime.now(UTC) - retention)


class BackgroundMaintenance:
    """Runs ``routine_upkeep`` in a background thread so that it never blocks a micro-batch.

    Call the instance after each micro-batch. Runs scheduled while another is in progress are
    coalesced into one. Failures are logged, and the next run picks up the remaining work.
    """

    def __init__(self, tables: Sequence[Table], every: int, retention: timedelta):
        self._tables = tables
        self._every = every
        self._retention = retention
        self._worker = ThreadPoolExecutor(1, "upkeep")
        self._latest_turn: Future[None] = Future()

    def __call__(self, batch: Batch) -> None:
        if (batch.number + 1) % self._every == 0:
            self._latest_turn.cancel()
            self._latest_turn = self._worker.submit(self._tidy, batch)

    def _tidy(self, batch: Batch) -> None:
        for table in self._tables:
            try:
                routine_upkeep(table, batch, self._every, self._retention)
            except Exception:
                log.exception("the upkeep of %s failed", table.path)
