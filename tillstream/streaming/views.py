"""Live views: materialized results that a streaming query updates incrementally.

Each view is stored in one folder, with its table in ``result`` and its checkpoint in
``checkpoint``. Any other process can read the table at any time with ``read_view``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.sources.keyed import KeyedTable
from tillstream.sources.snapshots import Batch
from tillstream.sources.tables import open_table
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming.batches import routine_upkeep, start_foreach_batch

MAINTENANCE_INTERVAL_BATCHES = 30

# Retention period for old versions of a view. Reads must finish within this time.
VIEW_RETENTION = timedelta(hours=1)


@dataclass(frozen=True)
class LiveView:
    """A view's result table and the streaming query that writes to it."""

    table: VersionedTable
    query: StreamingQuery

    def read(self) -> DataFrame:
        return self.table.read()

    def wait(self) -> "LiveView":
        """Block until the query terminates."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        self.query.stop()


def read_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of the view in ``folder`` as of its last completed micro-batch."""
    return open_table(spark, f"{folder}/result").read()


def start_view(
    stream_df: DataFrame,
    tables: Sequence[VersionedTable],
    write_batch: Callable[[DataFrame, Batch], object],
    folder: str,
    trigger: str,
    output_mode: str = "append",
) -> LiveView:
    """Start a view that calls ``write_batch`` on each micro-batch.

    Runs periodic maintenance on all ``tables``. The first table holds the view's result.
    """

    def write_and_maintain(batch_df: DataFrame, batch: Batch) -> None:
        write_batch(batch_df, batch)
        for table in tables:
            routine_upkeep(table, batch, MAINTENANCE_INTERVAL_BATCHES, VIEW_RETENTION)

    query = start_foreach_batch(
        stream_df, write_and_maintain, f"{folder}/checkpoint", trigger, output_mode
    )
    return LiveView(tables[0], query)


def start_overwrite_view(
    agg_df: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
    folder: str,
    trigger: str,
) -> LiveView:
    """Start a view that overwrites its table on each micro-batch.

    Applies ``finalize`` to the complete streaming aggregate before writing. Use for small results.
    """
    table = VersionedTable(agg_df.sparkSession, f"{folder}/result")

    def overwrite_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.replace(finalize(batch_df), batch)

    return start_view(agg_df, [table], overwrite_batch, folder, trigger, "complete")


def start_upsert_view(
    agg_df: DataFrame, keys: Sequence[str], folder: str, trigger: str
) -> LiveView:
    """Start a view that upserts only the streaming aggregate rows changed by each micro-batch.

    Use for large results.
    """
    table = KeyedTable(agg_df.sparkSession, f"{folder}/result")

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert(batch_df, keys, batch)

    return start_view(agg_df, [table], upsert_batch, folder, trigger, "update")
