"""Replay stored rows into a streaming job for backfills or testing against real traffic."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.consuming import PARTITION_KEY
from tillstream.operators.skew import join_lookup
from tillstream.scratch import materialize, create_workspace
from tillstream.sources.folders import create_empty_df, stream_files
from tillstream.storage import Storage, create_parquet_writer

NUM_REPLAY_BATCHES = 3

# A batch may be written by only a few tasks. Small row groups let all cores read it in parallel.
ROW_GROUP_ROWS = 50_000


def assign_time_buckets(rows: DataFrame, timestamp_col: str, count: int) -> Column:
    """Assign rows to time buckets 0 to ``count - 1``, each with a similar number of rows."""
    quantiles = [i / count for i in range(1, count + 1)]
    micros = F.unix_micros(timestamp_col)
    upper_bounds = (
        rows.agg(F.percentile_approx(micros, quantiles, 100)).first()[0] or []
    )
    return sum(((micros > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0))


def assign_replay_batches(messages: DataFrame, bucket: Column, count: int) -> DataFrame:
    """Add ``instalment``, the minimum ``bucket`` at or after each offset in its partition.

    Timestamps can be out of order, but each partition must be replayed in offset order.
    """
    max_offsets = (
        F.max(F.when(bucket <= i, F.col("msg_offset"))) for i in range(count - 1)
    )
    bounds_df = materialize(
        messages.groupBy(*PARTITION_KEY).agg(
            F.array(*max_offsets).alias("ends"), F.count("*").alias("rows")
        )
    )
    preceding_bounds = F.filter(
        "ends", lambda end: end.isNull() | (end < F.col("msg_offset"))
    )
    joined_df = join_lookup(messages, bounds_df, PARTITION_KEY, load="rows")
    return joined_df.select(
        *messages.columns, F.size(preceding_bounds).alias("instalment")
    )


class Replay:
    """Deliver all of a table's rows, unchanged, to a stream's input directory in batches.

    Iterating delivers the remaining batches. Use as a context manager to delete the staged
    data on exit.
    """

    def __init__(
        self, rows: DataFrame, batch_id: Column, count: int, columns: Sequence[str]
    ):
        """Stage ``columns`` of ``rows``, partitioned by ``batch_id`` (0 to ``count - 1``)."""
        self._spark = rows.sparkSession
        self._schema = rows.select(*columns).schema
        self._folder = create_workspace(self._spark, "replay")
        self._storage = Storage(self._spark, self._folder.path)
        self._pending = list(range(count))
        self.inbox = self._folder / "inbox"
        batched_df = rows.select(*columns, batch_id.cast("int").alias("instalment"))
        writer = create_parquet_writer(batched_df, ROW_GROUP_ROWS).partitionBy(
            "instalment"
        )
        # Each file is scanned once in full, so column statistics would go unused.
        writer.option("parquet.column.statistics.enabled", False).parquet(
            self._folder / "staged"
        )
        self._storage.make_folder(self.inbox)

    @classmethod
    def in_order_of(
        cls,
        rows: DataFrame,
        timestamp_col: str,
        count: int = NUM_REPLAY_BATCHES,
        columns: Sequence[str] = (),
    ) -> "Replay":
        """Create a replay of similarly sized batches, ordered by a non-null timestamp column."""
        return cls(
            rows,
            assign_time_buckets(rows, timestamp_col, count),
            count,
            columns or rows.columns,
        )

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def __iter__(self) -> Iterator[int]:
        while self._pending:
            yield self.deliver()

    def deliver(self) -> int:
        """Move the next batch into the input directory in one operation and return its ID."""
        batch_id = self._pending.pop(0)
        staged_path = f"staged/instalment={batch_id}"
        if self._storage.exists(self._folder / staged_path):
            self._folder.move(staged_path, f"inbox/{batch_id}")
        else:
            create_empty_df(self._spark, self._schema).write.parquet(
                f"{self.inbox}/{batch_id}"
            )
        return batch_id

    def stream(self) -> DataFrame:
        return stream_files(self._spark, self.inbox, self._schema)
