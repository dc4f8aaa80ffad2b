"""Ingestion throughput and lag metrics, stored as one row per micro-batch across all runs."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import instant
from tillstream.settings import DEFAULT_TRIGGER
from tillstream.sources.snapshots import Batch
from tillstream.sources.topics import Topic, create_offsets_df
from tillstream.sources.versioned import VersionedTable


class ProgressLog:
    """Stores per-batch metrics and consumed offsets under ``path``.

    ``recorded`` is the number of micro-batches recorded by this instance.
    """

    def __init__(self, topic: Topic, path: str):
        self._topic = topic
        self._batches = VersionedTable(topic.spark, f"{path}/batches")
        self._offsets = VersionedTable(topic.spark, f"{path}/offsets")
        self.tables = [self._batches, self._offsets]
        self.recorded = 0

    def start_at_end(self) -> None:
        """Start a new log at the topic's end offsets so skipped messages do not count as lag."""
        if not self._offsets.exists():
            self._save_offsets(self._topic.end_offsets())

    def record(
        self, messages_df: DataFrame, batch: Batch, started_at: datetime
    ) -> None:
        """Record a completed micro-batch from its partitions, offsets and ``dropped`` flags."""
        duration = datetime.now(UTC) - started_at
        partition_stats_df = messages_df.groupBy("partition_id").agg(
            (F.max("msg_offset") + 1).alias("end"),
            F.count("*").alias("rows"),
            F.count_if("dropped").alias("dropped"),
        )
        partition_stats = partition_stats_df.collect()
        offsets = dict(self._offsets.read().collect()) if self._offsets.exists() else {}
        for partition_id, end_offset, *_ in partition_stats:
            offsets[partition_id] = max(
                end_offset, offsets.get(partition_id, end_offset)
            )
        metrics = {
            "input_rows": sum(stats.rows for stats in partition_stats),
            "dropped_rows": sum(stats.dropped for stats in partition_stats),
            "duration_ms": duration // timedelta(milliseconds=1),
            "backlog_rows": self._topic.count_from(offsets),
        }
        metrics_df = self._topic.spark.range(1, numPartitions=1).select(
            F.lit(batch.number).cast("bigint").alias("batch_no"),
            instant(started_at).alias("started_at"),
            *(
                F.lit(value).cast("bigint").alias(name)
                for name, value in metrics.items()
            ),
        )
        self._save_offsets(offsets, batch)
        self._batches.append(metrics_df, batch)
        self.recorded += 1

    def report(self, interval: str = DEFAULT_TRIGGER) -> DataFrame:
        """Return each micro-batch's row counts, duration, throughput and backlog at completion.

        ``kept_up`` is true if the micro-batch finished within the trigger ``interval``.
        """
        duration_ms = F.col("duration_ms")
        within_interval = duration_ms * F.expr("interval 1 millisecond") <= F.expr(
            f"interval {interval}"
        )
        rows_per_second = F.try_divide(F.col("input_rows") * 1000, duration_ms)
        return self._batches.read().withColumns(
            {"kept_up": within_interval, "rows_per_second": rows_per_second}
        )

    def _save_offsets(
        self, offsets: dict[int, int], batch: Batch | None = None
    ) -> None:
        self._offsets.replace(
            create_offsets_df(self._topic.spark, offsets).coalesce(1), batch
        )
