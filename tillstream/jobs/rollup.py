"""Persisted per-minute aggregates, updated incrementally from batches of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import purchase_revenue
from tillstream.operators.panels import minute_counts
from tillstream.operators.periods import Periods
from tillstream.scratch import cached
from tillstream.sources.folders import with_utc_times
from tillstream.sources.keyed import KeyedTable
from tillstream.sources.snapshots import Batch

MINUTE_KEYS = ["minute_start", "event_type"]
_WRITER_ID = "rollup"


def add_minute_counts(
    timeline: KeyedTable, counts: DataFrame, batch: Batch | None
) -> None:
    """Increment ``events`` per minute and type, reading and writing only the affected minutes."""
    if not timeline.exists():
        timeline.upsert(counts, MINUTE_KEYS, batch)
        return
    with cached(counts):
        is_affected = Periods.covering(counts, "minute_start").overlap("minute_start")
        existing = timeline.read(narrow=lambda df: df.filter(is_affected))
        total = F.col("events") + F.coalesce("before", F.lit(0))
        updates = counts.join(
            existing.withColumnRenamed("events", "before"), MINUTE_KEYS, "left"
        )
        timeline.upsert(
            updates.select(*MINUTE_KEYS, total.alias("events")), MINUTE_KEYS, batch
        )


class MinuteRollup:
    """Incremental event counts and revenue per minute and type. Earlier events are never reread."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path)

    def fold_in(self, events: DataFrame, batch_no: int) -> bool:
        """Merge a batch of events into the rollup. Batch numbers must increase.

        Returns False without making changes if the batch was already applied.
        """
        batch = Batch(_WRITER_ID, batch_no)
        if self._table.snapshot().has_applied(batch):
            return False
        updates = minute_counts(with_utc_times(events), purchase_revenue()).withColumns(
            dict.fromkeys(("first_batch", "last_batch"), F.lit(batch_no).cast("bigint"))
        )
        if self._table.exists():
            updates = (
                updates.unionByName(self._table.read())
                .groupBy(*MINUTE_KEYS)
                .agg(
                    F.sum("events").alias("events"),
                    F.sum("purchase_revenue").alias("purchase_revenue"),
                    F.min("first_batch").alias("first_batch"),
                    F.max("last_batch").alias("last_batch"),
                )
                .filter(F.col("last_batch") == batch_no)
            )
        return self._table.upsert(updates, MINUTE_KEYS, batch) is not None

    def read(self) -> DataFrame:
        """Return the rollup, with ``change_kind`` showing how the latest batch affected each row."""
        latest_batch_no = self._table.snapshot().batches.get(_WRITER_ID)
        change_kind = (
            F.when(F.col("first_batch") == latest_batch_no, "inserted")
            .when(F.col("last_batch") == latest_batch_no, "updated")
            .otherwise("unchanged")
        )
        return (
            self._table.read()
            .withColumn("change_kind", change_kind)
            .drop("first_batch", "last_batch")
        )
