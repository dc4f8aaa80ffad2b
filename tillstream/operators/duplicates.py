"""Event deduplication within a table, and reconciliation between a topic and a table.

Events are compared on all their identifying columns, with null equal to null and NaN to NaN.
Duplicates are partially aggregated before the shuffle, so even large numbers of them are cheap.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import HOUR, floor_time
from tillstream.operators.skew import has_hot_key, repeat_rows
from tillstream.schema import EVENT_IDENTITY, STORED_COLUMNS

# A delivery is identified by the event's columns and its message timestamp.
DELIVERY_COLUMNS = tuple(name for name in STORED_COLUMNS if name != "ingested_at")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the earliest record of each event, with its occurrence count in ``copies``."""
    arrival_order = F.struct("kafka_ts", "ingested_at")
    return (
        events.groupBy(*EVENT_IDENTITY)
        .agg(F.min(arrival_order).alias("first"), F.count("*").alias("copies"))
        .select("*", "first.*")
        .select(*STORED_COLUMNS, "copies")
    )


def id_collisions(events: DataFrame) -> DataFrame:
    """Find event ids shared by different events. Redeliveries of one event do not count.

    Detecting hot keys takes an extra scan of the ids, so materialize an expensive input first.
    """
    is_hot = has_hot_key(events, ["event_id"])
    return (
        _count_in_order(events.filter(~is_hot))
        .unionByName(_count_in_stages(events.filter(is_hot)))
        .filter(F.col("distinct_events") > 1)
    )


def _count_in_order(events: DataFrame) -> DataFrame:
    """Compute each id's counts from the window ranks of its last row, in one shuffle and sort."""
    user_order = F.asc_nulls_last("user_id")
    other_columns = [
        name for name in EVENT_IDENTITY if name not in ("event_id", "user_id")
    ]
    event_window = Window.partitionBy("event_id").orderBy(user_order, *other_columns)
    user_window = Window.partitionBy("event_id").orderBy(user_order)
    ranked = events.select(
        "event_id",
        "user_id",
        F.dense_rank().over(event_window).cast("bigint").alias("distinct_events"),
        F.row_number().over(event_window).cast("bigint").alias("stored_rows"),
        F.lead(F.lit(False), default=True).over(event_window).alias("is_last"),
    )
    # A null user id gets a rank but must not count as a distinct user.
    user_count = F.dense_rank().over(user_window) - F.isnull("user_id").cast("bigint")
    return (
        ranked.withColumn("users", user_count)
        .filter("is_last")
        .drop("user_id", "is_last")
    )


def _count_in_stages(events: DataFrame) -> DataFrame:
    """Count in three shuffles (by event, user and id) so that no task gets all rows of an id."""
    return (
        events.groupBy(*EVENT_IDENTITY)
        .count()
        .groupBy("event_id")
        .agg(
            F.count("*").alias("distinct_events"),
            F.sum("count").alias("stored_rows"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def delivery_counts(topic_events: DataFrame, table_events: DataFrame) -> DataFrame:
    """Count each distinct delivery's occurrences on both sides as ``in_topic`` and ``in_table``."""
    from_topic = F.col("from_topic")
    return (
        topic_events.select(*DELIVERY_COLUMNS, F.lit(True).alias("from_topic"))
        .unionByName(
            table_events.select(*DELIVERY_COLUMNS, F.lit(False).alias("from_topic"))
        )
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            F.count_if(from_topic).alias("in_topic"),
            F.count_if(~from_topic).alias("in_table"),
        )
    )


def reconcile_by_hour(topic_events: DataFrame, table_events: DataFrame) -> DataFrame:
    """Count matched, topic-only and table-only rows per hour of message time."""
    matched_count = F.least("in_topic", "in_table")
    return (
        delivery_counts(topic_events, table_events)
        .groupBy(floor_time("kafka_ts", HOUR).alias("hour_start"))
        .agg(
            F.sum(matched_count).alias("matched"),
            F.sum(F.col("in_topic") - matched_count).alias("topic_only"),
            F.sum(F.col("in_table") - matched_count).alias("table_only"),
        )
    )


def missing_deliveries(
    topic_events: DataFrame, table_events: DataFrame, most_copies: float = math.inf
) -> DataFrame:
    """Return topic rows missing from the table, including duplicates, without ``ingested_at``.

    ``most_copies`` bounds a delivery's occurrences in the topic. It is only a performance hint.
    """
    counts = delivery_counts(topic_events, table_events)
    missing_count = F.col("in_topic") - F.col("in_table")
    return repeat_rows(counts, missing_count, "copy", at_most=most_copies).select(
        *DELIVERY_COLUMNS
    )
