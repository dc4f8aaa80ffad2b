"""Sessionization: split each user's events wherever inactivity exceeds the session gap.

A user's events in the same gap-sized time bucket always share a session, so they are first
aggregated into one partial session per user and bucket. With the default gap, this leaves at most
48 rows to sort per user and day, regardless of event volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import is_purchase, purchase_revenue
from tillstream.functions.times import to_micros, micros_between, time_bucket_index

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ["user_id", "session_start"]


def partial_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate events into partial sessions with the same schema as complete sessions."""
    return (
        events.filter(F.isnotnull("event_ts"))
        .groupBy("user_id", time_bucket_index("event_ts", gap).alias("slot"))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("events"),
            F.count_if(is_purchase()).alias("purchases"),
            purchase_revenue(),
        )
        .drop("slot")
    )


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session. Inactivity of exactly ``gap`` does not end a session."""
    return (
        _assign_sessions(partial_sessions(events, gap), gap)
        .groupBy(*SESSION_KEY)
        .agg(*_session_aggregates())
    )


def session_changes(
    stored_sessions: DataFrame, new_partials: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the changes from merging new partial sessions into stored sessions.

    Returns every new, extended or merged session. Stored sessions that were merged into one with
    an earlier start are also returned, with ``superseded`` set.
    """
    combined_df = stored_sessions.withColumn("is_new", F.lit(False)).unionByName(
        new_partials.withColumn("is_new", F.lit(True))
    )
    is_superseded = ~F.col("is_new") & (F.col("own_start") != F.col("session_start"))
    superseded_flags = F.when(is_superseded, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    start = F.when(F.col("superseded"), F.col("own_start")).otherwise(
        F.col("session_start")
    )
    return (
        _assign_sessions(combined_df, gap)
        .withColumn("superseded", F.explode(superseded_flags))
        .groupBy("user_id", start.alias("session_start"), "superseded")
        .agg(*_session_aggregates(), F.bool_or("is_new").alias("has_news"))
        .filter(F.col("has_news") | F.col("superseded"))
        .drop("has_news")
    )


def _assign_sessions(partials: DataFrame, gap: timedelta) -> DataFrame:
    """Set ``session_start`` to the full session's start, keeping the original as ``own_start``."""
    user_window = Window.partitionBy("user_id").orderBy("own_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = F.coalesce(
        micros_between(previous_end, "own_start") > to_micros(gap), F.lit(True)
    )
    return (
        partials.withColumnRenamed("session_start", "own_start")
        .withColumn("session_start", F.when(starts_session, F.col("own_start")))
        .withColumn("session_start", F.max("session_start").over(user_window))
    )


def _session_aggregates() -> list[Column]:
    sums = (
        F.sum(name).alias(name) for name in ("events", "purchases", "purchase_revenue")
    )
    return [F.max("session_end").alias("session_end"), *sums]
