"""Latency and ordering metrics for events arriving in the topic and the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import HOUR, micros_between, time_bucket_index, utc_date
from tillstream.operators.ordered import (
    BLOCK,
    exact_percentiles,
    with_blocks,
    with_preceding_aggregate,
)

_PERCENTILES = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}


def latency_by_day(events: DataFrame) -> DataFrame:
    """Compute exact latency percentiles, in microseconds, per ingest day and pipeline stage."""
    latencies = (
        events.select(
            utc_date("ingested_at").alias("ingest_day"),
            micros_between("event_ts", "kafka_ts").alias("event_to_topic"),
            micros_between("kafka_ts", "ingested_at").alias("topic_to_table"),
        )
        .unpivot("ingest_day", ["event_to_topic", "topic_to_table"], "leg", "delay")
        .filter(F.isnotnull("delay"))
    )
    keys = ["ingest_day", "leg"]
    percentiles_df = exact_percentiles(
        latencies, keys, "delay", list(_PERCENTILES.values())
    )
    return percentiles_df.groupBy(*keys).agg(
        F.max("group_rows").alias("events"),
        *(
            F.max(F.when(F.col("pct") == pct, F.col("delay"))).alias(name)
            for name, pct in _PERCENTILES.items()
        ),
    )


def micro_batches(events: DataFrame) -> DataFrame:
    """Return each micro-batch's row count, maximum latency and time since the previous batch."""
    batches = (
        events.groupBy("ingested_at")
        .agg(F.count("*").alias("events"), F.min("kafka_ts").alias("first_sent"))
        .withColumn(BLOCK, time_bucket_index("ingested_at", HOUR))
    )
    lagged_df = with_preceding_aggregate(
        batches, "before", F.max, F.col("ingested_at"), order=["ingested_at"]
    )
    return lagged_df.select(
        "ingested_at",
        "events",
        micros_between("first_sent", "ingested_at").alias("max_wait_us"),
        micros_between("before", "ingested_at").alias("since_previous_us"),
    )


def out_of_order_by_user(events: DataFrame) -> DataFrame:
    """Return the count and maximum lateness of out-of-order events for each affected user."""
    timestamped_df = events.filter(F.isnotnull("event_ts")).select(
        "user_id", "kafka_ts", "event_ts"
    )
    partitioned_df = with_blocks(timestamped_df, F.unix_micros("kafka_ts"), ["user_id"])
    event_counts = partitioned_df.groupBy(partitioned_df.columns).count()
    # Break Kafka timestamp ties by event time, so tied rows cannot mark each other out of order.
    order = ["kafka_ts", "event_ts"]
    high_watermark_df = with_preceding_aggregate(
        event_counts,
        "high_mark",
        F.max,
        F.col("event_ts"),
        keys=["user_id"],
        order=order,
    )
    lateness_us = micros_between("event_ts", "high_mark")
    return (
        high_watermark_df.groupBy("user_id")
        .agg(
            F.sum("count").alias("timed_events"),
            F.sum(F.when(lateness_us > 0, F.col("count"))).alias("out_of_order"),
            F.max(lateness_us).alias("max_behind_us"),
        )
        .filter(F.col("out_of_order") > 0)
    )
