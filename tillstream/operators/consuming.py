"""Offset-based topic reads: message inspection, committed offsets and consumer lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.payloads import is_json_value, decode_payload
from tillstream.operators.skew import broadcast_if_small, join_lookup
from tillstream.schema import POSITION_COLUMNS
from tillstream.scratch import materialize

PARTITION_KEY = ["topic", "partition_id"]
MAX_FILTERED_POSITIONS = 32

# Lag is aggregated in buckets of 65,536 offsets.
_OFFSET_BUCKET_BITS = 16


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return each message's position and decoded ``payload``, which is null for invalid UTF-8."""
    return messages.select(
        *POSITION_COLUMNS, decode_payload(F.col("msg_value")).alias("payload")
    )


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Like ``decode_messages``, with a ``status`` that says whether the payload is valid JSON."""
    status = (
        F.when(F.isnull("msg_value"), "no_value")
        .when(F.isnull("payload"), "bad_utf8")
        .when(is_json_value(F.col("payload")), "json")
        .otherwise("bad_json")
    )
    decoded = messages.withColumn("payload", decode_payload(F.col("msg_value")))
    return decoded.select(*POSITION_COLUMNS, "payload", status.alias("status"))


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's last committed ``next_offset`` per partition, including rewinds."""
    return commits.groupBy("group_id", *PARTITION_KEY).agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def end_positions(messages: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset``: its highest offset in ``messages`` plus one."""
    return messages.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def messages_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return messages at or after their partition's ``next_offset``, or all if it has none.

    A small set of offsets becomes a pushdown filter, so Parquet can skip consumed data. A larger
    set is joined instead.
    """
    start_offsets = offsets.select(*PARTITION_KEY, "next_offset")
    offset_rows = start_offsets.take(MAX_FILTERED_POSITIONS + 1)
    if len(offset_rows) > MAX_FILTERED_POSITIONS:
        is_unread = F.isnull("next_offset") | (
            F.col("msg_offset") >= F.col("next_offset")
        )
        joined = join_lookup(messages, start_offsets, PARTITION_KEY, "left")
        return joined.filter(is_unread).select(*messages.columns)
    for topic, partition, next_offset in offset_rows:
        is_other_partition = (F.col("topic") != topic) | (
            F.col("partition_id") != partition
        )
        messages = messages.filter(
            is_other_partition | (F.col("msg_offset") >= next_offset)
        )
    return messages


def consumer_group_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag per partition of the topics it consumes.

    To avoid joining every message to every group, messages are aggregated once per offset bucket.
    Each group is joined to individual messages only in the bucket containing its start offset.
    """
    bucket = F.shiftright("msg_offset", _OFFSET_BUCKET_BITS).alias("stretch")
    bucketed = messages.select(*PARTITION_KEY, "msg_offset", "msg_ts", bucket)
    bucket_stats = materialize(
        bucketed.groupBy(*PARTITION_KEY, "stretch").agg(
            F.count("*").alias("unread"),
            F.min("msg_ts").alias("oldest_unread_ts"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    group_offsets = materialize(
        _group_start_offsets(bucket_stats, committed_offsets(commits))
    )
    start_bucket_lag = (
        bucketed.join(broadcast_if_small(group_offsets), [*PARTITION_KEY, "stretch"])
        .filter(F.col("msg_offset") >= F.col("start"))
        .selectExpr(*group_offsets.columns, "1 AS unread", "msg_ts AS oldest_unread_ts")
    )
    later_buckets_window = (
        Window.partitionBy(*PARTITION_KEY)
        .orderBy(F.desc("stretch"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    later_buckets_lag = (
        group_offsets.unionByName(bucket_stats, allowMissingColumns=True)
        .select(
            *group_offsets.columns,
            F.sum("unread").over(later_buckets_window).alias("unread"),
            F.min("oldest_unread_ts")
            .over(later_buckets_window)
            .alias("oldest_unread_ts"),
        )
        .filter(F.isnotnull("group_id"))
    )
    return (
        start_bucket_lag.unionByName(later_buckets_lag)
        .groupBy("group_id", *PARTITION_KEY, "saved_offset", "end_offset")
        .agg(
            F.coalesce(F.sum("unread"), F.lit(0)).alias("unread"),
            F.min("oldest_unread_ts").alias("oldest_unread_ts"),
            F.max("expired").alias("expired"),
        )
    )


def _group_start_offsets(bucket_stats: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each group's ``start`` offset for every non-empty partition of its topics."""
    partition_bounds = bucket_stats.groupBy(*PARTITION_KEY).agg(
        F.min("first_offset").alias("first_offset"),
        (F.max("last_offset") + 1).alias("end_offset"),
    )
    start_offset = F.coalesce("next_offset", "first_offset")
    return (
        offsets.select("group_id", "topic")
        .distinct()
        .join(partition_bounds, "topic")
        .join(offsets, ["group_id", *PARTITION_KEY], "left")
        .select(
            "group_id",
            *PARTITION_KEY,
            F.col("next_offset").alias("saved_offset"),
            "end_offset",
            F.greatest(F.col("first_offset") - start_offset, F.lit(0)).alias("expired"),
            start_offset.alias("start"),
            F.shiftright(start_offset, _OFFSET_BUCKET_BITS).alias("stretch"),
        )
    )
