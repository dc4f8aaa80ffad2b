"""Partition health metrics for a message log, computed without parsing payloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.consuming import PARTITION_KEY
from tillstream.operators.ordered import BLOCK, with_preceding_aggregate

# Offsets are unique within a partition, so a 16-bit block holds at most 65,536 rows.
_BLOCK_BITS = 16


def delivery_report(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range and timestamp range of each partition."""
    return messages.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        (F.max("msg_offset") + 1).alias("next_offset"),
        F.min("msg_ts").alias("earliest_ts"),
        F.max("msg_ts").alias("latest_ts"),
    )


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Return one row per offset gap between consecutive messages in a partition."""
    offsets_df = messages.select(
        *PARTITION_KEY,
        "msg_offset",
        "msg_ts",
        F.shiftright("msg_offset", _BLOCK_BITS).alias(BLOCK),
    )
    message = F.struct("msg_offset", "msg_ts")
    lagged_df = with_preceding_aggregate(
        offsets_df, "before", F.max, message, keys=PARTITION_KEY, order=["msg_offset"]
    )
    prev_offset = F.col("before.msg_offset")
    offset = F.col("msg_offset")
    return lagged_df.filter(offset - prev_offset > 1).select(
        *PARTITION_KEY,
        (prev_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - prev_offset - 1).alias("missing"),
        F.col("before.msg_ts").alias("ts_before"),
        F.col("msg_ts").alias("ts_after"),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's load relative to the topic mean, and its most frequent key."""
    key_stats_df = messages.groupBy(*PARTITION_KEY, "msg_key").agg(
        F.count("*").alias("key_messages"),
        F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("value_bytes"),
    )
    ranked_key = F.struct(
        (-F.col("key_messages")).alias("rank"), F.hex("msg_key").alias("hex")
    )
    partition_stats_df = key_stats_df.groupBy(*PARTITION_KEY).agg(
        F.sum("key_messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count("msg_key").alias("distinct_keys"),
        F.min(F.when(F.isnotnull("msg_key"), ranked_key)).alias("top"),
    )
    topic_mean = F.avg("messages").over(Window.partitionBy("topic"))
    return partition_stats_df.select(
        *PARTITION_KEY,
        "messages",
        "value_bytes",
        (F.col("messages") / topic_mean).alias("load_ratio"),
        "distinct_keys",
        F.col("top.hex").alias("top_key_hex"),
        F.coalesce(-F.col("top.rank"), F.lit(0)).alias("top_key_messages"),
    )
