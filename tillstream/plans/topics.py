"""Topic inspection: messages, partitions, consumer groups and data quality."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import instant
from tillstream.jobs.consume import ConsumerGroup, consume, inspect
from tillstream.operators import quality, topic_health
from tillstream.operators.consuming import consumer_group_lag, committed_offsets
from tillstream.operators.skew import join_lookup
from tillstream.schema import DEFAULT_TOPIC, POSITION_COLUMNS
from tillstream.scratch import materialize, create_workspace
from tillstream.settings import DEFAULT_GROUP
from tillstream.sources.datasets import load, open_recorded_topic, table_path
from tillstream.sources.replay import Replay, assign_replay_batches

# Cutoff times for every consumer run on the growing topic except the last.
EARLY_RUNS = (
    datetime(2025, 4, 3, 17, tzinfo=UTC),
    datetime(2025, 4, 9, 17, tzinfo=UTC),
)


def inspect_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its partition, offset, decoded payload and a valid-JSON flag."""
    return inspect(spark, table_path(data_dir, "topic_messages"), DEFAULT_TOPIC)


def consume_from_saved_offsets(
    spark: SparkSession, data_dir: str, group_id: str = DEFAULT_GROUP
) -> DataFrame:
    """Consume twice from a group's committed offsets. The second run finds no new messages."""
    workspace = create_workspace(spark, "consume")
    topic = open_recorded_topic(spark, data_dir)
    group_filter = (F.col("group_id") == group_id) & (F.col("topic") == topic.name)
    group = ConsumerGroup(topic, group_id, workspace / "positions")
    group.save_positions(
        committed_offsets(load(spark, data_dir, "group_offsets").filter(group_filter))
    )

    consumed = group.consume(workspace / "first_run").unionByName(
        group.consume(workspace / "second_run")
    )
    offsets = group.positions().select(
        "partition_id", F.col("next_offset").alias("new_position")
    )
    return join_lookup(
        consumed.select(*POSITION_COLUMNS, "payload"), offsets, ["partition_id"]
    )


def consume_growing_topic(
    spark: SparkSession, data_dir: str, early_runs: Sequence[datetime] = EARLY_RUNS
) -> DataFrame:
    """Report which run of a new consumer group reads each message as partitions are added.

    Each run discovers another equal share of the partitions and reads the messages sent so far.
    """
    messages = open_recorded_topic(spark, data_dir).read()
    num_runs = len(early_runs) + 1
    message_batch = sum(
        (F.col("msg_ts") >= instant(cutoff)).cast("int") for cutoff in early_runs
    )
    partition_index = F.row_number().over(Window.orderBy("partition_id")) - 1
    partition_batch = F.floor(
        partition_index * num_runs / F.count("*").over(Window.partitionBy())
    )
    partitions = materialize(
        messages.groupBy("partition_id").count().withColumn("added", partition_batch)
    )
    batched = join_lookup(
        assign_replay_batches(messages, message_batch, num_runs),
        partitions,
        ["partition_id"],
        load="count",
    )
    workspace = create_workspace(spark, "consume")
    run_outputs = []
    with Replay(
        batched, F.greatest("instalment", "added"), num_runs, messages.columns
    ) as replay:
        for run_index in replay:
            paths = workspace / f"run_{run_index}", workspace / "positions"
            consumed = consume(
                spark, *paths, replay.inbox, DEFAULT_TOPIC, DEFAULT_GROUP
            )
            run_no = F.lit(run_index + 1).alias("run_no")
            run_outputs.append(consumed.select(*POSITION_COLUMNS, run_no, "payload"))
    return reduce(DataFrame.unionByName, run_outputs)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag and the number of missed offsets per consumer group and partition."""
    messages = load(spark, data_dir, "topic_messages")
    return consumer_group_lag(messages, load(spark, data_dir, "group_offsets"))


def topic_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message count, offset range and time range for each topic partition."""
    return topic_health.delivery_report(load(spark, data_dir, "topic_messages"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing offsets that ingest skips."""
    return topic_health.missing_offsets(load(spark, data_dir, "topic_messages"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and the hottest key in each partition."""
    return topic_health.partition_load(load(spark, data_dir, "topic_messages"))


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that violate each strict rule, and how many ingest still stores."""
    return quality.violation_counts(open_recorded_topic(spark, data_dir).read())


def strict_vs_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily agreements and disagreements between producer and ingest validation."""
    return quality.validation_counts_by_day(open_recorded_topic(spark, data_dir).read())


def ingest_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped messages and stored events with missing fields, by hour."""
    return quality.hourly_quality(open_recorded_topic(spark, data_dir).read())


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields, JSON types and first-seen times to detect schema drift."""
    return quality.field_profile(open_recorded_topic(spark, data_dir).read())


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether messages are keyed by user ID, which per-user ordering depends on."""
    return quality.key_audit(open_recorded_topic(spark, data_dir).read())
