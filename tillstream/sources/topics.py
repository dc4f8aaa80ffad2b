"""Topics: keyed message logs backed by Kafka or Parquet files.

Both backends return ``MESSAGE_SCHEMA`` on read. Writes require the columns ``msg_key``,
``msg_value``, ``run_id`` and ``sequence_no``, a producer-assigned sequence number.
"""

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.ids import (
    bitmap_cardinality,
    bitmap_word_agg,
    bitmap_word_index,
)
from tillstream.operators.consuming import end_positions, messages_from_offsets
from tillstream.schema import DEFAULT_TOPIC, MESSAGE_SCHEMA
from tillstream.scratch import materialize, save, create_workspace
from tillstream.settings import DEFAULT_PARTITIONS
from tillstream.sources.folders import stream_files
from tillstream.sources.versioned import VersionedTable
from tillstream.storage import OwnedFolder, Storage

StartingOffsets = Literal["earliest", "latest"]

# Default micro-batch size limits when processing a backlog.
MAX_FILES_PER_BATCH = 10_000
MAX_MESSAGES_PER_BATCH = 100_000_000

# Approximate limit on the messages per key that a single task sorts and sends.
WAVE_MESSAGES = 5_000_000

# The Kafka connector's sentinel value for a partition's earliest retained offset.
_EARLIEST_OFFSET = -2

# Maps each message column to its name in the Kafka connector.
_KAFKA_COLUMN_MAPPING = {
    "msg_key": "key",
    "msg_value": "value",
    "topic": "topic",
    "partition_id": "partition",
    "msg_offset": "offset",
    "msg_ts": "timestamp",
    "ts_type": "timestampType",
}


class OffsetConflictError(ValueError):
    """Raised when new offsets contain duplicates or fall below the topic's end offset."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet file or directory, which may also contain other topics.

    ``batch_limit`` is the maximum number of files per micro-batch.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    batch_limit: int | None = None

    def read(self, with_run: bool = False) -> DataFrame:
        """Read all retained messages. ``with_run`` includes the ``run_id`` stored by ``write``."""
        schema = f"{MESSAGE_SCHEMA}, run_id bigint" if with_run else MESSAGE_SCHEMA
        messages = self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )
        return messages.filter(F.col("topic") == self.name)

    def read_from(self, offsets_df: DataFrame) -> DataFrame:
        """Read each partition from its ``next_offset``, defaulting to the earliest offset."""
        return messages_from_offsets(self.read(), offsets_df)

    def end_offsets(self) -> dict[int, int]:
        """Return each partition's end offset (last message offset + 1)."""
        if not Storage(self.spark, self.path).exists(self.path):
            return {}
        return dict(end_positions(self.read()).drop("topic").collect())

    def count_from(self, offsets: Mapping[int, int]) -> int:
        """Count the unread messages for a consumer at the given offsets."""
        offsets_df = create_offsets_df(self.spark, offsets).withColumn(
            "topic", F.lit(self.name)
        )
        return self.read_from(offsets_df).count()

    def stream(self, checkpoint: str, starting_offsets: StartingOffsets) -> DataFrame:
        """Read the topic as a stream. ``starting_offsets`` applies only to a new checkpoint."""
        max_files = self.batch_limit or MAX_FILES_PER_BATCH
        messages = stream_files(self.spark, self.path, MESSAGE_SCHEMA, max_files)
        messages = messages.filter(F.col("topic") == self.name)
        backlog_end = VersionedTable(self.spark, f"{checkpoint}/backlog_end")
        if starting_offsets == "latest" and not backlog_end.exists():
            if not Storage(self.spark, checkpoint).exists(f"{checkpoint}/offsets"):
                backlog_end.replace(end_positions(self.read()))
        return (
            messages_from_offsets(messages, backlog_end.read())
            if backlog_end.exists()
            else messages
        )

    def write(self, outgoing_df: DataFrame) -> None:
        """Append messages atomically. Concurrent writers are not supported.

        With no broker to assign offsets, ``sequence_no`` is used as the offset. Duplicates and
        values below the topic's end offset are rejected, since consumers would miss them.
        """
        messages = outgoing_df.select(
            "msg_key",
            "msg_value",
            F.lit(self.name).alias("topic"),
            F.pmod(F.hash("msg_key"), F.lit(self.partitions)).alias("partition_id"),
            F.col("sequence_no").cast("bigint").alias("msg_offset"),
            F.current_timestamp().alias("msg_ts"),
            F.lit(0).alias("ts_type"),
            F.col("run_id").cast("bigint"),
        )
        end_offset = max(self.end_offsets().values(), default=None)
        # The underscore prefix hides the staging directory from readers.
        with OwnedFolder(self.spark, self.path, "_unsent-") as staging_dir:
            _check_offsets(save(messages, staging_dir / "messages"), end_offset)
            staging_dir.hand_over("messages", f"{self.path}/{staging_dir.token}")


def _check_offsets(messages: DataFrame, end_offset: int | None) -> None:
    bitmap_df = messages.groupBy(bitmap_word_index("msg_offset")).agg(
        F.count("*").alias("rows"),
        bitmap_word_agg("msg_offset").alias("bits"),
        F.min("msg_offset").alias("first"),
    )
    num_rows, num_distinct, min_offset = bitmap_df.agg(
        F.sum("rows"), bitmap_cardinality("bits"), F.min("first")
    ).first()
    if num_rows and num_distinct < num_rows:
        raise OffsetConflictError(
            f"{num_rows} messages have only {num_distinct} different numbers"
        )
    if num_rows and end_offset is not None and min_offset < end_offset:
        raise OffsetConflictError(
            f"messages must be numbered from {end_offset} on, not from {min_offset}"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Spark's Kafka connector must be on the classpath.

    ``batch_limit`` is the maximum number of messages per micro-batch.
    """

    spark: SparkSession
    brokers: str
    name: str = DEFAULT_TOPIC
    batch_limit: int | None = None

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            # Skip messages that expired before they were read.
            "failOnDataLoss": "false",
            # Split offset ranges so that a hot partition is read by multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return from_kafka(
            self.spark.read.load(format="kafka", **self.read_options("earliest"))
        )

    def read_from(self, offsets_df: DataFrame) -> DataFrame:
        """Read each partition from its ``next_offset``, defaulting to the earliest offset."""
        saved_offsets = dict(offsets_df.select("partition_id", "next_offset").collect())
        offsets = {
            partition: saved_offsets.get(partition, _EARLIEST_OFFSET)
            for partition in self._retained()
        }
        options = self.read_options(json.dumps({self.name: offsets}))
        # Assign partitions explicitly so that any added concurrently are left for the next read.
        options["assign"] = json.dumps({options.pop("subscribe"): list(offsets)})
        return from_kafka(self.spark.read.load(format="kafka", **options))

    def end_offsets(self) -> dict[int, int]:
        """Return each partition's end offset (last message offset + 1)."""
        return {
            partition: offset_range.stop
            for partition, offset_range in self._retained().items()
        }

    def count_from(self, offsets: Mapping[int, int]) -> int:
        """Return the total consumer lag at the given offsets, counting only retained offsets."""
        return sum(
            len(
                range(
                    max(offset_range.start, offsets.get(partition, 0)),
                    offset_range.stop,
                )
            )
            for partition, offset_range in self._retained().items()
        )

    def stream(self, checkpoint: str, starting_offsets: StartingOffsets) -> DataFrame:
        """Read the topic as a stream. The connector checkpoints the starting offsets itself."""
        options = self.read_options(starting_offsets)
        options["maxOffsetsPerTrigger"] = str(
            self.batch_limit or MAX_MESSAGES_PER_BATCH
        )
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def write(self, outgoing_df: DataFrame) -> None:
        """Send each key's messages in order, at least once. A failed delivery fails the job."""
        options = {"kafka.bootstrap.servers": self.brokers, "topic": self.name}
        with create_workspace(outgoing_df.sparkSession, "outgoing") as workspace:
            messages = outgoing_df.select(
                "msg_key", "msg_value", "run_id", "sequence_no"
            )
            for batch_df in split_into_ordered_batches(
                materialize(messages, workspace)
            ):
                to_kafka(batch_df).write.save(format="kafka", **options)

    def _retained(self) -> dict[int, range]:
        """Fetch the current partitions and their retained offset ranges from the brokers."""
        kafka = self.spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(
            {"bootstrap.servers": self.brokers}, deserializer, deserializer
        )
        try:
            partitions = sorted(
                info.partition() for info in consumer.partitionsFor(self.name)
            )
            topic_partitions = [
                kafka.common.TopicPartition(self.name, partition)
                for partition in partitions
            ]
            starts = consumer.beginningOffsets(topic_partitions)
            ends = consumer.endOffsets(topic_partitions)
            return {
                partition: range(starts[tp], ends[tp])
                for partition, tp in zip(partitions, topic_partitions)
            }
        finally:
            consumer.close()


Topic = FileTopic | KafkaTopic


def create_offsets_df(spark: SparkSession, offsets: Mapping[int, int]) -> DataFrame:
    """Convert an offset mapping to a DataFrame of ``partition_id`` and ``next_offset``."""
    schema = pa.schema({"partition_id": pa.int32(), "next_offset": pa.int64()})
    return spark.createDataFrame(
        pa.table([list(offsets), list(offsets.values())], schema=schema)
    )


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        *(
            F.col(kafka_name).alias(name)
            for name, kafka_name in _KAFKA_COLUMN_MAPPING.items()
        )
    )


def split_into_ordered_batches(outgoing_df: DataFrame) -> Iterator[DataFrame]:
    """Yield batches to send sequentially, each partitioned by key and sorted by ``sequence_no``.

    To preserve ordering, only one task can send a given key at a time. Hot keys are therefore
    split across batches, each a ``sequence_no`` range with a bounded share of the hottest key.
    """
    top_key = outgoing_df.groupBy("msg_key").count().orderBy(F.desc("count")).first()
    boundaries = []
    if top_key and (num_batches := math.ceil(top_key["count"] / WAVE_MESSAGES)) > 1:
        quantiles = [i / num_batches for i in range(1, num_batches)]
        top_key_df = outgoing_df.filter(F.col("msg_key").eqNullSafe(top_key["msg_key"]))
        boundaries = top_key_df.agg(
            F.percentile_approx("sequence_no", quantiles, 100 * num_batches)
        ).first()[0]
    for lower, upper in pairwise([None, *boundaries, None]):
        batch_df = (
            outgoing_df
            if lower is None
            else outgoing_df.filter(F.col("sequence_no") > lower)
        )
        batch_df = (
            batch_df
            if upper is None
            else batch_df.filter(F.col("sequence_no") <= upper)
        )
        yield batch_df.repartition("msg_key").sortWithinPartitions("sequence_no")


def to_kafka(outgoing_df: DataFrame) -> DataFrame:
    """Convert outgoing messages to Kafka records.

    Keys are sent in parallel, so headers carry the producer's run ID and sequence number.
    """
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("run_id", "sequence_no")
    )
    return outgoing_df.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(*headers).alias("headers"),
    )


def open_topic(
    spark: SparkSession,
    source: str,
    name: str = DEFAULT_TOPIC,
    partitions: int = DEFAULT_PARTITIONS,
    batch_limit: int | None = None,
) -> Topic:
    """Open a topic. ``source`` is a path if it contains a slash, else a ``host:port`` broker list.

    ``partitions`` applies only to file-backed writes; readers discover partitions automatically.
    """
    if "/" in source:
        return FileTopic(spark, source, name, partitions, batch_limit)
    return KafkaTopic(spark, source, name, batch_limit)
