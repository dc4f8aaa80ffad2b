"""Consumer jobs that read a topic from the beginning or from committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.consuming import (
    PARTITION_KEY,
    decode_messages,
    end_positions,
    inspect_messages,
)
from tillstream.scratch import save
from tillstream.settings import Settings
from tillstream.sources.folders import create_empty_df
from tillstream.sources.keyed import KeyedTable
from tillstream.sources.topics import Topic, open_topic


def inspect(
    spark: SparkSession, source: str | None = None, topic: str | None = None
) -> DataFrame:
    """Read a whole topic, flagging malformed messages. Defaults come from the environment."""
    settings = Settings.resolve(source=source, topic=topic)
    return inspect_messages(open_topic(spark, settings.source, settings.topic).read())


def consume(
    spark: SparkSession,
    output_path: str,
    offsets_path: str,
    source: str | None = None,
    topic: str | None = None,
    group_id: str | None = None,
) -> DataFrame:
    """Consume a group's unread messages from all of the topic's current partitions.

    Defaults for ``source``, ``topic`` and ``group_id`` come from the environment.
    """
    settings = Settings.resolve(source=source, topic=topic, group_id=group_id)
    source_topic = open_topic(spark, settings.source, settings.topic)
    return ConsumerGroup(source_topic, settings.group_id, offsets_path).consume(
        output_path
    )


class ConsumerGroup:
    """A consumer group that commits its offsets to a table, which other groups can share."""

    def __init__(self, topic: Topic, group_id: str, offsets_path: str):
        self._topic = topic
        self._group_id = group_id
        self._table = KeyedTable(topic.spark, offsets_path)

    def positions(self) -> DataFrame:
        """Return the group's committed ``next_offset`` for each partition that has one."""
        if not self._table.exists():
            schema = "topic string, partition_id int, next_offset bigint"
            return create_empty_df(self._topic.spark, schema)
        group_filter = (F.col("group_id") == self._group_id) & (
            F.col("topic") == self._topic.name
        )
        return (
            self._table.read()
            .filter(group_filter)
            .select(*PARTITION_KEY, "next_offset")
        )

    def save_positions(self, offsets: DataFrame) -> None:
        """Commit the given offsets for the group, leaving other partitions unchanged."""
        rows = offsets.select(
            F.lit(self._group_id).alias("group_id"), *PARTITION_KEY, "next_offset"
        )
        self._table.upsert(rows, ["group_id", *PARTITION_KEY])

    def consume(self, output_path: str) -> DataFrame:
        """Write unread messages to a new directory, then commit their end offsets.

        Delivery is at-least-once: a crash between the two steps repeats messages on the next run.
        """
        messages = save(
            decode_messages(self._topic.read_from(self.positions())), output_path
        )
        self.save_positions(
            end_positions(messages.withColumn("topic", F.lit(self._topic.name)))
        )
        return messages
