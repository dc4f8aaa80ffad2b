"""Loaders for a data directory, where each table is a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import DEFAULT_TOPIC, MESSAGE_SCHEMA, STORED_SCHEMA
from tillstream.sources.topics import FileTopic

SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "group_offsets": (
        "commit_id bigint, group_id string, topic string, partition_id int, next_offset bigint, "
        "committed_at timestamp"
    ),
    "outbox_payloads": "payload_id bigint, run_id bigint, payload string",
    "event_drafts": (
        "draft_id bigint, run_id bigint, event_no bigint, user_id bigint, event_type string, "
        "product_no bigint, raw_amount double, occurred_at timestamp"
    ),
    "stored_events": STORED_SCHEMA,
    "imported_events": (
        "event_id string, channel string, product_id string, event_type string, user_id int, "
        "amount double, event_ts timestamp_ntz, ingested_at timestamp_ntz"
    ),
    "table_commits": "table_version bigint, committed_at timestamp, op_name string",
    "commit_files": (
        "table_version bigint, file_path string, is_add boolean, size_bytes bigint, "
        "num_records bigint"
    ),
    "folder_files": "file_path string, size_bytes bigint, modified_at timestamp",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_events")


def open_recorded_topic(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_TOPIC
) -> FileTopic:
    """Open a topic backed by the data directory's ``topic_messages`` table."""
    return FileTopic(spark, table_path(data_dir, "topic_messages"), name)
