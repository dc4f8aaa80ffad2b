"""Data quality reports on raw messages and their strict validation and ingest filter results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.ids import integer_key, text_key
from tillstream.functions.payloads import json_members, json_type, decode_payload
from tillstream.functions.times import HOUR, floor_time, parse_event_time, utc_date
from tillstream.operators.cleaning import parse_messages
from tillstream.operators.validation import validate_payloads
from tillstream.schema import EVENT_FIELDS


def validate_strict_and_lenient(messages: DataFrame) -> DataFrame:
    """Add strict (``is_valid``, ``violations``) and lenient (``kept``) validation results."""
    return parse_messages(
        validate_payloads(messages, decode_payload(F.col("msg_value")))
    )


def violation_counts(messages: DataFrame) -> DataFrame:
    """Count total and ingested messages per violation, with first and last seen times."""
    return (
        validate_strict_and_lenient(messages)
        .filter(~F.col("is_valid"))
        .select(F.explode("violations").alias("violation"), "kept", "msg_ts")
        .groupBy("violation")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("kept").alias("stored_anyway"),
            *_first_and_last_seen()
        )
    )


def validation_counts_by_day(messages: DataFrame) -> DataFrame:
    """Count messages per day for each combination of strict and lenient validation results."""
    is_valid = F.col("is_valid")
    is_kept = F.col("kept")
    return (
        validate_strict_and_lenient(messages)
        .groupBy(utc_date("msg_ts").alias("msg_day"))
        .agg(
            F.count_if(is_valid & is_kept).alias("valid_kept"),
            F.count_if(is_valid & ~is_kept).alias("valid_dropped"),
            F.count_if(~is_valid & is_kept).alias("invalid_kept"),
            F.count_if(~is_valid & ~is_kept).alias("invalid_dropped"),
        )
    )


def hourly_quality(messages: DataFrame) -> DataFrame:
    """Compute the hourly ingest drop rate and missing value counts for accepted messages."""
    is_kept = F.col("kept")
    return (
        parse_messages(messages)
        .groupBy(floor_time("msg_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_kept).alias("kept"),
            (F.count_if(~is_kept) / F.count("*")).alias("drop_rate"),
            F.count_if(is_kept & F.isnull("product_id")).alias("no_product"),
            F.count_if(is_kept & parse_event_time(F.col("timestamp")).isNull()).alias(
                "no_time"
            ),
            F.count_if(is_kept & F.isnan("amount")).alias("nan_amount"),
        )
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type pair, flagging keys declared in the schema."""
    members = json_members(decode_payload(F.col("msg_value")))
    is_declared = F.col("field_name").isin(*(field.name for field in EVENT_FIELDS))
    return (
        messages.select("msg_ts", F.explode(members).alias("field_name", "member"))
        .groupBy("field_name", json_type(F.col("member")).alias("json_type"))
        .agg(
            is_declared.alias("declared"),
            F.count("*").alias("messages"),
            *_first_and_last_seen()
        )
    )


def key_audit(messages: DataFrame) -> DataFrame:
    """Count accepted messages per partition by how their key matches the payload's user id."""
    key, user_id = F.col("msg_key"), F.col("user_id")
    key_status = (
        F.when(key.isNull(), "no_key")
        .when(key == integer_key(user_id), "user_bytes")
        .when(key == text_key(user_id), "user_text")
        .otherwise("mismatch")
    )
    return (
        parse_messages(messages)
        .filter("kept")
        .groupBy("partition_id", key_status.alias("verdict"))
        .agg(F.count("*").alias("messages"), F.count_distinct(user_id).alias("users"))
    )


def _first_and_last_seen() -> list[Column]:
    return [F.min("msg_ts").alias("first_seen"), F.max("msg_ts").alias("last_seen")]
