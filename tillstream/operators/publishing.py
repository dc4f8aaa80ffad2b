"""Build validated, keyed messages from raw values, stored events or JSON text.

Each ``prepare_`` function returns one row per candidate message, with ``run_id``, ``sequence_no``,
``msg_key``, ``msg_value``, ``is_valid`` and ``violations``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.ids import MAX_KEY, format_id, integer_key
from tillstream.functions.money import round_to_cents
from tillstream.functions.payloads import encode_json, evaluate_once
from tillstream.functions.times import format_iso_time
from tillstream.operators.ordered import with_blocks, with_preceding_aggregate
from tillstream.operators.validation import validate_payloads, validate_records
from tillstream.schema import EVENT_ID_PREFIX, PRODUCT_ID_PREFIX

# Violation reported when a user id is valid JSON but overflows the four-byte message key.
KEY_TOO_LARGE = "maximum:user_id"

_PUBLISHED_EVENT_SCHEMA = (
    "event_id string, user_id bigint, event_type string, product_id string, amount double, "
    "timestamp string"
)


def normalize_drafts(drafts: DataFrame) -> DataFrame:
    """Convert raw values to the six schema fields, preceded by ``draft_id`` and ``run_id``."""
    return drafts.select(
        "draft_id",
        "run_id",
        format_id(EVENT_ID_PREFIX, F.col("event_no")).alias("event_id"),
        "user_id",
        "event_type",
        format_id(PRODUCT_ID_PREFIX, F.col("product_no")).alias("product_id"),
        round_to_cents(F.col("raw_amount")).alias("amount"),
        format_iso_time("occurred_at").alias("timestamp"),
    )


def prepare_draft_messages(drafts: DataFrame) -> DataFrame:
    return _prepare_messages(
        validate_records(normalize_drafts(drafts)), encode_json(), F.col("draft_id")
    )


def prepare_payload_messages(payloads: DataFrame) -> DataFrame:
    """Build messages from raw payloads, leaving the payload text unchanged."""
    payload = F.col("payload")
    user_id = F.get_json_object(payload, "$.user_id").try_cast("double")
    validated_df = validate_payloads(payloads, payload).withColumn(
        "user_id", evaluate_once(user_id)
    )
    return _prepare_messages(validated_df, payload, F.col("payload_id"))


def prepare_stored_event_messages(
    events: DataFrame, run_id: int = 0, first_no: int = 0
) -> DataFrame:
    """Build messages numbered from ``first_no`` in Kafka timestamp order, including duplicates."""
    order = ["kafka_ts", F.xxhash64(*events.columns)]
    partitioned_df = with_blocks(
        events, F.coalesce(F.unix_micros("kafka_ts"), F.lit(-(2**63)))
    )
    indexed_df = with_preceding_aggregate(
        partitioned_df, "_earlier", F.sum, F.lit(1).cast("bigint"), order=order
    )
    records = indexed_df.withColumns(
        {"timestamp": format_iso_time("event_ts"), "run_id": F.lit(run_id)}
    )
    sequence_no = F.coalesce("_earlier", F.lit(0)) + first_no
    return _prepare_messages(
        validate_records(records), encode_json(), sequence_no
    ).drop("_earlier")


def _prepare_messages(
    validated_df: DataFrame, payload: Column, sequence_no: Column
) -> DataFrame:
    key_overflow = (F.col("user_id") > MAX_KEY).eqNullSafe(True)
    with_key_violation = F.sort_array(F.array_append("violations", KEY_TOO_LARGE))
    return validated_df.withColumns(
        {
            "sequence_no": sequence_no,
            "msg_key": integer_key(F.col("user_id")),
            "msg_value": payload.cast("binary"),
            "is_valid": F.col("is_valid") & ~key_overflow,
            "violations": F.when(key_overflow, with_key_violation).otherwise(
                F.col("violations")
            ),
        }
    )


def summarize_validation_by_run(messages: DataFrame) -> DataFrame:
    """Count total and invalid messages per run, and report the first invalid one's violations."""
    is_invalid = ~F.col("is_valid")
    first_invalid = F.min(F.when(is_invalid, F.struct("sequence_no", "violations")))
    return messages.groupBy("run_id").agg(
        F.count("*").alias("offered"),
        F.count_if(is_invalid).alias("bad"),
        first_invalid["sequence_no"].alias("first_bad_id"),
        first_invalid["violations"].alias("violations"),
    )


def decode_published_messages(messages: DataFrame) -> DataFrame:
    """Decode published messages, adding ``key_hex``, five event fields and ``time_text``."""
    event = evaluate_once(
        F.from_json(F.col("msg_value").cast("string"), _PUBLISHED_EVENT_SCHEMA)
    )
    return (
        messages.withColumn("_event", event)
        .select(*messages.columns, F.hex("msg_key").alias("key_hex"), "_event.*")
        .withColumnRenamed("timestamp", "time_text")
    )
