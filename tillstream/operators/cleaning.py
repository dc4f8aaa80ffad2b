"""Parse raw messages into clean, typed events with lenient validation.

A message is accepted if it has an event id, a 32-bit integer user id, a known event type and an
amount that is not negative. Other fields are not validated. These transformations are stateless
and need no shuffle, so they work in both batch and streaming jobs.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payloads import (
    evaluate_once,
    extract_field,
    is_well_formed,
    is_json_object,
    parse_fields,
    decode_payload,
)
from tillstream.functions.times import parse_event_time
from tillstream.schema import EVENT_FIELDS, POSITION_COLUMNS, STORED_COLUMNS, Field

NOT_OBJECT = "not_object"


def ingest_rules(fields: Sequence[Field] = EVENT_FIELDS) -> dict[str, Column]:
    """Map each field with an ingest rule to a validation predicate that is never null."""
    rules = {}
    for field in fields:
        value = F.col(field.name)
        if field.ingest_rule == "present":
            rules[field.name] = value.isNotNull()
        elif field.ingest_rule == "allowed":
            rules[field.name] = value.isNotNull() & value.isin(*field.allowed)
        elif field.ingest_rule == "minimum":
            rules[field.name] = (value >= field.minimum).eqNullSafe(True)
    return rules


def parse_messages(
    messages: DataFrame, fields: Sequence[Field] = EVENT_FIELDS
) -> DataFrame:
    """Parse each payload's declared fields and add a ``kept`` flag marking valid messages."""
    payload = decode_payload(F.col("msg_value"))
    parsed = F.col("_parsed")
    passes_rules = reduce(operator.and_, ingest_rules(fields).values())
    return (
        messages.withColumn("_parsed", evaluate_once(parse_fields(payload, fields)))
        .withColumns(
            {field.name: extract_field(payload, parsed, field) for field in fields}
        )
        .withColumn("kept", passes_rules & is_well_formed(payload, parsed))
        .drop("_parsed")
    )


def kept_events(
    parsed: DataFrame, keep: Sequence[str] = (), clock: Column | None = None
) -> DataFrame:
    """Return valid ``parse_messages`` rows with the ``keep`` columns, then the stored columns.

    ``clock`` overrides the processing time written to ``ingested_at``.
    """
    return (
        parsed.filter("kept")
        .withColumns(_timestamp_columns(clock))
        .select(*keep, *STORED_COLUMNS)
    )


def events_or_rejections(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return all ``parse_messages`` rows with the ``kept_events`` columns plus ``rejected``.

    ``rejected`` is null for valid messages, and otherwise holds the ``rejected_messages`` columns.
    """
    rejected = F.when(~F.col("kept"), F.struct(*_rejection_columns())).alias("rejected")
    return parsed.withColumns(_timestamp_columns()).select(
        *keep, *STORED_COLUMNS, rejected
    )


def clean_events(
    messages: DataFrame, keep: Sequence[str] = (), clock: Column | None = None
) -> DataFrame:
    """Convert valid messages to the stored event schema, retaining late and duplicate events."""
    return kept_events(parse_messages(messages), keep, clock)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return position, timestamp, raw bytes and ``reasons`` for messages ``clean_events`` drops.

    ``reasons`` lists the invalid fields in schema order, or just ``not_object``.
    """
    return parse_messages(messages).filter(~F.col("kept")).select(*_rejection_columns())


def _timestamp_columns(clock: Column | None = None) -> dict[str, Column]:
    return {
        "kafka_ts": F.col("msg_ts"),
        "event_ts": parse_event_time(F.col("timestamp")),
        "ingested_at": F.current_timestamp() if clock is None else clock,
    }


def _rejection_columns() -> list[Column | str]:
    invalid_fields = [
        F.when(~is_valid, name) for name, is_valid in ingest_rules().items()
    ]
    reasons = F.when(
        is_json_object(decode_payload(F.col("msg_value"))),
        F.array_compact(F.array(*invalid_fields)),
    ).otherwise(F.array(F.lit(NOT_OBJECT)))
    return [
        *POSITION_COLUMNS,
        "msg_ts",
        "msg_key",
        "msg_value",
        reasons.alias("reasons"),
    ]
