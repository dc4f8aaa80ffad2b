"""The event definition and the schemas for topic messages and the event table.

The event definition is the single source of truth for both strict producer validation and
lenient filtering at ingestion.
"""

from dataclasses import dataclass
from typing import Literal

DEFAULT_TOPIC = "user-events"

# Event types emitted by a shop.
CLICK = "click"
VIEW = "view"
PURCHASE = "purchase"
ADD_TO_CART = "add_to_cart"
EVENT_TYPES = (CLICK, VIEW, PURCHASE, ADD_TO_CART)

# An ID is one of these prefixes followed by digits.
EVENT_ID_PREFIX = "evt-"
PRODUCT_ID_PREFIX = "prod-"


@dataclass(frozen=True)
class Field:
    """A JSON payload field and its validation rules.

    Producers enforce every rule. Ingestion enforces only ``ingest_rule``; if that is unset,
    the field is stored as is (or as null). ``pattern`` is a regular expression that must match
    the whole value, although a single trailing newline is accepted.
    """

    name: str
    json_type: Literal["string", "integer", "number"]
    pattern: str | None = None
    allowed: tuple[str, ...] | None = None
    minimum: float | None = None
    is_datetime: bool = False
    ingest_rule: Literal["present", "allowed", "minimum"] | None = None


EVENT_FIELDS = (
    Field(
        "event_id", "string", pattern=f"{EVENT_ID_PREFIX}[0-9]+", ingest_rule="present"
    ),
    Field("user_id", "integer", minimum=1, ingest_rule="present"),
    Field("event_type", "string", allowed=EVENT_TYPES, ingest_rule="allowed"),
    Field("product_id", "string", pattern=f"{PRODUCT_ID_PREFIX}[0-9]+"),
    Field("amount", "number", minimum=0, ingest_rule="minimum"),
    Field("timestamp", "string", is_datetime=True),
)

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, partition_id int, msg_offset bigint, "
    "msg_ts timestamp, ts_type int"
)
POSITION_COLUMNS = ("partition_id", "msg_offset")

STORED_TYPES = {
    "event_id": "string",
    "user_id": "int",
    "event_type": "string",
    "product_id": "string",
    "amount": "double",
    "kafka_ts": "timestamp",
    "event_ts": "timestamp",
    "ingested_at": "timestamp",
}
STORED_COLUMNS = tuple(STORED_TYPES)
STORED_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in STORED_TYPES.items())
DISPLAY_COLUMNS = tuple(name for name in STORED_COLUMNS if name != "kafka_ts")

# Columns with too many distinct values to benefit from Parquet dictionary encoding.
HIGH_CARDINALITY_COLUMNS = (
    "msg_key",
    "msg_value",
    "msg_offset",
    "msg_ts",
    "payload",
    "event_id",
    "user_id",
    "amount",
    "kafka_ts",
    "event_ts",
    "ingested_at",
)

# Event IDs are random and can collide, so events are identified by this composite key.
EVENT_IDENTITY = (
    "event_id",
    "user_id",
    "event_type",
    "product_id",
    "amount",
    "event_ts",
)
