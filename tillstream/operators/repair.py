"""Repair messages that have correct values in the wrong format.

Only four unambiguous errors are fixed: a double-encoded payload, a quoted user id or amount,
a user id with an all-zero fractional part, and a padded or capitalised event type.
"""

import operator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payloads import (
    JSON_NUMBER,
    evaluate_once,
    is_json_object,
    decode_payload,
    unquote_json_string,
    extract_raw_scalars,
)
from tillstream.operators.cleaning import ingest_rules, parse_messages

_WHOLE_NUMBER = r"^(-?(?:0|[1-9][0-9]*))(?:\.0+)?\z"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Parse like ``parse_messages``, deriving the fields and ``kept`` from the repaired payload."""
    payload = decode_payload(F.col("msg_value"))
    unquoted_value = F.coalesce(
        unquote_json_string(payload).cast("binary"), "msg_value"
    )
    unquoted_df = messages.withColumn("_sent", F.col("msg_value"))
    unquoted_df = unquoted_df.withColumn("msg_value", evaluate_once(unquoted_value))

    amount = F.col("_written.amount")
    amount = F.when(amount.rlike(rf"^{JSON_NUMBER}\z"), amount.try_cast("double"))
    repairs = {
        "user_id": F.regexp_extract("_written.user_id", _WHOLE_NUMBER, 1).try_cast(
            "int"
        ),
        "amount": F.coalesce("amount", amount),
        "event_type": F.translate(
            F.trim("event_type"), ascii_uppercase, ascii_lowercase
        ),
    }
    return (
        parse_messages(unquoted_df)
        .withColumn(
            "_written", evaluate_once(extract_raw_scalars(payload, "user_id", "amount"))
        )
        .withColumns(repairs)
        .withColumn(
            "kept",
            reduce(operator.and_, ingest_rules().values()) & is_json_object(payload),
        )
        .withColumn("msg_value", F.col("_sent"))
        .drop("_sent", "_written")
    )
