"""DuckDB cross-checks for ``plans.ingest``, excluding nondeterministic processing times."""

from tillstream.plans.common_sql import (
    DELIVERY_COLUMNS,
    IDENTITY_COLUMNS,
    PARSED_MESSAGES,
    TYPES,
    parse_lenient,
    utc_day,
)

CLEAN_EVENTS = f"SELECT partition_id, msg_offset, {DELIVERY_COLUMNS} FROM {PARSED_MESSAGES} WHERE kept"

DISTINCT_EVENTS = (
    f"SELECT DISTINCT {IDENTITY_COLUMNS} FROM {PARSED_MESSAGES} WHERE kept"
)

EVENTS_AFTER_BACKLOG = f"""
WITH backlog AS (
    SELECT topic, partition_id, max(msg_offset) AS last_offset FROM topic_messages
    WHERE msg_ts < TIMESTAMPTZ '2025-04-06 17:00:00+00' GROUP BY ALL
)
SELECT {DELIVERY_COLUMNS} FROM {PARSED_MESSAGES} LEFT JOIN backlog USING (topic, partition_id)
WHERE kept AND (msg_offset <= last_offset) IS NOT TRUE
"""

_REJECTION_REASONS = f"""CASE WHEN lenient_doc IS NULL THEN ['not_object'] ELSE [reason FOR reason IN [
    CASE WHEN event_id IS NULL THEN 'event_id' END,
    CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN (event_type IN {TYPES}) IS NOT TRUE THEN 'event_type' END,
    CASE WHEN (amount >= 0) IS NOT TRUE THEN 'amount' END
] IF reason IS NOT NULL] END"""

REJECTED_EVENTS = f"""
SELECT partition_id, msg_offset, msg_ts, octet_length(msg_value) AS value_bytes,
       {_REJECTION_REASONS} AS reasons
FROM {PARSED_MESSAGES} WHERE NOT kept
"""

OUTCOMES_BY_DAY = f"""
SELECT {utc_day("msg_ts")} AS msg_day, if(kept, 'stored', ({_REJECTION_REASONS})[1]) AS outcome,
       count(*) AS messages
FROM {PARSED_MESSAGES} GROUP BY 1, 2
"""

_UNWRAPPED = f"""(
    SELECT kafka_ts,
           if(try(json_type(payload)) = 'VARCHAR', try(payload ->> '$'), payload) AS payload
    FROM {PARSED_MESSAGES} WHERE NOT kept
)"""

KEPT_AND_REPAIRED_EVENTS = rf"""
WITH texts AS (
    SELECT *, lenient_doc ->> '$.user_id' AS user_text, lenient_doc ->> '$.amount' AS amount_text
    FROM {parse_lenient(_UNWRAPPED)}
), repaired AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(user_text, '^(-?(0|[1-9]\d*))(\.0+)?$', 1) AS INTEGER) AS user_id,
        coalesce(amount, try_cast(
            regexp_extract(amount_text, '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE
        )) AS amount,
        if(strlen(event_type) = length(event_type), lower(trim(event_type, ' ')), '') AS event_type
    ) FROM texts
)
SELECT {DELIVERY_COLUMNS}, false AS recovered FROM {PARSED_MESSAGES} WHERE kept
UNION ALL
SELECT {DELIVERY_COLUMNS}, true FROM repaired
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IN {TYPES} AND amount >= 0
"""
