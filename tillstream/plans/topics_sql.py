"""DuckDB reference queries for validating ``plans.topics``."""

from tillstream.plans.common_sql import (
    FIELDS,
    MESSAGES,
    PARSED_MESSAGES,
    validate_strict,
    utc_day,
    utc_floor,
)

INSPECT_TOPIC = f"""
SELECT partition_id, msg_offset, payload,
       CASE WHEN msg_value IS NULL THEN 'no_value' WHEN payload IS NULL THEN 'bad_utf8'
            WHEN json_valid(payload) THEN 'json' ELSE 'bad_json' END AS status
FROM {MESSAGES}
"""

_COMMITTED_OFFSETS = """(
    SELECT group_id, topic, partition_id, arg_max(next_offset, commit_id) AS saved_offset
    FROM group_offsets GROUP BY ALL
)"""

CONSUME_FROM_SAVED_OFFSETS = f"""
SELECT partition_id, msg_offset, payload,
       max(msg_offset) OVER (PARTITION BY partition_id) + 1 AS new_position
FROM {MESSAGES}
LEFT JOIN (SELECT * FROM {_COMMITTED_OFFSETS} WHERE group_id = 'debug-consumer') USING (topic, partition_id)
WHERE saved_offset IS NULL OR msg_offset >= saved_offset
"""

CONSUMER_LAG = f"""
SELECT group_id, topic, partition_id, saved_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (saved_offset IS NULL OR msg_offset >= saved_offset) AS unread,
       min(msg_ts) FILTER (saved_offset IS NULL OR msg_offset >= saved_offset) AS oldest_unread_ts,
       greatest(coalesce(min(msg_offset) - saved_offset, 0), 0) AS expired
FROM (SELECT DISTINCT group_id, topic FROM group_offsets)
JOIN topic_messages USING (topic)
LEFT JOIN {_COMMITTED_OFFSETS} USING (group_id, topic, partition_id)
GROUP BY group_id, topic, partition_id, saved_offset
"""

TOPIC_DELIVERY_REPORT = """
SELECT topic, partition_id, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, max(msg_offset) + 1 AS next_offset,
       min(msg_ts) AS earliest_ts, max(msg_ts) AS latest_ts
FROM topic_messages GROUP BY ALL
"""

OFFSET_GAPS = """
SELECT topic, partition_id, lag(msg_offset) OVER log + 1 AS gap_start, msg_offset - 1 AS gap_end,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing,
       lag(msg_ts) OVER log AS ts_before, msg_ts AS ts_after
FROM topic_messages
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
"""

PARTITION_SKEW = """
WITH loads AS (
    SELECT topic, partition_id, count(*) AS messages,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
           count(DISTINCT msg_key) AS distinct_keys
    FROM topic_messages GROUP BY ALL
), top_keys AS (
    SELECT topic, partition_id, hex(msg_key) AS top_key_hex, count(*) AS key_messages
    FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_id ORDER BY key_messages DESC, top_key_hex) = 1
)
SELECT topic, partition_id, messages, value_bytes,
       messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio, distinct_keys,
       top_key_hex, coalesce(key_messages, 0) AS top_key_messages
FROM loads LEFT JOIN top_keys USING (topic, partition_id)
"""

_VALIDATED_MESSAGES = validate_strict(PARSED_MESSAGES)

VIOLATION_SUMMARY = f"""
SELECT violation, count(*) AS messages, count(*) FILTER (kept) AS stored_anyway,
       min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM (SELECT unnest(violations) AS violation, kept, msg_ts FROM {_VALIDATED_MESSAGES})
GROUP BY violation
"""

STRICT_VS_LENIENT = f"""
SELECT {utc_day("msg_ts")} AS msg_day,
       count(*) FILTER (is_valid AND kept) AS valid_kept,
       count(*) FILTER (is_valid AND NOT kept) AS valid_dropped,
       count(*) FILTER (NOT is_valid AND kept) AS invalid_kept,
       count(*) FILTER (NOT is_valid AND NOT kept) AS invalid_dropped
FROM {_VALIDATED_MESSAGES} GROUP BY 1
"""

INGEST_QUALITY_HOURLY = f"""
SELECT {utc_floor("hour", "msg_ts")} AS hour_start, count(*) AS messages,
       count(*) FILTER (m.kept) AS kept, count(*) FILTER (NOT m.kept) / count(*) AS drop_rate,
       count(*) FILTER (m.kept AND product_id IS NULL) AS no_product,
       count(*) FILTER (m.kept AND event_ts IS NULL) AS no_time,
       count(*) FILTER (m.kept AND isnan(amount)) AS nan_amount
FROM {PARSED_MESSAGES} AS m GROUP BY 1
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH members AS (
    SELECT unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind, msg_ts
    FROM {validate_strict(MESSAGES)} WHERE doc IS NOT NULL
)
SELECT field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       field_name IN {FIELDS} AS declared, count(*) AS messages,
       min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM members GROUP BY ALL
"""

MESSAGE_KEY_AUDIT = f"""
SELECT partition_id,
       CASE WHEN msg_key IS NULL THEN 'no_key'
            WHEN user_id >= 0 AND hex(msg_key) = lpad(hex(user_id), 8, '0') THEN 'user_bytes'
            WHEN msg_key = encode(user_id::VARCHAR) THEN 'user_text' ELSE 'mismatch' END AS verdict,
       count(*) AS messages, count(DISTINCT user_id) AS users
FROM {PARSED_MESSAGES} WHERE kept GROUP BY ALL
"""

MESSAGES_BY_RUN = f"""
WITH partitions AS (
    SELECT partition_id, row_number() OVER (ORDER BY partition_id) AS place, count(*) OVER () AS n,
           max(msg_offset) FILTER (msg_ts < TIMESTAMPTZ '2025-04-03 17:00:00+00') AS first_end,
           max(msg_offset) FILTER (msg_ts < TIMESTAMPTZ '2025-04-09 17:00:00+00') AS second_end
    FROM {MESSAGES} GROUP BY partition_id
)
SELECT partition_id, msg_offset,
       CASE WHEN place <= ceil(n / 3) AND msg_offset <= first_end THEN 1
            WHEN place <= ceil(2 * n / 3) AND msg_offset <= second_end THEN 2 ELSE 3 END AS run_no,
       payload
FROM {MESSAGES} JOIN partitions USING (partition_id)
"""
