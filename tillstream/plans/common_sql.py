"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour simplicity over scalability. They expect a view for each table in
the data directory.
"""

TYPES = "('click', 'view', 'purchase', 'add_to_cart')"
FIELDS = "('event_id', 'user_id', 'event_type', 'product_id', 'amount', 'timestamp')"
IDENTITY_COLUMNS = "event_id, user_id, event_type, product_id, amount, event_ts"
DELIVERY_COLUMNS = (
    "event_id, user_id, event_type, product_id, amount, kafka_ts, event_ts"
)
DISPLAY_COLUMNS = (
    "event_id, user_id, event_type, product_id, amount, event_ts, ingested_at"
)
REVENUE = (
    "coalesce(sum(amount) FILTER (event_type = 'purchase' AND NOT isnan(amount)), 0)"
)
NEWEST_FIRST = (
    "event_ts DESC NULLS LAST, event_id, user_id, event_type, product_id NULLS FIRST, amount, "
    "ingested_at"
)


def utc_day(ts_expr: str) -> str:
    return f"({ts_expr} AT TIME ZONE 'UTC')::DATE"


def utc_floor(unit: str, ts_expr: str) -> str:
    return f"(date_trunc('{unit}', {ts_expr} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def clock_text(ts_expr: str) -> str:
    return f"strftime({ts_expr} AT TIME ZONE 'UTC', '%H:%M:%S')"


def iso_text(ts_expr: str) -> str:
    formatted = f"strftime({ts_expr} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00')"
    return f"replace({formatted}, '.000000', '')"


def parse_lenient(source: str) -> str:
    """Build a subquery that adds typed ``payload`` fields and a ``kept`` flag to ``source``."""
    return rf"""(
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{{')
                       THEN payload END AS lenient_doc
        FROM {source}
    ), typed AS (
        SELECT *,
            lenient_doc ->> '$.event_id' AS event_id,
            CASE WHEN json_type(lenient_doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(lenient_doc ->> '$.user_id' AS INTEGER) END AS user_id,
            lenient_doc ->> '$.event_type' AS event_type,
            lenient_doc ->> '$.product_id' AS product_id,
            CASE WHEN json_type(lenient_doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN try_cast(lenient_doc ->> '$.amount' AS DOUBLE) END AS amount,
            lenient_doc ->> '$.timestamp' AS time_text
        FROM objects
    )
    SELECT *,
        CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
             THEN try_cast(time_text AS TIMESTAMP) AT TIME ZONE 'UTC'
             WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
             THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_ts,
        coalesce(event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IN {TYPES}
                 AND amount >= 0, false) AS kept
    FROM typed
)"""


def validate_strict(source: str) -> str:
    """Build a subquery that validates ``payload``, adding ``violations`` and ``is_valid``."""
    return rf"""(
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{{')
                        AND NOT regexp_matches(
                            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                            '(?i)nan|inf|,\s*[\]}}]')
                       THEN payload END AS doc
        FROM {source}
    ), unpacked AS (
        SELECT *, [{{
            'name': name,
            'kind': CASE WHEN json_type(doc, '$.' || name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         THEN 'NUMBER' ELSE json_type(doc, '$.' || name) END,
            'text': doc ->> ('$.' || name),
            'number': try_cast(doc ->> ('$.' || name) AS DOUBLE)
        }} FOR name IN list_value{FIELDS}] AS members
        FROM objects
    ), judged AS (
        SELECT * EXCLUDE (members), CASE WHEN doc IS NULL THEN ['not_object'] ELSE list_sort([
            code FOR code IN flatten([[
                CASE WHEN m.kind IS NULL THEN 'required:' || m.name END,
                CASE WHEN m.kind <> if(m.name IN ('user_id', 'amount'), 'NUMBER', 'VARCHAR')
                       OR m.name = 'user_id' AND m.number <> floor(m.number)
                     THEN 'type:' || m.name END,
                CASE WHEN m.kind = 'VARCHAR' AND (
                         m.name = 'event_id' AND NOT regexp_full_match(m.text, 'evt-[0-9]+\n?')
                      OR m.name = 'product_id' AND NOT regexp_full_match(m.text, 'prod-[0-9]+\n?'))
                     THEN 'pattern:' || m.name END,
                CASE WHEN m.name = 'event_type' AND (m.kind <> 'VARCHAR' OR m.text NOT IN {TYPES})
                     THEN 'enum:event_type' END,
                CASE WHEN m.kind = 'NUMBER' AND (m.name = 'user_id' AND m.number < 1
                                              OR m.name = 'amount' AND m.number < 0)
                     THEN 'minimum:' || m.name END
            ] FOR m IN members]) || [
                CASE WHEN NOT list_has_all(list_value{FIELDS}, json_keys(doc))
                     THEN 'extra_field' END
            ] IF code IS NOT NULL]) END AS violations
        FROM unpacked
    )
    SELECT *, len(violations) = 0 AS is_valid FROM judged
)"""


MESSAGES = """(
    SELECT *, msg_ts AS kafka_ts, try(decode(msg_value)) AS payload
    FROM topic_messages WHERE topic = 'user-events'
)"""
PARSED_MESSAGES = parse_lenient(MESSAGES)
VALIDATED_PAYLOADS = validate_strict("outbox_payloads")

# The event table produced by ingesting the topic, excluding the processing timestamp.
INGESTED_EVENTS = f"SELECT {DELIVERY_COLUMNS} FROM {PARSED_MESSAGES} WHERE kept"
