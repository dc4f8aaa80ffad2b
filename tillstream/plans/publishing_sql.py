"""DuckDB cross-checks for ``plans.publishing``."""

from tillstream.plans.common_sql import (
    IDENTITY_COLUMNS,
    VALIDATED_PAYLOADS,
    TYPES,
    iso_text,
    parse_lenient,
)

VALIDATE_EVENTS = f"SELECT payload_id, is_valid, violations FROM {VALIDATED_PAYLOADS}"

CHECK_DATETIME = rf"""
WITH texts AS (
    SELECT payload_id, doc ->> '$.timestamp' AS time_text
    FROM {VALIDATED_PAYLOADS} WHERE json_type(doc, '$.timestamp') = 'VARCHAR'
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(upper(time_text),
                       '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)')
                   THEN try_cast(upper(time_text) AS TIMESTAMPTZ) END AS instant
    FROM texts
)
SELECT payload_id, time_text, instant IS NOT NULL AS is_datetime, instant FROM parsed
"""

SHAPED_DRAFTS = f"""
SELECT draft_id, run_id, 'evt-' || event_no AS event_id, user_id, event_type,
       'prod-' || product_no AS product_id, round_even(raw_amount * 100, 0) / 100 AS amount,
       {iso_text("occurred_at")} AS time_text
FROM event_drafts
"""

_IS_PUBLISHABLE = rf"""coalesce(
    regexp_full_match(event_id, 'evt-[0-9]+\n?') AND regexp_full_match(product_id, 'prod-[0-9]+\n?')
    AND user_id BETWEEN 1 AND 4294967295 AND event_type IN {TYPES}
    AND isfinite(amount) AND amount >= 0 AND time_text IS NOT NULL, false)"""

_PUBLISHED_COLUMNS = """lpad(hex(user_id), 8, '0') AS key_hex, event_id, user_id, event_type, product_id, amount,
    time_text"""

PUBLISH_EVENTS = f"""
SELECT draft_id, run_id, {_PUBLISHED_COLUMNS} FROM ({SHAPED_DRAFTS})
QUALIFY bool_and({_IS_PUBLISHABLE}) OVER (PARTITION BY run_id ORDER BY draft_id)
"""

REPUBLISH_EVENTS = f"""
SELECT {_PUBLISHED_COLUMNS} FROM (SELECT *, {iso_text("event_ts")} AS time_text FROM stored_events)
WHERE {_IS_PUBLISHABLE}
"""

_PREPARED_MESSAGES = f"""(
    SELECT payload_id, run_id, payload,
           NOT is_valid OR try_cast(doc ->> '$.user_id' AS DOUBLE) > 4294967295 AS is_bad
    FROM {VALIDATED_PAYLOADS}
)"""

PUBLISH_ALL_OR_NOTHING = f"""
SELECT run_id, count(*) AS offered, count(*) FILTER (is_bad) AS bad,
       min(payload_id) FILTER (is_bad) AS first_bad_id,
       if(bool_or(is_bad), 0, count(*)) AS published
FROM {_PREPARED_MESSAGES} GROUP BY run_id
"""

PUBLISH_INGEST_ROUND_TRIP = f"""
WITH offers AS {_PREPARED_MESSAGES},
stored_payloads AS (SELECT * FROM {parse_lenient("offers")} WHERE kept AND NOT is_bad)
SELECT payload_id,
       CASE WHEN offers.is_bad THEN 'refused' WHEN kept THEN 'stored' ELSE 'dropped' END AS outcome,
       {IDENTITY_COLUMNS}
FROM offers LEFT JOIN stored_payloads USING (payload_id)
"""
