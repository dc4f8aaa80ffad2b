"""DuckDB cross-checks for ``plans.integrity``."""

from tillstream.plans.common_sql import (
    DELIVERY_COLUMNS,
    IDENTITY_COLUMNS,
    INGESTED_EVENTS,
    utc_day,
    utc_floor,
)

TOPIC_TABLE_RECONCILE = f"""
WITH in_topic AS ({INGESTED_EVENTS}), in_table AS (SELECT {DELIVERY_COLUMNS} FROM stored_events),
sides AS (
    SELECT kafka_ts, 'both' AS side FROM (FROM in_topic INTERSECT ALL FROM in_table)
    UNION ALL SELECT kafka_ts, 'topic' FROM (FROM in_topic EXCEPT ALL FROM in_table)
    UNION ALL SELECT kafka_ts, 'table' FROM (FROM in_table EXCEPT ALL FROM in_topic)
)
SELECT {utc_floor("hour", "kafka_ts")} AS hour_start, count(*) FILTER (side = 'both') AS matched,
       count(*) FILTER (side = 'topic') AS topic_only,
       count(*) FILTER (side = 'table') AS table_only
FROM sides GROUP BY 1
"""

DROP_REDELIVERED_EVENTS = f"""
SELECT *, count(*) OVER (PARTITION BY {IDENTITY_COLUMNS}) AS copies FROM stored_events
QUALIFY row_number() OVER (PARTITION BY {IDENTITY_COLUMNS} ORDER BY kafka_ts, ingested_at) = 1
"""

EVENT_ID_COLLISIONS = f"""
SELECT event_id, count(DISTINCT ({IDENTITY_COLUMNS})) AS distinct_events, count(*) AS stored_rows,
       count(DISTINCT user_id) AS users
FROM stored_events GROUP BY event_id HAVING distinct_events > 1
"""

OUT_OF_ORDER_EVENTS = """
WITH marked AS (
    SELECT user_id, max(epoch_us(event_ts)) OVER (
        PARTITION BY user_id ORDER BY epoch_us(kafka_ts)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(event_ts) AS behind
    FROM stored_events WHERE event_ts IS NOT NULL
)
SELECT user_id, count(*) AS timed_events, count(*) FILTER (behind > 0) AS out_of_order,
       max(behind) AS max_behind_us
FROM marked GROUP BY user_id HAVING out_of_order > 0
"""

INGEST_LATENCY = f"""
WITH delays AS (
    SELECT ingested_at, 'event_to_topic' AS leg, epoch_us(kafka_ts) - epoch_us(event_ts) AS delay
    FROM stored_events WHERE event_ts IS NOT NULL
    UNION ALL
    SELECT ingested_at, 'topic_to_table', epoch_us(ingested_at) - epoch_us(kafka_ts)
    FROM stored_events
), days AS (
    SELECT {utc_day("ingested_at")} AS ingest_day, leg, count(*) AS events,
           list(delay ORDER BY delay) AS ascending
    FROM delays GROUP BY 1, 2
)
SELECT ingest_day, leg, events, ascending[(50 * events + 99) // 100] AS p50_us,
       ascending[(95 * events + 99) // 100] AS p95_us,
       ascending[(99 * events + 99) // 100] AS p99_us, ascending[events] AS max_us
FROM days
"""

MICRO_BATCH_REPORT = """
SELECT ingested_at, count(*) AS events,
       epoch_us(ingested_at) - epoch_us(min(kafka_ts)) AS max_wait_us,
       epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER (ORDER BY ingested_at))
           AS since_previous_us
FROM stored_events GROUP BY ingested_at
"""
