"""DuckDB reference queries for ``plans.dashboard``."""

from tillstream.plans.common_sql import (
    DISPLAY_COLUMNS,
    INGESTED_EVENTS,
    NEWEST_FIRST,
    REVENUE,
    clock_text,
    utc_floor,
)

KPIS = f"""
SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       {REVENUE} AS purchase_revenue, max(ingested_at) AS last_ingested
FROM stored_events
"""

KPI_SUMMARY = f"""
SELECT *, total_events > 0 AS has_events,
       EXISTS (SELECT 1 FROM stored_events WHERE event_type = 'purchase') AS has_purchases,
       format('{{:,}}', total_events) AS events_text, format('{{:,}}', unique_users) AS users_text,
       format('${{:,.2f}}', purchase_revenue) AS revenue_text,
       {clock_text("last_ingested")} AS last_text
FROM ({KPIS})
"""

EVENTS_BY_TYPE = """
SELECT event_type, count(*) AS events, count(*) / sum(count(*)) OVER () AS share,
       (row_number() OVER (ORDER BY count(*) DESC, event_type))::INTEGER AS place
FROM stored_events GROUP BY event_type
"""

EVENTS_PER_MINUTE = f"""
SELECT {utc_floor("minute", "event_ts")} AS minute_start, event_type, count(*) AS events
FROM stored_events WHERE event_ts IS NOT NULL GROUP BY ALL
"""

PURCHASE_HISTOGRAM = """
WITH amounts AS (
    SELECT amount, min(amount) OVER () AS lo, max(amount) OVER () AS hi
    FROM stored_events WHERE event_type = 'purchase' AND isfinite(amount)
), binned AS (
    SELECT *, if(hi = lo, 0, least(floor((amount - lo) * 30 / (hi - lo)), 29))::INTEGER AS bin_no
    FROM amounts
)
SELECT bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high, count(*) AS purchases
FROM binned GROUP BY ALL
"""

EXPORT_NEWEST_FIRST = f"""
SELECT row_number() OVER (ORDER BY {NEWEST_FIRST}) AS place, {DISPLAY_COLUMNS} FROM stored_events
"""

NEWEST_EVENTS = f"""
SELECT * REPLACE (place::INTEGER AS place) FROM ({EXPORT_NEWEST_FIRST}) WHERE place <= 50
"""

LATEST_EVENTS = f"""
SELECT *, CASE WHEN isfinite(amount) THEN printf('$%.2f', amount) END AS amount_text,
       {clock_text("event_ts")} AS event_clock, {clock_text("ingested_at")} AS ingested_clock
FROM ({NEWEST_EVENTS})
"""

DASHBOARD_REFRESH = f"""
WITH tiles AS (SELECT * FROM ({KPIS}) WHERE total_events > 0)
SELECT 'kpi' AS panel, 'last_ingested' AS label, last_ingested AS moment, NULL::DOUBLE AS figure
FROM tiles
UNION ALL SELECT 'kpi', 'total_events', NULL, total_events FROM tiles
UNION ALL SELECT 'kpi', 'unique_users', NULL, unique_users FROM tiles
UNION ALL SELECT 'kpi', 'purchase_revenue', NULL, purchase_revenue FROM tiles
UNION ALL SELECT 'type', event_type, NULL, events FROM ({EVENTS_BY_TYPE})
UNION ALL SELECT 'minute', event_type, minute_start, events FROM ({EVENTS_PER_MINUTE})
UNION ALL SELECT 'bin', bin_no::VARCHAR, NULL, purchases FROM ({PURCHASE_HISTOGRAM})
UNION ALL SELECT 'latest', event_id, event_ts, amount FROM ({NEWEST_EVENTS})
"""

_FROM_TOPIC = f"""
WITH stored_events AS (SELECT *, NULL::TIMESTAMPTZ AS ingested_at FROM ({INGESTED_EVENTS}))
"""

TOPIC_EVENTS_PER_MINUTE = f"{_FROM_TOPIC} SELECT * FROM ({EVENTS_PER_MINUTE})"

TOPIC_TO_DASHBOARD = f"""{_FROM_TOPIC}
SELECT * FROM ({DASHBOARD_REFRESH}) WHERE NOT (panel = 'kpi' AND label = 'last_ingested')
"""
