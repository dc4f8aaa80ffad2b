"""DuckDB queries that compute the exact results used to evaluate ``plans.estimates``."""

from tillstream.plans.behaviour_sql import CART_OUTCOMES
from tillstream.plans.common_sql import utc_day, utc_floor

_CUTOFF = "TIMESTAMPTZ '2025-03-24 00:00:00+00'"

EXACT_USERS_BY_PERIOD = f"""
WITH dated AS (
    SELECT user_id, {utc_day("event_ts")} AS event_day FROM stored_events WHERE event_ts IS NOT NULL
)
SELECT 'day' AS grain, event_day AS period_start, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM dated GROUP BY 2
UNION ALL
SELECT 'week', date_trunc('week', event_day)::DATE, count(*), count(DISTINCT user_id)
FROM dated GROUP BY 2
UNION ALL
SELECT 'all', min(event_day), count(*), count(DISTINCT user_id) FROM dated HAVING count(*) > 0
"""

SORTED_AMOUNTS_BY_DAY = f"""
SELECT {utc_day("event_ts")} AS event_day, list(amount ORDER BY amount) AS amounts
FROM stored_events WHERE event_type = 'purchase' AND isfinite(amount) AND event_ts IS NOT NULL
GROUP BY 1
"""

HEAVY_HITTERS = """
SELECT dimension, item, count(*) AS approx_events
FROM (SELECT 'user' AS dimension, user_id::VARCHAR AS item FROM stored_events
      UNION ALL SELECT 'product', product_id FROM stored_events WHERE product_id IS NOT NULL)
GROUP BY dimension, item HAVING 100 * count(*) > (SELECT count(*) FROM stored_events)
"""

USER_ACTIVITY = """
SELECT user_id, count(*) FILTER (event_type = 'view') AS n_view,
       count(*) FILTER (event_type = 'click') AS n_click,
       count(*) FILTER (event_type = 'add_to_cart') AS n_cart,
       count(*) FILTER (event_type = 'purchase') AS n_purchase
FROM stored_events GROUP BY user_id
"""

CARTS_TO_SCORE = f"""
SELECT * EXCLUDE (amount) FROM ({CART_OUTCOMES})
WHERE cart_ts >= {_CUTOFF} AND cart_ts < {_CUTOFF} + INTERVAL 144 HOUR
"""

PRODUCT_INTERACTIONS = f"""
SELECT user_id, product_id, min(event_ts) < {_CUTOFF} AS in_history
FROM stored_events WHERE product_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2
"""

FORECAST_WEEK = f"""
WITH grid AS (
    SELECT event_type, count(*) / 504 AS baseline,
           unnest(range({_CUTOFF}, {_CUTOFF} + INTERVAL 168 HOUR, INTERVAL 1 HOUR)) AS hour_start
    FROM stored_events
    WHERE event_ts >= {_CUTOFF} - INTERVAL 504 HOUR AND event_ts < {_CUTOFF} GROUP BY event_type
), counts AS (
    SELECT event_type, {utc_floor("hour", "event_ts")} AS hour_start, count(*) AS events
    FROM stored_events GROUP BY ALL
)
SELECT event_type, hour_start, coalesce(events, 0) AS actual, baseline
FROM grid LEFT JOIN counts USING (event_type, hour_start)
"""
