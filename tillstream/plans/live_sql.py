"""DuckDB cross-checks for ``plans.live``. Views with a batch equivalent reuse its SQL."""

from tillstream.plans.common_sql import REVENUE, utc_floor
from tillstream.plans.dashboard_sql import EVENTS_BY_TYPE

TYPE_SHARES = f"SELECT event_type, events, share FROM ({EVENTS_BY_TYPE})"

ON_TIME_COUNTS = f"""
SELECT {utc_floor("minute", "event_ts")} AS minute_start, event_type, count(*) AS events
FROM stored_events WHERE abs(epoch_us(event_ts) - epoch_us(kafka_ts)) <= 600000000 GROUP BY ALL
"""

SLIDING_REVENUE = f"""
WITH placed AS (
    SELECT *, (floor(epoch_us(event_ts) / 300000000)::BIGINT - unnest(range(12))) * 300 AS start
    FROM stored_events WHERE event_type = 'purchase' AND event_ts IS NOT NULL
)
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 3600) AS window_end,
       count(*) AS purchases, {REVENUE} AS purchase_revenue
FROM placed GROUP BY start
"""

USER_TOTALS = f"""
SELECT user_id, count(*) AS events, {REVENUE} AS purchase_revenue,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       first(event_type ORDER BY event_ts DESC, event_type) FILTER (event_ts IS NOT NULL)
           AS last_event_type
FROM stored_events GROUP BY user_id
"""

CART_TO_PURCHASE = """
SELECT user_id, product_id, purchase.event_ts AS purchase_ts, max(cart.event_ts) AS cart_ts,
       epoch_us(purchase.event_ts) - epoch_us(max(cart.event_ts)) AS wait_us
FROM stored_events AS purchase JOIN stored_events AS cart USING (user_id, product_id)
WHERE purchase.event_type = 'purchase' AND cart.event_type = 'add_to_cart'
  AND epoch_us(purchase.event_ts) - epoch_us(cart.event_ts) BETWEEN 0 AND 3600000000
GROUP BY user_id, product_id, purchase.event_ts
"""

EXACT_HOURLY_USERS = f"""
SELECT {utc_floor("hour", "event_ts")} AS hour_start, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM stored_events WHERE event_ts IS NOT NULL GROUP BY ALL
"""
