"""DuckDB reference queries for ``plans.behaviour``."""

from tillstream.plans.common_sql import REVENUE, utc_day, utc_floor

DAILY_KPIS = f"""
WITH dated AS (
    SELECT *, {utc_day("event_ts")} AS event_day FROM stored_events WHERE event_ts IS NOT NULL
)
SELECT event_day, count(*) AS events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       {REVENUE} AS purchase_revenue,
       (SELECT count(DISTINCT recent.user_id) FROM dated AS recent
        WHERE recent.event_day BETWEEN dated.event_day - 6 AND dated.event_day) AS users_7d
FROM dated GROUP BY event_day
"""

KPIS_AS_OF_EACH_DAY = f"""
SELECT as_of_day, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       {REVENUE} AS purchase_revenue, max(ingested_at) AS last_ingested
FROM (SELECT DISTINCT {utc_day("ingested_at")} AS as_of_day FROM stored_events)
JOIN stored_events ON {utc_day("ingested_at")} <= as_of_day
GROUP BY as_of_day
"""

RETENTION_COHORTS = f"""
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', {utc_day("event_ts")})::DATE AS active_week
    FROM stored_events WHERE event_ts IS NOT NULL
), members AS (
    SELECT user_id, min(active_week) AS cohort_week,
           count(*) OVER (PARTITION BY min(active_week)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INTEGER AS week_no,
       count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN members USING (user_id) GROUP BY cohort_week, week_no, cohort_users
"""

TRAFFIC_SPIKES = f"""
WITH timeline AS (
    SELECT {utc_floor("minute", "event_ts")} AS minute_start, count(*) AS events
    FROM stored_events WHERE event_ts IS NOT NULL GROUP BY 1
)
SELECT *, coalesce(sum(events) OVER (
    ORDER BY epoch(minute_start) RANGE BETWEEN 3600 PRECEDING AND 60 PRECEDING), 0)::BIGINT
    AS previous_hour_events
FROM timeline QUALIFY events >= 5 AND events * 60 > 3 * previous_hour_events
"""

TOP_PRODUCTS_DAILY = f"""
WITH sales AS (
    SELECT {utc_day("event_ts")} AS event_day, product_id, count(*) AS purchases,
           count(DISTINCT user_id) AS buyers, {REVENUE} AS purchase_revenue
    FROM stored_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT event_day,
       (row_number() OVER (PARTITION BY event_day ORDER BY purchases DESC, product_id))::INTEGER
           AS place,
       product_id, purchases, buyers, purchase_revenue
FROM sales QUALIFY place <= 10
"""

USER_SESSIONS = f"""
WITH marked AS (
    SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER visits) > 1800000000 AS opens
    FROM stored_events WHERE event_ts IS NOT NULL
    WINDOW visits AS (PARTITION BY user_id ORDER BY event_ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no
    FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases, {REVENUE} AS purchase_revenue
FROM numbered GROUP BY user_id, session_no
"""


def _next_funnel_step(prev_step: str, event_type: str) -> str:
    return f"""
    SELECT user_id, product_id, min(event_ts) AS reached_at
    FROM stored_events JOIN {prev_step} USING (user_id, product_id)
    WHERE event_type = '{event_type}' AND event_ts > {prev_step}.reached_at GROUP BY ALL"""


PURCHASE_FUNNEL = f"""
WITH viewers AS (
    SELECT user_id, product_id, min(event_ts) AS reached_at FROM stored_events
    WHERE event_type = 'view' AND product_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
), clickers AS ({_next_funnel_step("viewers", "click")}
), adders AS ({_next_funnel_step("clickers", "add_to_cart")}
), buyers AS ({_next_funnel_step("adders", "purchase")}
)
SELECT product_id, count(*) AS viewed, count(clickers.reached_at) AS clicked,
       count(adders.reached_at) AS carted, count(buyers.reached_at) AS purchased
FROM viewers
LEFT JOIN clickers USING (user_id, product_id)
LEFT JOIN adders USING (user_id, product_id)
LEFT JOIN buyers USING (user_id, product_id)
GROUP BY product_id
"""

CART_OUTCOMES = """
SELECT *, EXISTS (
    SELECT 1 FROM stored_events AS later
    WHERE later.event_type = 'purchase' AND later.user_id = cart.user_id
      AND later.product_id = cart.product_id
      AND epoch_us(later.event_ts) - epoch_us(cart_ts) BETWEEN 0 AND 86400000000) AS converted
FROM (
    SELECT user_id, product_id, event_ts AS cart_ts,
           max(amount) FILTER (NOT isnan(amount)) AS amount
    FROM stored_events
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY 1, 2, 3
) AS cart
"""

ABANDONED_CARTS = f"""
SELECT * EXCLUDE (converted) FROM ({CART_OUTCOMES})
WHERE NOT converted
  AND epoch_us(cart_ts) + 86400000000 <= (SELECT epoch_us(max(ingested_at)) FROM stored_events)
"""

BOUGHT_PRODUCTS = """
SELECT DISTINCT user_id, product_id FROM stored_events
WHERE event_type = 'purchase' AND product_id IS NOT NULL
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM ({BOUGHT_PRODUCTS})
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_buyers,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought AS a JOIN bought AS b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers HAVING count(*) >= 2
"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS near, unnest([product_b, product_a]) AS far
    FROM ({PRODUCTS_BOUGHT_TOGETHER}) WHERE 10 * both_buyers >= greatest(buyers_a, buyers_b)
), reachable(product_id, origin) AS (
    SELECT product_id, product_id FROM ({BOUGHT_PRODUCTS})
    UNION
    SELECT far, origin FROM reachable JOIN links ON near = product_id WHERE origin < far
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable GROUP BY product_id
"""

# One row per distinct product view, with the product the user navigated from, if any.
BROWSING_STEPS = """
SELECT CASE WHEN epoch_us(event_ts) - epoch_us(lag(event_ts) OVER trail) <= 1800000000
            THEN nullif(lag(product_id) OVER trail, product_id) END AS source,
       product_id AS target
FROM (SELECT DISTINCT user_id, event_ts, product_id FROM stored_events
      WHERE event_type = 'view' AND event_ts IS NOT NULL AND product_id IS NOT NULL)
WINDOW trail AS (PARTITION BY user_id ORDER BY event_ts, product_id)
"""
