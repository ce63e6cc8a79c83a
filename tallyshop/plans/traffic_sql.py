"""DuckDB reference queries for the web traffic jobs."""

from tallyshop.plans.modelling_sql import SALES

IS_REGISTERED_USER = "((user_id IN (SELECT id FROM shop_users)) IS TRUE)"

TAG_EVENT_USERS = """
SELECT web_events.*, coalesce(user_type, 'anonymous') AS user_type
FROM web_events
LEFT JOIN (SELECT id AS user_id, 'registered' AS user_type FROM shop_users) USING (user_id)
"""

SESSION_FUNNEL = f"""
WITH journeys AS (
    SELECT date_trunc('month', min(created_at))::DATE AS session_month,
           if(bool_or({IS_REGISTERED_USER}), 'registered', 'anonymous') AS user_type,
           coalesce(first(traffic_source ORDER BY created_at, id), 'Unknown') AS traffic_source,
           string_agg(
               MAP {{'product': 'v', 'cart': 'c', 'purchase': 'p'}}[lower(event_type)], ''
               ORDER BY created_at, id
           ) AS steps
    FROM web_events WHERE session_id IS NOT NULL AND created_at IS NOT NULL GROUP BY session_id
)
SELECT session_month, user_type, traffic_source, count(*) AS sessions,
       count(*) FILTER (steps LIKE '%v%') AS viewed, count(*) FILTER (steps LIKE '%v%c%') AS carted,
       count(*) FILTER (steps LIKE '%v%c%p%') AS purchased, purchased / sessions AS conversion_rate
FROM journeys GROUP BY session_month, user_type, traffic_source
"""

ANONYMOUS_EVENT_CAUSES = f"""
WITH member_devices AS (
    SELECT device_id, min(shop_users.created_at) AS signed_up_at, true AS has_members
    FROM web_events JOIN shop_users ON shop_users.id = user_id GROUP BY device_id
)
SELECT date_trunc('month', created_at)::DATE AS event_month,
       CASE WHEN user_id IS NOT NULL THEN 'unknown_account'
            WHEN device_id IS NULL THEN 'no_device'
            WHEN has_members IS NULL THEN 'never_registered'
            WHEN created_at < signed_up_at THEN 'pre_signup'
            ELSE 'logged_out' END AS cause,
       count(*) AS n_events, count(DISTINCT device_id) AS devices
FROM web_events LEFT JOIN member_devices USING (device_id) WHERE NOT {IS_REGISTERED_USER} GROUP BY ALL
"""

BOT_DEVICES = """
WITH bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY device_id ORDER BY epoch_us(created_at) RANGE 59999999 PRECEDING
    ) AS burst
    FROM (SELECT DISTINCT * FROM web_events) WHERE device_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT device_id, max(burst) AS peak_events,
       first(created_at ORDER BY burst DESC, created_at) AS peak_at,
       count(*) AS n_events, count(user_id) AS logged_in_events
FROM bursts GROUP BY device_id HAVING peak_events >= 20
"""

ORDER_ATTRIBUTION = f"""
WITH {SALES},
placed AS (
    SELECT order_id, user_id, order_created_at, sum(amount)::DOUBLE AS revenue
    FROM sales GROUP BY ALL
)
SELECT order_id, placed.user_id, revenue, id AS event_id, created_at AS event_at, traffic_source
FROM placed
LEFT JOIN web_events ON web_events.user_id = placed.user_id AND traffic_source IS NOT NULL
      AND created_at BETWEEN order_created_at - INTERVAL 720 HOUR AND order_created_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, id DESC) = 1
"""

IDENTITY_STITCHING = f"""
WITH RECURSIVE
logins AS (SELECT DISTINCT device_id, user_id FROM web_events WHERE {IS_REGISTERED_USER}),
reached(device_id, origin) AS (
    SELECT device_id, device_id FROM web_events WHERE device_id IS NOT NULL
    UNION
    SELECT far.device_id, origin
    FROM reached JOIN logins near USING (device_id) JOIN logins far USING (user_id)
    WHERE origin < far.device_id
),
members AS (SELECT device_id, min(origin) AS group_id FROM reached GROUP BY device_id),
described AS (
    SELECT group_id, count(DISTINCT device_id) AS group_devices,
           count(DISTINCT user_id) AS group_users, min(user_id) AS first_user_id
    FROM members LEFT JOIN logins USING (device_id) GROUP BY group_id
)
SELECT * FROM members JOIN described USING (group_id)
"""
