"""DuckDB reference SQL for the ``engagement`` queries."""

from feedlens.queries.shared_sql import COUNTS, CTR, FEED_SLICES, LOG_CTES

WEEKLY_FEED_KPIS = f"""
WITH {LOG_CTES}
SELECT event_date, count(DISTINCT user_id) AS dau, {COUNTS}, {CTR} AS ctr
FROM feed WHERE event_date BETWEEN '2024-05-12' AND '2024-05-19' GROUP BY ALL ORDER BY event_date
"""

FEED_KPIS_BY_SLICE = f"""
WITH {LOG_CTES}
SELECT event_date, dimension, dimension_value, count(DISTINCT user_id) AS dau, {COUNTS}, {CTR} AS ctr
FROM {FEED_SLICES} GROUP BY ALL
"""

MESSENGER_KPIS = f"""
WITH {LOG_CTES}
SELECT event_date, count(receiver_id) AS messages, count(DISTINCT user_id) AS senders,
       count(DISTINCT receiver_id) AS receivers, messages / senders AS messages_per_sender
FROM messenger GROUP BY event_date
"""

TRAFFIC_BY_SOURCE = f"""
WITH {LOG_CTES}
SELECT log_name, event_date,
       nullif(count(DISTINCT user_id) FILTER (source = 'ads'), 0) AS ads,
       nullif(count(DISTINCT user_id) FILTER (source = 'organic'), 0) AS organic
FROM (SELECT 'feed' AS log_name, * FROM feed
      UNION ALL BY NAME SELECT 'messenger' AS log_name, * FROM messenger)
GROUP BY ALL
"""

PRODUCT_OVERLAP = f"""
WITH {LOG_CTES}
SELECT event_date, count(*) FILTER (writes IS NULL) AS feed_only,
       count(*) FILTER (reads IS NULL) AS messenger_only,
       count(*) FILTER (reads AND writes) AS both_products, both_products / count(*) AS both_share
FROM (SELECT DISTINCT event_date, user_id, true AS reads FROM feed)
FULL JOIN (SELECT DISTINCT event_date, user_id, true AS writes FROM messenger) USING (event_date, user_id)
GROUP BY event_date
"""

BOTH_PRODUCTS_DAU = f"""
WITH {LOG_CTES}
SELECT event_date, count(*) AS both_dau
FROM (SELECT event_date, user_id FROM feed INTERSECT SELECT event_date, user_id FROM messenger)
GROUP BY event_date
"""

_SENT = """count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM messenger WHERE receiver_id IS NOT NULL GROUP BY ALL"""

_RECEIVED = """(
    SELECT event_date, m.receiver_id AS user_id,
           count(*) AS messages_received, count(DISTINCT m.user_id) AS users_received
    FROM messenger m WHERE receiver_id IS NOT NULL GROUP BY event_date, receiver_id)"""

MESSAGE_ACTIVITY = f"""
WITH {LOG_CTES}
SELECT event_date, user_id,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
FROM (SELECT event_date, user_id, {_SENT}) FULL JOIN {_RECEIVED} USING (event_date, user_id)
"""

TWO_WAY_MESSAGE_ACTIVITY = f"""
WITH {LOG_CTES}
SELECT * FROM (SELECT event_date, user_id, os, gender, age, {_SENT})
JOIN {_RECEIVED} USING (event_date, user_id)
"""

DEGREE_DISTRIBUTION = """
SELECT direction, degree, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY direction) AS share
FROM (SELECT 'out' AS direction, count(DISTINCT receiver_id) AS degree
      FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY user_id
      UNION ALL
      SELECT 'in', count(DISTINCT user_id)
      FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY receiver_id)
GROUP BY direction, degree
"""

ENGAGEMENT_BY_MESSAGING = f"""
WITH {LOG_CTES},
sent AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, * FROM messenger
    WHERE receiver_id IS NOT NULL)
SELECT week_start,
       CASE WHEN sends AND receives THEN 'sends_and_receives' WHEN sends THEN 'sends_only'
            WHEN receives THEN 'receives_only' ELSE 'none' END AS segment,
       count(DISTINCT user_id) AS users, {COUNTS}, views / users AS views_per_user, {CTR} AS ctr
FROM (SELECT date_trunc('week', event_date)::DATE AS week_start, * FROM feed)
LEFT JOIN (SELECT DISTINCT week_start, user_id, true AS sends FROM sent) USING (week_start, user_id)
LEFT JOIN (SELECT DISTINCT week_start, receiver_id AS user_id, true AS receives FROM sent)
    USING (week_start, user_id)
GROUP BY week_start, segment
"""

MEAN_POST_CTR = f"""
WITH {LOG_CTES}
SELECT event_date, count(*) AS posts, count(ctr) AS viewed_posts, avg(ctr) AS mean_post_ctr,
       sum(likes) / nullif(sum(views), 0) AS pooled_ctr
FROM (SELECT event_date, post_id, {COUNTS}, {CTR} AS ctr FROM feed WHERE post_id IS NOT NULL GROUP BY ALL)
GROUP BY event_date
"""
