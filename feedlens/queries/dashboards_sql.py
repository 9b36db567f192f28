"""DuckDB reference SQL for the exact (non-approximate) ``dashboards`` queries."""

from feedlens.queries.shared_sql import (
    AUDIENCE_SLICES,
    COUNTS,
    CTR,
    FEED_SLICES,
    LOG_CTES,
    dates,
)

ROLLING_ACTIVE_USERS = f"""
WITH {LOG_CTES}
SELECT day AS event_date, count(DISTINCT user_id) FILTER (visit = day) AS dau,
       count(DISTINCT user_id) FILTER (visit > day - 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM (SELECT {dates("min(event_date)", "max(event_date)")} AS day FROM feed)
LEFT JOIN (SELECT DISTINCT event_date AS visit, user_id FROM feed) ON visit BETWEEN day - 29 AND day
GROUP BY day
"""

_MONTH_FILTER = "event_date BETWEEN '2024-04-20' AND '2024-05-19'"

AUDIENCE_PROFILE = f"""
WITH {LOG_CTES}
SELECT dimension, dimension_value, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM feed WHERE {_MONTH_FILTER}) AS share
FROM {AUDIENCE_SLICES} WHERE {_MONTH_FILTER} GROUP BY dimension, dimension_value
"""

INTRADAY_COMPARISON = f"""
WITH {LOG_CTES},
slots AS (
    UNPIVOT (
        SELECT time_bucket(INTERVAL 15 MINUTE, time) AS start, count(DISTINCT user_id) AS users,
               count(DISTINCT user_id) FILTER (source = 'ads') AS ads_users,
               count(DISTINCT user_id) FILTER (source = 'organic') AS organic_users, {COUNTS}
        FROM feed GROUP BY ALL)
    ON COLUMNS(* EXCLUDE start))
SELECT slot_start, metric,
       coalesce(max(value) FILTER (start = slot_start), 0) AS today,
       coalesce(max(value) FILTER (start = slot_start - INTERVAL 1 DAY), 0) AS day_ago,
       coalesce(max(value) FILTER (start = slot_start - INTERVAL 7 DAY), 0) AS week_ago
FROM (SELECT range AS slot_start,
             unnest(['users', 'ads_users', 'organic_users', 'views', 'likes']) AS metric
      FROM range(TIMESTAMP '2024-05-19', TIMESTAMP '2024-05-20', INTERVAL 15 MINUTE))
LEFT JOIN slots ON name = metric AND start::TIME = slot_start::TIME
GROUP BY ALL
"""

TOP_POSTS = f"""
WITH {LOG_CTES}
SELECT dimension, dimension_value,
       row_number() OVER (PARTITION BY dimension, dimension_value ORDER BY views DESC, post_id)::INT AS place,
       post_id, views, likes, viewers, ctr
FROM (SELECT dimension, dimension_value, post_id, {COUNTS}, {CTR} AS ctr,
             count(DISTINCT user_id) FILTER (action = 'view') AS viewers
      FROM {FEED_SLICES}
      WHERE post_id IS NOT NULL AND event_date BETWEEN '2024-05-13' AND '2024-05-19' GROUP BY ALL)
WHERE views > 0 QUALIFY place <= 10
"""

USERS_ONLINE = f"""
WITH {LOG_CTES}
SELECT *, row_number() OVER (PARTITION BY tick::DATE ORDER BY users DESC, tick) = 1 AS is_daily_peak
FROM (
    SELECT tick, count(DISTINCT user_id) AS users
    FROM (SELECT time_bucket(INTERVAL 5 MINUTE, time) + to_minutes(unnest([5, 10, 15])) AS tick, user_id
          FROM feed)
    GROUP BY tick)
"""

USERS_ONLINE_NOW = f"""
WITH {LOG_CTES}
SELECT dimension, dimension_value, count(DISTINCT user_id) AS users
FROM {FEED_SLICES} WHERE time >= '2024-05-19 17:45:00' AND time < '2024-05-19 18:00:00' GROUP BY ALL
"""

RETENTION_BY_SOURCE = f"""
WITH {LOG_CTES},
users AS (
    SELECT user_id, cohort_date, if(origin IN ('ads', 'organic'), origin, 'other') AS source
    FROM (SELECT user_id, min(event_date) AS cohort_date,
                 first(source ORDER BY time, source) FILTER (source IS NOT NULL) AS origin
          FROM feed GROUP BY user_id))
SELECT cohort_date, source, (event_date - cohort_date)::INT AS day_number, count(*) AS cohort_users,
       count(active) AS retained_users, count(active) / count(*) AS retention
FROM (SELECT *, {dates("cohort_date", "SELECT max(event_date) FROM feed")} AS event_date FROM users)
LEFT JOIN (SELECT DISTINCT user_id, event_date, true AS active FROM feed) USING (user_id, event_date)
GROUP BY ALL
"""

WEEKLY_AUDIENCE_FLOWS = f"""
WITH {LOG_CTES},
events AS (
    SELECT *, date_trunc('week', time)::DATE AS week
    FROM (SELECT 'feed' AS log_name, * FROM feed UNION ALL BY NAME SELECT 'messenger' AS log_name, * FROM messenger)),
users AS (
    SELECT log_name, user_id, list(DISTINCT week) AS weeks,
           first(source ORDER BY time, source) FILTER (source IS NOT NULL) AS origin
    FROM events GROUP BY ALL),
calendar AS (
    SELECT log_name, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
    FROM events GROUP BY log_name)
SELECT log_name, if(origin IN ('ads', 'organic'), origin, 'other') AS source, week_start,
       count(*) FILTER (here) AS active_users,
       count(*) FILTER (week_start = list_min(weeks)) AS new_users,
       count(*) FILTER (here AND was_here) AS retained_users,
       active_users - new_users - retained_users AS returned_users,
       count(*) FILTER (NOT here) AS lost_users,
       lost_users / nullif(count(*) FILTER (was_here), 0) AS churn_rate
FROM (SELECT *, week_start IN weeks AS here, week_start - 7 IN weeks AS was_here
      FROM users JOIN calendar USING (log_name))
WHERE here OR was_here GROUP BY 1, 2, 3
"""

DRILL_DOWN = f"""
WITH {LOG_CTES}
SELECT dimension, dimension_value, users, earlier / 7 AS baseline_users, users - earlier / 7 AS change,
       users * 7 / nullif(earlier, 0) - 1 AS rel_change,
       row_number() OVER (PARTITION BY dimension ORDER BY 7 * users - earlier, dimension_value)::INT AS place
FROM (SELECT dimension, dimension_value,
             count(DISTINCT user_id) FILTER (event_date = '2024-05-07') AS users,
             count(DISTINCT (user_id, event_date)) FILTER (event_date < '2024-05-07') AS earlier
      FROM {AUDIENCE_SLICES} WHERE event_date BETWEEN '2024-04-30' AND '2024-05-07' GROUP BY ALL)
"""
