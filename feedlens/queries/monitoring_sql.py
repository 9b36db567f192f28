"""DuckDB reference SQL for the queries in ``monitoring``."""

from feedlens.queries.shared_sql import COUNTS, CTR, LOG_CTES, round_half_even_sql

_METRICS = ["feed_users", "messenger_users", "views", "likes", "messages", "ctr"]
_MINUTE = "date_trunc('minute', time)"
_QUARTER_HOUR = "time_bucket(INTERVAL 15 MINUTE, time)"
_OS_METRIC_GRID = f"(SELECT os, unnest({_METRICS}) AS metric FROM (VALUES ('iOS'), ('Android')) platforms(os))"

IS_ALERT = "abs(current_mean - past_mean) > current_std + 1e-9"


def _format_number_sql(column: str) -> str:
    return f"regexp_replace(printf('%.6f', {column}), '\\.?0+$', '')"


ALERT_MESSAGE = f"""printf('Alert: %s on %s is %s, against %s a day earlier%s',
    metric, os, {_format_number_sql("current_value")}, {_format_number_sql("past_value")},
    coalesce(printf(' (%+d%%)', round(100 * (current_value - past_value) / nullif(past_value, 0))::BIGINT), ''))"""


def build_window_ctes(time_expr: str = _MINUTE) -> str:
    """Build the ``points``, ``windows`` and ``pairs`` CTEs, aggregating events into points by ``time_expr``."""
    return f"""{LOG_CTES},
points AS (
    SELECT {time_expr} AS time, coalesce(os, 'unknown') AS os,
           count(DISTINCT user_id) FILTER (in_feed) AS feed_users,
           count(DISTINCT user_id) FILTER (in_feed IS NULL) AS messenger_users,
           {COUNTS}, count(receiver_id) AS messages, {CTR} AS ctr
    FROM (SELECT *, true AS in_feed FROM feed UNION ALL BY NAME FROM messenger) GROUP BY 1, 2),
windows AS (
    SELECT {_QUARTER_HOUR} AS window_start, os, metric, count(value)::INT AS points, avg(value) AS mean_value,
           stddev_samp(value) AS std_value,
           if(metric = 'ctr', sum(likes) / nullif(sum(views), 0), sum(value)) AS window_value,
           if(metric = 'ctr', {round_half_even_sql("sum(likes)", "sum(views)", 3)}, sum(value)) AS shown_value
    FROM (SELECT *, unnest({_METRICS}) AS metric, unnest([{", ".join(_METRICS)}]) AS value FROM points)
    WHERE os IN ('iOS', 'Android') GROUP BY 1, 2, 3),
pairs AS (
    SELECT window_start, os, metric, today.points,
           today.mean_value AS current_mean, today.std_value AS current_std, today.shown_value AS current_value,
           past.mean_value AS past_mean, past.std_value AS past_std, past.shown_value AS past_value
    FROM windows today
    FULL JOIN (SELECT * REPLACE (window_start + INTERVAL 1 DAY AS window_start) FROM windows) past
        USING (window_start, os, metric))"""


MONITOR_POINTS_SQL = f"WITH {build_window_ctes()} SELECT time AS minute_start, * EXCLUDE time FROM points"

DAY_OVER_DAY_SQL = f"""
WITH {build_window_ctes(_QUARTER_HOUR)}
SELECT window_start, os, metric, current_mean AS current_value, past_mean AS past_value,
       current_mean / nullif(past_mean, 0) - 1 AS rel_change
FROM pairs WHERE points IS NOT NULL
"""

ALERT_CHECK_SQL = f"""
WITH {build_window_ctes("time")}
SELECT *, if(is_alert, {ALERT_MESSAGE}, NULL) AS message
FROM (
    SELECT os, metric, current_mean, current_std, past_mean, coalesce({IS_ALERT}, false) AS is_alert,
           coalesce(current_value, if(metric = 'ctr', NULL, 0)) AS current_value,
           coalesce(past_value, if(metric = 'ctr', NULL, 0)) AS past_value
    FROM {_OS_METRIC_GRID}
    LEFT JOIN (FROM pairs WHERE window_start = '2024-05-19 17:45:00') USING (os, metric))
"""

ALERT_HISTORY_SQL = f"""
WITH {build_window_ctes()}
SELECT window_start, os, metric, points, current_mean, current_std, past_mean, {IS_ALERT} AS is_alert
FROM pairs WHERE points > 1 AND past_mean IS NOT NULL
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {build_window_ctes()}
SELECT os, metric, band, alpha, count(fires) AS tested, count(*) FILTER (fires) AS alerts,
       avg(fires::INT) AS alert_rate
FROM (
    SELECT *, abs(current_mean - past_mean) > alpha * if(band = 'current', current_std, past_std) + 1e-9 AS fires
    FROM (SELECT *, unnest([1, 2, 3]) AS alpha
          FROM (SELECT *, unnest(['current', 'previous']) AS band FROM {_OS_METRIC_GRID}))
    LEFT JOIN pairs USING (os, metric))
GROUP BY ALL
"""
