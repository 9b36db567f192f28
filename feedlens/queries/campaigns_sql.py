"""DuckDB reference SQL for the ``campaigns`` queries that do not use a seasonal model."""

from feedlens.queries.forecasting_sql import DAILY_SLICE_CTES, build_slice_calendar_sql
from feedlens.queries.shared_sql import LIKES, LOG_CTES, VIEWS, dates, normal_tail_sql


def _local_level(keys: str) -> str:
    """Build the ``model`` CTE: a Kalman filter over the 11 days before ``start_date`` in each ``series``."""
    return f"""
filtered AS (
    SELECT {keys}, list(value ORDER BY event_date) AS y, var_samp(value) AS r, 1 AS step,
           first(value ORDER BY event_date) AS level, var_samp(value) AS p
    FROM series WHERE event_date < start_date GROUP BY {keys}
    UNION ALL
    SELECT {keys}, y, r, step + 1, level + gain * (y[step + 1] - level), (p + r / 10000) * (1 - gain)
    FROM (SELECT *, if(r = 0, 0, (p + r / 10000) / (p + r / 10000 + r)) AS gain FROM filtered WHERE step < 11)),
model AS (FROM filtered WHERE step = 11)"""


DAILY_EFFECTS = f"""
WITH RECURSIVE {DAILY_SLICE_CTES},
series AS (
    SELECT campaign_id, start_date, event_date, unnest(['dau', 'posts', 'views', 'likes']) AS metric,
           coalesce(unnest([dau, posts, views, likes]), 0)::DOUBLE AS value
    FROM (SELECT *, {dates("start_date - 11", "end_date")} AS event_date FROM campaigns
          WHERE end_date <= (SELECT max(event_date) FROM feed))
    LEFT JOIN (FROM days WHERE dimension = 'all') USING (event_date)),
{_local_level("campaign_id, metric")}
SELECT campaign_id, metric, event_date, value AS actual, level AS predicted,
       level - margin AS lower, level + margin AS upper, value - level AS effect,
       sum(value - level) OVER (PARTITION BY campaign_id, metric ORDER BY event_date) AS cumulative_effect
FROM (SELECT *, 1.96 * sqrt(p + (event_date - start_date + 1) * r / 10000 + r) AS margin
      FROM series JOIN model USING (campaign_id, metric) WHERE event_date >= start_date)
"""

EFFECT_BY_SLICE = f"""
WITH RECURSIVE {DAILY_SLICE_CTES},
series AS (
    SELECT dimension, dimension_value, event_date, DATE '2024-04-12' AS start_date,
           unnest(['dau', 'views', 'likes']) AS metric, coalesce(unnest([dau, views, likes]), 0)::DOUBLE AS value
    FROM {build_slice_calendar_sql("'2024-04-01'", "'2024-04-18'")}),
{_local_level("dimension, dimension_value, metric")}
SELECT *, actual / nullif(predicted, 0) - 1 AS rel_effect,
       {normal_tail_sql("abs(actual - predicted) / nullif(std_error, 0)")} AS p_value
FROM (SELECT dimension, dimension_value, metric, sum(value) AS actual, 7 * level AS predicted,
             sqrt(49 * p + 140 * r / 10000 + 7 * r) AS std_error
      FROM series JOIN model USING (dimension, dimension_value, metric)
      WHERE event_date >= start_date GROUP BY ALL)
"""

FLASHMOB_WINNERS = f"""
WITH {LOG_CTES}
SELECT campaign_id, row_number() OVER (PARTITION BY campaign_id ORDER BY likes DESC, post_id)::INT AS place,
       post_id, likes, views, likers
FROM (SELECT campaign_id, post_id, {LIKES} AS likes, {VIEWS} AS views,
             count(DISTINCT user_id) FILTER (action = 'like') AS likers
      FROM (SELECT *, min(event_date) OVER (PARTITION BY post_id) AS born FROM feed WHERE post_id IS NOT NULL)
      JOIN campaigns ON kind = 'flashmob' AND born >= start_date AND event_date <= end_date
      GROUP BY ALL)
WHERE likes > 0 QUALIFY place <= 3
"""

COHORT_ACTIVITY = f"""
WITH {LOG_CTES},
visits AS (
    SELECT user_id, event_date, bool_or(source = 'ads') AS paid, {VIEWS} AS views, {LIKES} AS likes
    FROM feed GROUP BY ALL),
members AS (
    SELECT campaign_id, user_id, if(paid AND event_date >= start_date, 'campaign', 'other') AS cohort,
           {dates("end_date + 1", "SELECT max(event_date) FROM feed")} AS day
    FROM (FROM visits QUALIFY event_date = min(event_date) OVER (PARTITION BY user_id))
    JOIN campaigns ON kind = 'ads' AND event_date <= end_date)
SELECT campaign_id, cohort, day AS event_date, count(*) AS cohort_users, count(views) AS active_users,
       count(views) / count(*) AS active_share,
       coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(likes), 0)::BIGINT AS likes
FROM members LEFT JOIN visits ON visits.user_id = members.user_id AND visits.event_date = day
GROUP BY campaign_id, cohort, day
"""
