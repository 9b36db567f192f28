"""DuckDB reference SQL for the queries in ``forecasting`` that do not fit a model."""

from feedlens.queries.shared_sql import COUNTS, CTR, FEED_SLICES, LOG_CTES, dates

DAILY_SLICE_CTES = f"""{LOG_CTES},
days AS (
    SELECT dimension, dimension_value, event_date, count(DISTINCT user_id) AS dau,
           count(DISTINCT post_id) AS posts, {COUNTS}
    FROM {FEED_SLICES} GROUP BY ALL)"""

_DAILY_SLICE_KEYS = "dimension, dimension_value, event_date"


def build_slice_calendar_sql(start_expr: str, end_expr: str) -> str:
    """Build a date spine for each slice, left-joined to the daily metrics from ``DAILY_SLICE_CTES``."""
    return f"""(
        SELECT dimension, dimension_value, {dates(start_expr, end_expr)} AS event_date
        FROM days GROUP BY dimension, dimension_value) calendar LEFT JOIN days USING ({_DAILY_SLICE_KEYS})"""


METRIC_SERIES_SQL = f"""
WITH {DAILY_SLICE_CTES},
post_ctrs AS (
    SELECT {_DAILY_SLICE_KEYS}, avg(ctr) AS post_ctr
    FROM (SELECT {_DAILY_SLICE_KEYS}, post_id, {CTR} AS ctr FROM {FEED_SLICES} WHERE post_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT dimension, dimension_value, unnest(['dau', 'posts', 'views', 'likes', 'post_ctr']) AS metric, event_date,
       unnest([coalesce(dau, 0), coalesce(posts, 0), coalesce(views, 0), coalesce(likes, 0), post_ctr]) AS value,
       dau IS NULL AS is_gap
FROM {build_slice_calendar_sql("min(event_date)", "max(event_date)")} LEFT JOIN post_ctrs USING ({_DAILY_SLICE_KEYS})
"""

SERIES_COVERAGE_SQL = f"""
WITH {DAILY_SLICE_CTES}
SELECT dimension, dimension_value, min(event_date) AS first_date, max(event_date) AS last_date,
       count(dau)::INT AS active_days, (count(*) - count(dau))::INT AS missing_days,
       max(event_date - last_active)::INT AS longest_gap, greatest(count(*) - 34, 0)::INT AS backtest_folds
FROM (SELECT *, max(event_date) FILTER (dau > 0)
                OVER (PARTITION BY dimension, dimension_value ORDER BY event_date) AS last_active
      FROM {build_slice_calendar_sql("min(event_date)", "max(event_date)")})
GROUP BY ALL
"""

_LAST_DATE = "(SELECT max(event_date) FROM feed)"
_FROM_ACTIVE_CAMPAIGNS = (
    "FROM campaigns WHERE calendar.event_date BETWEEN start_date AND end_date"
)

REGRESSOR_FRAME_SQL = f"""
WITH {DAILY_SLICE_CTES}
SELECT {_DAILY_SLICE_KEYS}, event_date > {_LAST_DATE} AS is_future,
       if(event_date > {_LAST_DATE}, NULL, coalesce(dau, 0)) AS dau,
       EXISTS ({_FROM_ACTIVE_CAMPAIGNS} AND kind = 'flashmob')::INT AS flashmob,
       EXISTS ({_FROM_ACTIVE_CAMPAIGNS} AND kind = 'ads')::INT AS ads
FROM {build_slice_calendar_sql("min(event_date)", f"{_LAST_DATE} + 28")}
"""

NAIVE_FORECAST_SCORES_SQL = f"""
WITH {DAILY_SLICE_CTES},
folds AS (
    SELECT dimension, dimension_value, list(coalesce(dau, 0) ORDER BY event_date) AS y,
           unnest(range(7, 52)) AS k
    FROM {build_slice_calendar_sql("'2024-03-02'", "'2024-05-19'")}
    GROUP BY dimension, dimension_value HAVING count(dau) > 0),
scales AS (
    SELECT dimension, dimension_value, avg(pow(y[i + 1] - y[i], 2)) AS scale
    FROM (SELECT *, unnest(range(1, k)) AS i FROM folds) GROUP BY ALL),
predictions AS (
    SELECT dimension, dimension_value, y[k + h] AS actual, unnest(['last_value', 'last_week']) AS model,
           unnest([y[k], y[k - 6 + (h - 1) % 7]]) AS guess
    FROM (SELECT *, unnest(range(1, 29)) AS h FROM folds))
SELECT dimension, dimension_value, model, avg(2 * e / nullif(actual + guess, 0)) AS smape,
       sum(e) / nullif(sum(actual), 0) AS wmape, avg(e / nullif(actual, 0)) AS mape,
       avg(e * e) AS mse, avg(e) AS mae, sqrt(avg(e * e / nullif(scale, 0))) AS rmsse
FROM (SELECT *, abs(actual - guess) AS e FROM predictions) JOIN scales USING (dimension, dimension_value)
GROUP BY ALL
"""
