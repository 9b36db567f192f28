"""DuckDB reference SQL for the queries in ``planning`` that involve no randomness or search."""

from feedlens.queries.shared_sql import COUNTS, LOG_CTES, normal_tail_sql


def _build_user_ctes(predicate: str) -> str:
    return f"""{LOG_CTES},
users AS (
    SELECT user_id, {COUNTS} FROM feed
    WHERE event_date BETWEEN '2024-03-22' AND '2024-03-28' AND {predicate} GROUP BY user_id)"""


VIEWS_DISTRIBUTION_SQL = f"""
WITH {_build_user_ctes("true")}
SELECT views, count(*) AS users, count(*) / (SELECT count(*) FROM users) AS p,
       (SELECT count(*) // 2 FROM users) AS group_size
FROM users GROUP BY views ORDER BY views
"""

CTR_DISTRIBUTION_SQL = f"""
WITH {_build_user_ctes("true")}
SELECT ctr_percent, ctr_percent / 100 AS ctr, count(*) AS users, count(*) / sum(count(*)) OVER () AS p
FROM (SELECT 100 * likes // views AS ctr_percent FROM users WHERE views > 0) GROUP BY ctr_percent
"""

# Enumerate the uplift as 20 equally likely outcomes: two add no views, nine add one and nine add two.
_MOMENTS_CTES = f"""{_build_user_ctes("exp_group IS NOT NULL")},
outcomes AS (
    SELECT views, views + (views >= 50)::INT * unnest({[0] * 2 + [1] * 9 + [2] * 9}) AS lifted FROM users),
rates AS (SELECT least(100 * likes // views, 100) / 100 AS rate FROM users WHERE views > 0),
moments AS (
    SELECT (SELECT count(*) FROM users) AS users,
           v1 * c1 AS control_mean, v1 * (c1 - c2) + v2 * c2 - pow(v1 * c1, 2) AS control_var,
           w1 * c1 AS test_mean, w1 * (c1 - c2) + w2 * c2 - pow(w1 * c1, 2) AS test_var
    FROM (SELECT avg(views) AS v1, avg(pow(views, 2)) AS v2, avg(lifted) AS w1, avg(pow(lifted, 2)) AS w2,
                 (SELECT avg(rate) FROM rates) AS c1, (SELECT avg(rate * rate) FROM rates) AS c2
          FROM outcomes))"""

EXPECTED_VIEWS_SQL = f"""
WITH {_MOMENTS_CTES}
SELECT views, count(*) FILTER (arm = 'control') / (SELECT count(*) FROM outcomes) AS control_share,
       count(*) FILTER (arm = 'test') / (SELECT count(*) FROM outcomes) AS test_share
FROM (SELECT 'control' AS arm, views FROM outcomes UNION ALL SELECT 'test', lifted FROM outcomes)
GROUP BY views
"""

_NONCENTRALITY = "(test_mean - control_mean) * sqrt(nullif(group_size, 0) / nullif(control_var + test_var, 0))"
_Z_CRITICAL = "1.959963984540054::DOUBLE"
_POWER = f"abs((shift > {_Z_CRITICAL})::INT - {normal_tail_sql(f'abs({_Z_CRITICAL} - shift)')}) + {normal_tail_sql(f'{_Z_CRITICAL} + shift')}"

EVEN_SPLIT_POWER_SQL = f"""
WITH {_MOMENTS_CTES}
SELECT users, group_size, control_mean, control_var, test_mean, test_var, {_POWER} AS power
FROM (SELECT *, users // 2 AS group_size, {_NONCENTRALITY} AS shift FROM moments)
"""

POWER_CURVE_SQL = f"""
WITH {_MOMENTS_CTES}
SELECT group_size, {_POWER} AS power
FROM (SELECT *, {_NONCENTRALITY} AS shift FROM (SELECT *, 1000 << unnest(range(21)) AS group_size FROM moments))
"""
