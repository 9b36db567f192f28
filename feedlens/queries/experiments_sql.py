"""DuckDB reference SQL for the deterministic queries in ``experiments``."""

from feedlens.queries.shared_sql import (
    COUNTS,
    CTR,
    LOG_CTES,
    mann_whitney,
    normal_tail_sql,
    unpivot_dimensions_sql,
    welch_test_sql,
)

# The five primes of the XXH64 specification.
_P1 = 11400714785074694791
_P2 = 14029467366897019727
_P3 = 1609587929392839161
_P4 = 9650029242287828579
_P5 = 2870177450012600261
_UINT64_MODULUS = f"{2**64}::UHUGEINT"

# Steps of XXH64 (seed 0) for a single 8-byte value h.
_HASH_STEPS = (
    f"h * {_P2}::UHUGEINT",
    "h << 31 | (h >> 33)",
    f"h * {_P1}::UHUGEINT",
    f"xor(h, {_P5 + 8}::UHUGEINT)",
    "h << 27 | (h >> 37)",
    f"h * {_P1}::UHUGEINT + {_P4}::UHUGEINT",
    f"xor(h, h >> 33) * {_P2}::UHUGEINT",
    f"xor(h, h >> 29) * {_P3}::UHUGEINT",
    "xor(h, h >> 32)",
)


def _hash_sql(table: str) -> str:
    query = f"SELECT *, (user_id::HUGEINT + {2**64})::UHUGEINT % {_UINT64_MODULUS} AS h FROM {table}"
    for step in _HASH_STEPS:
        query = f"SELECT * REPLACE (({step}) % {_UINT64_MODULUS} AS h) FROM ({query})"
    return f"({query})"


def _units_ctes(experiments_table: str = "experiments") -> str:
    return f"""{LOG_CTES},
listed AS (FROM {experiments_table}),
arms AS (
    SELECT *, 'control' AS arm, control_group AS exp_group FROM listed
    UNION ALL SELECT *, 'test', test_group FROM listed),
enrolled AS (FROM arms JOIN feed USING (exp_group) WHERE event_date BETWEEN start_date AND end_date),
units AS (
    SELECT *, (likes + 5 * group_ctr) / (views + 5) AS smoothed_ctr,
           likes - control_ctr * views AS linear_likes
    FROM (
        SELECT *, sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS group_ctr,
               sum(likes) FILTER (arm = 'control') OVER whole
                   / nullif(sum(views) FILTER (arm = 'control') OVER whole, 0) AS control_ctr
        FROM (SELECT experiment_id, arm, exp_group, user_id, {COUNTS}, {CTR} AS ctr
              FROM enrolled GROUP BY ALL)
        WINDOW own AS (PARTITION BY experiment_id, arm), whole AS (PARTITION BY experiment_id))),
members AS (SELECT DISTINCT * EXCLUDE arm FROM units),
buckets AS (
    SELECT experiment_id, arm, exp_group, (h % 50)::INT AS bucket, count(*) AS users,
           sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
           sum(likes) / nullif(sum(views), 0) AS x
    FROM {_hash_sql("units")} GROUP BY ALL)"""


def _ranking_experiments_sql(*group_pairs: tuple[int, int]) -> str:
    rows = ", ".join(
        f"({experiment_id}, {control}, {test})"
        for experiment_id, (control, test) in enumerate(group_pairs)
    )
    return f"""(
        SELECT *, DATE '2024-03-29' AS start_date, DATE '2024-04-04' AS end_date
        FROM (VALUES {rows}) pairs(experiment_id, control_group, test_group))"""


def _unpivot_metrics_sql(*metrics: str, table: str = "units") -> str:
    selects = [
        f"SELECT *, '{metric}' AS metric, {metric}::DOUBLE AS x FROM {table}"
        for metric in metrics
    ]
    return f"({' UNION ALL '.join(selects)})"


_ID = "experiment_id"
_ARM_SIZES = """count(*) FILTER (arm = 'control') AS control_users,
    count(*) FILTER (arm = 'test') AS test_users"""
_ARM_CTRS = """sum(likes) FILTER (arm = 'control') / nullif(sum(views) FILTER (arm = 'control'), 0) AS control_ctr,
    sum(likes) FILTER (arm = 'test') / nullif(sum(views) FILTER (arm = 'test'), 0) AS test_ctr"""
_ARM_TOTALS = f"""(
    SELECT experiment_id, {_ARM_SIZES}, {_ARM_CTRS}
    FROM listed LEFT JOIN units USING (experiment_id) GROUP BY experiment_id)"""

_FIVE_TESTS = f"""
SELECT totals.*, raw.p AS ttest, ranks.p AS mann, smoothed.p AS smoothed_ttest,
       bucketed.p AS buc_ttest, bucket_ranks.p AS buc_mann
FROM {_ARM_TOTALS} totals
LEFT JOIN {welch_test_sql(_unpivot_metrics_sql("ctr"), _ID)} raw USING (experiment_id)
LEFT JOIN {mann_whitney(_unpivot_metrics_sql("ctr"), _ID)} ranks USING (experiment_id)
LEFT JOIN {welch_test_sql(_unpivot_metrics_sql("smoothed_ctr"), _ID)} smoothed USING (experiment_id)
LEFT JOIN {welch_test_sql("buckets", _ID)} bucketed USING (experiment_id)
LEFT JOIN {mann_whitney("buckets", _ID)} bucket_ranks USING (experiment_id)
"""

CTR_TEST_COMPARISON = f"WITH {_units_ctes()} {_FIVE_TESTS}"

RANKING_TEST = f"WITH {_units_ctes(_ranking_experiments_sql((1, 2)))} SELECT * EXCLUDE experiment_id FROM ({_FIVE_TESTS})"

LINEARIZED_TESTS = f"""
WITH {_units_ctes(_ranking_experiments_sql((0, 3), (1, 2)))}
SELECT control_group, test_group, control_users, test_users, control_ctr,
       raw.t AS ctr_t, raw.p AS ctr_p, linear.t AS linear_t, linear.p AS linear_p
FROM listed JOIN {_ARM_TOTALS} USING (experiment_id)
LEFT JOIN {welch_test_sql(_unpivot_metrics_sql("ctr"), _ID)} raw USING (experiment_id)
LEFT JOIN {welch_test_sql(_unpivot_metrics_sql("linear_likes"), _ID)} linear USING (experiment_id)
"""

CTR_SCORECARD_SQL = f"""
WITH {_units_ctes()}
SELECT totals.*, t, p FROM {_ARM_TOTALS} totals JOIN {welch_test_sql(_unpivot_metrics_sql("ctr"), _ID)} USING (experiment_id)
"""

EXPERIMENT_UNITS_SQL = f"WITH {_units_ctes()} SELECT experiment_id, exp_group, user_id, views, likes, ctr FROM members"

SMOOTHED_CTR_SQL = f"""
WITH {_units_ctes()} SELECT experiment_id, exp_group, user_id, ctr, group_ctr, smoothed_ctr FROM members
"""

LINEARIZED_LIKES_SQL = f"""
WITH {_units_ctes()}
SELECT experiment_id, exp_group, user_id, views, likes, control_ctr, linear_likes FROM members
"""

GROUP_SUMMARY_SQL = f"""
WITH {_units_ctes()}
SELECT experiment_id, arm, exp_group, count(user_id) AS users, count(ctr) AS users_with_ctr,
       coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(likes), 0)::BIGINT AS likes,
       max(group_ctr) AS pooled_ctr, avg(ctr) AS mean_ctr, median(ctr) AS median_ctr
FROM arms LEFT JOIN units USING (experiment_id, arm, exp_group) GROUP BY ALL
"""

HISTOGRAMS_SQL = f"""
WITH {_units_ctes()}
SELECT experiment_id, metric, exp_group,
       if(high - low < 1e-12, 0, least(99, floor(100 * (x - low) / (high - low) + 1e-9)))::INT AS bin,
       low, high, count(*) AS users
FROM (SELECT *, min(x) OVER chart AS low, max(x) OVER chart AS high
      FROM {_unpivot_metrics_sql("ctr", "linear_likes", table="members")} WHERE x IS NOT NULL
      WINDOW chart AS (PARTITION BY experiment_id, metric))
GROUP BY ALL
"""

CTR_DENSITY_SQL = f"""
WITH {_units_ctes()},
grid AS (
    SELECT *, low + (high - low) * grid_point / 199 AS x
    FROM (SELECT experiment_id, exp_group, min(ctr) AS low, max(ctr) AS high,
                 stddev_samp(ctr) * pow(count(ctr), -0.2) AS bandwidth, unnest(range(200))::INT AS grid_point
          FROM members GROUP BY experiment_id, exp_group HAVING count(DISTINCT ctr) > 1))
SELECT experiment_id, exp_group, grid_point, x, bandwidth,
       avg(exp(-pow((x - ctr) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
FROM grid JOIN members USING (experiment_id, exp_group) GROUP BY ALL
"""

CTR_MIDRANKS_SQL = f"""
WITH {_units_ctes()}
SELECT experiment_id, exp_group, user_id, ctr, avg(place) OVER tie AS midrank, count(*) OVER tie AS tie_size
FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY ctr) AS place
      FROM members WHERE views > 0)
WINDOW tie AS (PARTITION BY experiment_id, ctr)
"""

_RAW_METRICS = ["views", "likes", "ctr"]
_ALL_METRICS = [*_RAW_METRICS, "smoothed_ctr", "linear_likes"]
_SAMPLE_SIZES = "coalesce(n_control, 0) AS n_control, coalesce(n_test, 0) AS n_test"

WELCH_TESTS_SQL = f"""
WITH {_units_ctes()}
SELECT experiment_id, metric, {_SAMPLE_SIZES}, control_mean - test_mean AS mean_diff, t, df, p
FROM (SELECT experiment_id, unnest({_ALL_METRICS}) AS metric FROM listed)
LEFT JOIN {welch_test_sql(_unpivot_metrics_sql(*_ALL_METRICS), "experiment_id, metric")} USING (experiment_id, metric)
"""

MANN_WHITNEY_TESTS_SQL = f"""
WITH {_units_ctes()}
SELECT experiment_id, metric, {_SAMPLE_SIZES}, u, p
FROM (SELECT experiment_id, unnest({_RAW_METRICS}) AS metric FROM listed)
LEFT JOIN {mann_whitney(_unpivot_metrics_sql(*_RAW_METRICS), "experiment_id, metric")} USING (experiment_id, metric)
"""

BUCKET_CTR_SQL = f"""
WITH {_units_ctes()}
SELECT DISTINCT experiment_id, exp_group, bucket, users, views, likes, x AS bucket_ctr FROM buckets
"""

BUCKET_TESTS_SQL = f"""
WITH {_units_ctes()}
SELECT experiment_id, coalesce(means.n_control, 0)::INT AS control_buckets,
       coalesce(means.n_test, 0)::INT AS test_buckets, t, means.p AS welch_p, ranks.p AS mann_p
FROM listed
LEFT JOIN {welch_test_sql("buckets", _ID)} means USING (experiment_id)
LEFT JOIN {mann_whitney("buckets", _ID)} ranks USING (experiment_id)
"""

SAMPLE_RATIO_MISMATCH_SQL = f"""
WITH {_units_ctes()}
SELECT *, coalesce(p < 0.05, false) AS is_unbalanced
FROM (
    SELECT *, 2 * {normal_tail_sql("abs(z)")} AS p
    FROM (SELECT experiment_id, {_ARM_SIZES}, count(user_id) - count(DISTINCT user_id) AS both_users,
                 (control_users - test_users) / sqrt(nullif(count(user_id), 0)) AS z
          FROM listed LEFT JOIN units USING (experiment_id) GROUP BY experiment_id))
"""

SEGMENT_EFFECTS_SQL = f"""
WITH {_units_ctes()},
segments AS (
    SELECT experiment_id, dimension, dimension_value, arm, user_id, {CTR} AS x
    FROM {unpivot_dimensions_sql("enrolled", "os", "source", "country", "gender")} GROUP BY ALL)
SELECT experiment_id, dimension, dimension_value, n_control, n_test, control_mean, test_mean, t, p
FROM {welch_test_sql("segments", "experiment_id, dimension, dimension_value")} WHERE n_control + n_test > 0
"""

DAILY_PROGRESS_SQL = f"""
WITH {_units_ctes()},
standings AS (
    SELECT experiment_id, day AS event_date, arm, user_id, {COUNTS}
    FROM enrolled JOIN (SELECT DISTINCT experiment_id, event_date AS day FROM enrolled) USING (experiment_id)
    WHERE enrolled.event_date <= day GROUP BY experiment_id, day, arm, user_id),
totals AS (SELECT experiment_id, event_date, {_ARM_SIZES}, {_ARM_CTRS} FROM standings GROUP BY ALL),
linear AS (
    SELECT *, likes - control_ctr * views AS x FROM standings JOIN totals USING (experiment_id, event_date))
SELECT totals.*, t, p
FROM totals JOIN {welch_test_sql("linear", "experiment_id, event_date")} USING (experiment_id, event_date)
"""

MESSENGER_GUARDRAIL_SQL = f"""
WITH {_units_ctes()},
senders AS (
    SELECT experiment_id, arm,
           (SELECT count(receiver_id) FROM messenger m
            WHERE m.user_id = units.user_id AND event_date BETWEEN start_date AND end_date) AS x
    FROM units JOIN listed USING (experiment_id))
SELECT experiment_id, coalesce(n_control, 0) AS control_users, coalesce(n_test, 0) AS test_users,
       control_mean, test_mean, t, p
FROM listed LEFT JOIN {welch_test_sql("senders", _ID)} USING (experiment_id)
"""
