"""DuckDB reference SQL for the queries in ``reporting``."""

from feedlens.queries.shared_sql import (
    COUNTS,
    CTR,
    LIKES,
    LOG_CTES,
    VIEWS,
    dates,
    round_half_even_sql,
    unpivot_dimensions_sql,
)

_COUNT_COLUMNS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
_WEEK_FILTER = "event_date BETWEEN '2024-05-12' AND '2024-05-19'"


def _build_user_days_sql(predicate: str) -> str:
    latest_attribute_aggs = ", ".join(
        f"first({column} ORDER BY time DESC, {column} DESC) FILTER ({column} IS NOT NULL) AS {column}"
        for column in ("os", "gender", "age")
    )
    return f"""(
        SELECT event_date, user_id, {latest_attribute_aggs}, {COUNTS},
               count(heard_from) AS messages_received, count(wrote_to) AS messages_sent,
               count(DISTINCT heard_from) AS users_received, count(DISTINCT wrote_to) AS users_sent
        FROM (
            SELECT event_date, user_id, time, os, gender, age, action FROM feed WHERE {predicate}
            UNION ALL BY NAME
            SELECT event_date, user_id, time, os, gender, age, receiver_id AS wrote_to
            FROM messenger WHERE receiver_id IS NOT NULL AND {predicate}
            UNION ALL BY NAME
            SELECT event_date, m.receiver_id AS user_id, m.user_id AS heard_from
            FROM messenger m WHERE receiver_id IS NOT NULL AND {predicate})
        GROUP BY event_date, user_id)"""


def _build_slice_report_sql(predicate: str) -> str:
    sum_aggs = ", ".join(
        f"sum({column})::BIGINT AS {column}" for column in _COUNT_COLUMNS
    )
    return f"""(
        SELECT event_date, dimension, dimension_value, {sum_aggs}
        FROM {unpivot_dimensions_sql(_build_user_days_sql(predicate), "os", "gender", "age")} GROUP BY ALL)"""


def _build_message_sql(title: str, metrics_by_label: dict[str, str]) -> str:
    lines = [
        f"'{label}: ' || coalesce(regexp_replace(printf('%.6f', {metric}::DOUBLE), '\\.?0+$', ''), 'n/a')"
        for label, metric in metrics_by_label.items()
    ]
    return f"concat_ws(chr(10), '{title} for ' || strftime(event_date, '%d %b %Y'), {', '.join(lines)})"


def _build_daily_app_metrics_sql(predicate: str) -> str:
    traffic_aggs = ", ".join(
        f"count(DISTINCT user_id) FILTER (log = '{log_name}' AND source = '{source}') AS {log_name}_{source}"
        for log_name in ("feed", "messenger")
        for source in ("ads", "organic")
    )
    return f"""(
        SELECT event_date, {COUNTS}, {CTR} AS ctr, count(receiver_id) AS messages, {traffic_aggs},
               count(DISTINCT user_id) FILTER (log = 'feed') AS feed_dau,
               count(DISTINCT user_id) FILTER (log = 'messenger') AS messenger_dau,
               feed_dau + messenger_dau - count(DISTINCT user_id) AS both_dau
        FROM (SELECT 'feed' AS log, * FROM feed UNION ALL BY NAME SELECT 'messenger' AS log, * FROM messenger)
        WHERE {predicate} GROUP BY event_date)"""


def build_parsed_lines_sql(table: str, schema: dict[str, str]) -> str:
    """Build a query that parses each raw line into a status and typed fields.

    ``schema`` maps field names to SQL types.
    """
    raw_fields = {
        name: f"nullif(parts[{position}], '\\N')"
        for position, name in enumerate(schema, 1)
    }
    invalid_number_predicate = " OR ".join(
        f"""({raw_fields[name]} IS NOT NULL AND (NOT regexp_full_match({raw_fields[name]}, '-?[0-9]+')
                                           OR try_cast({raw_fields[name]} AS {sql_type}) IS NULL))"""
        for name, sql_type in schema.items()
        if sql_type.endswith("INT")
    )
    typed_fields = ", ".join(
        f"if(status = 'loaded', try_cast({raw_fields[name]} AS {sql_type}), NULL) AS {name}"
        for name, sql_type in schema.items()
    )
    time_format = "'%Y-%m-%d %H:%M:%S'"
    return f"""
        SELECT line_id, status, {typed_fields}
        FROM (
            SELECT *, CASE
                WHEN coalesce(raw_line, '') = '' THEN 'empty'
                WHEN parts[1] = 'user_id' THEN 'header'
                WHEN len(parts) <> {len(schema)} THEN 'field_count'
                WHEN {invalid_number_predicate} THEN 'bad_number'
                WHEN {raw_fields["time"]} IS DISTINCT FROM strftime(try_strptime({raw_fields["time"]}, {time_format}), {time_format})
                     OR {raw_fields["time"]} LIKE '0000%' THEN 'bad_time'
                WHEN {raw_fields["user_id"]} IS NULL OR {raw_fields["time"]} IS NULL THEN 'missing_value'
                ELSE 'loaded' END AS status
            FROM (SELECT *, string_split(raw_line, chr(9)) AS parts FROM {table}))"""


USER_DAYS_SQL = f"WITH {LOG_CTES} SELECT * FROM {_build_user_days_sql('true')}"

FULL_SLICE_REPORT_SQL = (
    f"WITH {LOG_CTES} SELECT * FROM {_build_slice_report_sql('true')}"
)

DAILY_SLICE_REPORT_SQL = f"{FULL_SLICE_REPORT_SQL} WHERE event_date = '2024-05-19'"

RESTATED_SLICE_REPORT_SQL = f"""
WITH {LOG_CTES}
SELECT fresh.*, CASE
    WHEN stale.views IS NULL THEN 'inserted'
    WHEN {" AND ".join(f"stale.{column} = fresh.{column}" for column in _COUNT_COLUMNS)} THEN 'unchanged'
    ELSE 'updated' END AS change
FROM {_build_slice_report_sql("true")} fresh
LEFT JOIN {_build_slice_report_sql("loaded_at < '2024-05-18 07:00:00'")} stale
    USING (event_date, dimension, dimension_value)
"""

USER_SUMMARY_SQL = f"""
WITH {LOG_CTES}
SELECT user_id, min(event_date) AS first_date, max(event_date) AS last_date,
       first(source ORDER BY time, source) FILTER (source IS NOT NULL) AS first_source,
       {COUNTS}, count(receiver_id) AS messages
FROM (FROM feed UNION ALL BY NAME FROM messenger) GROUP BY user_id
"""

FEED_REPORT_SQL = f"""
WITH {LOG_CTES},
days AS (
    SELECT event_date, count(DISTINCT user_id) AS dau, {COUNTS}, {CTR} AS ctr
    FROM feed WHERE {_WEEK_FILTER} GROUP BY event_date)
SELECT 'digest' AS section, *,
       {_build_message_sql("Feed report", {"DAU": "dau", "Views": "views", "Likes": "likes", "CTR": "ctr"})} AS message
FROM (SELECT * REPLACE ({round_half_even_sql("likes", "views", 4)} AS ctr) FROM days WHERE event_date = '2024-05-19')
UNION ALL
SELECT 'trend', *, 'Feed metrics from 12 May 2024 to 19 May 2024' FROM days
"""

APP_REPORT_SQL = f"""
WITH {LOG_CTES}
SELECT section, series, event_date, if(series = 'ctr', figure, coalesce(figure, 0))::DOUBLE AS value
FROM (SELECT {dates("'2024-05-12'", "'2024-05-19'")} AS event_date)
LEFT JOIN {_build_daily_app_metrics_sql("true")} USING (event_date),
LATERAL (VALUES
    ('digest', 'both_dau', both_dau), ('digest', 'messages', messages), ('digest', 'feed_dau', feed_dau),
    ('digest', 'views', views), ('digest', 'likes', likes),
    ('digest', 'ctr', {round_half_even_sql("likes", "views", 4)}),
    ('dau', 'feed_dau', feed_dau), ('dau', 'messenger_dau', messenger_dau),
    ('feed', 'views', views), ('feed', 'likes', likes), ('ctr', 'ctr', ctr),
    ('feed_traffic', 'ads', feed_ads), ('feed_traffic', 'organic', feed_organic),
    ('messenger_traffic', 'ads', messenger_ads), ('messenger_traffic', 'organic', messenger_organic),
    ('messenger', 'messages', messages)) points(section, series, figure)
WHERE section <> 'digest' OR event_date = '2024-05-19'
"""

WEEKLY_EXPORT_SQL = f"""
WITH {LOG_CTES}
SELECT *, (SELECT count(DISTINCT receiver_id) FROM messenger m
           WHERE m.user_id = rows.user_id AND m.event_date = rows.event_date) AS messages
FROM (SELECT event_date, user_id, country, exp_group, os, source, {LIKES} AS likes, {VIEWS} AS views
      FROM feed WHERE {_WEEK_FILTER} GROUP BY ALL) rows
"""

_APP_METRICS_BY_LABEL = {
    "Users of both products": "both_dau",
    "Messages": "messages",
    "Feed DAU": "feed_dau",
    "Views": "views",
    "Likes": "likes",
    "CTR": "ctr",
}

DIGEST_OUTBOX_SQL = f"""
WITH {LOG_CTES},
offered AS (
    SELECT DATE '2024-05-13' AS run_date, * FROM {_build_daily_app_metrics_sql("loaded_at < '2024-05-13 11:00:00'")}
    UNION ALL
    SELECT DATE '2024-05-20', * FROM {_build_daily_app_metrics_sql("loaded_at < '2024-05-20 11:00:00'")})
SELECT *, {_build_message_sql("App report", _APP_METRICS_BY_LABEL)} AS message
FROM (
    SELECT event_date, run_date, strftime(event_date, '%d %b %Y') AS date_label,
           both_dau, messages, feed_dau, views, likes, {round_half_even_sql("likes", "views", 4)} AS ctr
    FROM offered WHERE event_date < run_date
    QUALIFY run_date = min(run_date) OVER (PARTITION BY event_date))
"""

PARSED_FEED_LINES_SQL = build_parsed_lines_sql(
    "feed_lines",
    {
        "user_id": "BIGINT",
        "post_id": "BIGINT",
        "action": "VARCHAR",
        "time": "TIMESTAMP",
        "os": "VARCHAR",
        "source": "VARCHAR",
        "country": "VARCHAR",
        "exp_group": "INT",
        "gender": "INT",
        "age": "INT",
    },
)


def _build_quality_checks_sql(
    log_name: str, extra_dedup_keys: str, extra_checks: str
) -> str:
    return f"""
        SELECT '{log_name}' AS log_name, event_date, check_name, failed_rows, total_rows
        FROM (UNPIVOT (
            SELECT event_date, count(*) AS total_rows, {extra_checks},
                   count(*) - count(DISTINCT (user_id, time, os, source, gender, age, {extra_dedup_keys})) AS repeated,
                   count(*) FILTER (loaded_at >= event_date + INTERVAL 31 HOUR) AS late,
                   count(*) FILTER (coalesce(os, '') NOT IN ('iOS', 'Android')) AS bad_os,
                   count(*) FILTER (coalesce(source, '') NOT IN ('ads', 'organic')) AS bad_source,
                   count(*) FILTER (gender IS NULL OR age IS NULL) AS no_profile
            FROM {log_name} GROUP BY event_date)
        ON COLUMNS(* EXCLUDE (event_date, total_rows)) INTO NAME check_name VALUE failed_rows)"""


_FEED_CHECKS = f"""count(*) - {VIEWS} - {LIKES} AS bad_action,
    count(*) - count(post_id) AS no_post, count(*) - count(exp_group) AS no_group"""

LOG_CHECKS_SQL = f"""
WITH {LOG_CTES}
{_build_quality_checks_sql("feed", "post_id, action, country, exp_group", _FEED_CHECKS)}
UNION ALL
{_build_quality_checks_sql("messenger", "receiver_id", "count(*) - count(receiver_id) AS no_receiver")}
"""

GROUP_TOTALS_SQL = f"""
WITH {LOG_CTES}
SELECT event_date, exp_group, count(DISTINCT (user_id, gender)) AS users, {COUNTS}
FROM feed WHERE exp_group IS NOT NULL AND event_date BETWEEN '2024-03-22' AND '2024-04-04'
GROUP BY ALL
"""


def _build_log_profile_sql(
    log_name: str, string_columns: str, numeric_columns: str
) -> str:
    null_count_expr = " + ".join(
        f"({column} IS NULL)::INT"
        for column in f"{string_columns}, {numeric_columns}, user_id, time, loaded_at".split(
            ", "
        )
    )
    return f"""
SELECT '{log_name}' AS log_name, event_date, count(*) AS total_rows, count(DISTINCT whole) AS distinct_rows,
       count(DISTINCT user_id) AS users, sum(nulls)::BIGINT AS null_values,
       sum(length(concat({string_columns})))::BIGINT AS text_length, min(time) AS first_time, max(loaded_at) AS last_loaded_at
FROM (SELECT *, {log_name} AS whole, {null_count_expr} AS nulls FROM {log_name})
GROUP BY event_date"""


LOG_PROFILE_SQL = f"""
WITH {LOG_CTES} {_build_log_profile_sql("feed", "action, os, source, country", "post_id, exp_group, gender, age")}
UNION ALL {_build_log_profile_sql("messenger", "os, source", "receiver_id, gender, age")}
"""
