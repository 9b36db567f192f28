"""DuckDB SQL for the expected results of the ``streams`` queries after all input is processed.

Two more queries are covered by ``engagement_sql.BOTH_PRODUCTS_DAU`` and ``experiments_sql.CTR_SCORECARD_SQL``.
"""

from feedlens.queries.monitoring_sql import ALERT_MESSAGE, IS_ALERT, build_window_ctes
from feedlens.queries.reporting_sql import build_parsed_lines_sql
from feedlens.queries.shared_sql import (
    COUNTS,
    LIKES,
    LOG_CTES,
    VIEWS,
    round_half_even_sql,
)

DAILY_KPIS_SQL = f"""
WITH {LOG_CTES}
SELECT event_date, count(DISTINCT user_id) AS dau, {COUNTS}, {round_half_even_sql(LIKES, VIEWS, 4)} AS ctr
FROM feed GROUP BY event_date
"""

_MAX_EVENT_TIME = "max(least(time, loaded_at))"

FINALIZED_DAYS_SQL = f"{DAILY_KPIS_SQL} HAVING event_date + INTERVAL 25 HOUR <= (SELECT {_MAX_EVENT_TIME} FROM feed)"

WINDOW_HISTORY_SQL = f"WITH {build_window_ctes()} SELECT * EXCLUDE shown_value FROM windows WHERE points > 0"

FINALIZED_WINDOWS_SQL = f"""
WITH {build_window_ctes()}
SELECT * FROM windows
WHERE points > 0 AND window_start + INTERVAL 20 MINUTE
    <= (SELECT {_MAX_EVENT_TIME} FROM (FROM feed UNION ALL BY NAME FROM messenger))
"""

ACTIVE_ALERTS_SQL = f"""
WITH {build_window_ctes()}
SELECT window_start, os, metric, current_value, past_value, {ALERT_MESSAGE} AS message
FROM pairs WHERE {IS_ALERT}
"""

PARSED_MESSAGE_LINES_SQL = build_parsed_lines_sql(
    "message_lines",
    {
        "user_id": "BIGINT",
        "receiver_id": "BIGINT",
        "time": "TIMESTAMP",
        "os": "VARCHAR",
        "source": "VARCHAR",
        "gender": "INT",
        "age": "INT",
    },
)
