"""DuckDB SQL fragments shared by the ``_sql`` modules.

The reference SQL favors simplicity over scalability and, where possible, uses different algorithms
from the Spark implementation.
"""

LOG_CTES = """
feed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time,
                      make_timestamp(epoch_us(loaded_at)) AS loaded_at),
           make_timestamp(epoch_us(time))::DATE AS event_date
    FROM feed_actions),
messenger AS (
    SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time,
                      make_timestamp(epoch_us(loaded_at)) AS loaded_at),
           make_timestamp(epoch_us(time))::DATE AS event_date
    FROM message_actions)"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
COUNTS = f"{VIEWS} AS views, {LIKES} AS likes"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"


def unpivot_dimensions_sql(table: str, *dimensions: str) -> str:
    """Build a subquery that unpivots ``table`` to one row per input row and dimension, adding ``dimension_value``."""
    value_exprs = {
        name: f"coalesce({name}::VARCHAR, 'unknown')" for name in dimensions
    } | {"all": "'all'"}
    selects = [
        f"SELECT '{name}' AS dimension, {value_exprs[name]} AS dimension_value, * FROM {table}"
        for name in dimensions
    ]
    return f"({' UNION ALL '.join(selects)})"


FEED_SLICES = unpivot_dimensions_sql("feed", "all", "os", "source", "country")
AUDIENCE_SLICES = unpivot_dimensions_sql(
    "feed", "os", "source", "country", "gender", "age"
)


def dates(start_expr: str, end_expr: str) -> str:
    """Build a SELECT expression that generates one row per date from ``start_expr`` to ``end_expr``, inclusive."""
    return f"unnest(generate_series(({start_expr})::DATE, ({end_expr})::DATE, INTERVAL 1 DAY))::DATE"


def round_half_even_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build an expression that rounds a ratio of counts half to even.

    Scaling before dividing avoids floating-point error on exact ties.
    """
    return f"round_even({numerator} * {10**decimals} / nullif({denominator}, 0), 0) / {10**decimals}"


def _tail_integral_sql(lower_bound: str, density_template: str) -> str:
    """Build an expression that integrates a density in ``x`` from ``lower_bound`` to infinity.

    Uses the trapezoidal rule over log(x - lower_bound).
    """
    density_at_step = density_template.replace(
        "{x}", f"({lower_bound} + exp(step / 10))"
    )
    return f"list_sum([{density_at_step} * exp(step / 10) FOR step IN range(-400, 400)]) / 10"


def normal_tail_sql(z: str) -> str:
    """Build an expression for the standard normal upper-tail probability. ``z`` must not be far below zero."""
    return _tail_integral_sql(z, "exp(-pow({x}, 2) / 2) / sqrt(2 * pi())")


def welch_test_sql(table: str, keys: str) -> str:
    """Build a subquery for Welch's t-test, grouped by ``keys``, on a table with ``arm`` and ``x`` columns."""
    density_template = "exp(lgamma((df + 1) / 2) - lgamma(df / 2) - (df + 1) / 2 * ln(1 + pow({x}, 2) / df))"
    moment_aggs = ", ".join(
        f"""count(x) FILTER (arm = '{arm}') AS n_{arm},
            avg(x) FILTER (arm = '{arm}') AS {arm}_mean,
            var_samp(x) FILTER (arm = '{arm}') / n_{arm} AS {arm}_noise"""
        for arm in ("control", "test")
    )
    return f"""(
        SELECT *, 2 * {_tail_integral_sql("abs(t)", density_template)} / sqrt(df * pi()) AS p
        FROM (
            SELECT *, (control_mean - test_mean) / sqrt(noise) AS t,
                   pow(noise, 2) / (pow(control_noise, 2) / (n_control - 1)
                                    + pow(test_noise, 2) / (n_test - 1)) AS df
            FROM (
                SELECT {keys}, {moment_aggs},
                       if(control_noise + test_noise > 1e-24, control_noise + test_noise, NULL) AS noise
                FROM {table} GROUP BY {keys})))"""


def mann_whitney(table: str, keys: str) -> str:
    """Build a subquery for the Mann-Whitney U test, grouped by ``keys``, on a table with ``arm`` and ``x`` columns."""
    return f"""(
        SELECT *, if(z < 0, 1, 2 * {normal_tail_sql("z")}) AS p
        FROM (
            SELECT *, (abs(u - n_control * n_test / 2) - 0.5) / nullif(deviation, 0) AS z
            FROM (
                SELECT {keys},
                       count(*) FILTER (arm = 'control') AS n_control,
                       count(*) FILTER (arm = 'test') AS n_test,
                       if(n_test > 0, sum(midrank) FILTER (arm = 'control'), NULL)
                           - n_control * (n_control + 1) / 2 AS u,
                       sqrt(n_control * n_test / count(*) * var_samp(midrank)) AS deviation
                FROM (
                    SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY x)
                              + (count(*) OVER (PARTITION BY {keys}, x) - 1) / 2 AS midrank
                    FROM {table} WHERE x IS NOT NULL)
                GROUP BY {keys})))"""
