"""Join a large table to a lookup table on keys that may be heavily skewed.

An experiment id or a date can cover a third of all rows, so a plain shuffle join would send that
third to one task. The lookup is broadcast when it is known to be small; otherwise the join is
salted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName
from feedlens.lineage import materialize
from feedlens.operators.frames import explode_range

BROADCAST_THRESHOLD_KEY = "spark.feedlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALTS = 128

# Range joins bin dates into blocks of 2^5 = 32 days. Block numbers wrap around, so even
# an open-ended period expands to at most NUM_BLOCKS rows.
BLOCK_BITS = 5
NUM_BLOCKS = 32


def _estimate_row_bytes(df: DataFrame) -> int:
    return 8 * (len(df.columns) + 1)


def _can_broadcast(df: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _measure_size_bytes(df: DataFrame) -> int:
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    return (
        df.agg(F.sum(sum(string_sizes, F.lit(_estimate_row_bytes(df))))).first()[0] or 0
    )


def salt(*columns: str) -> Column:
    """Return a salt in ``[0, NUM_SALTS)`` to split a hot key. Hashing keeps it deterministic across task retries."""
    return F.pmod(F.hash(*columns), F.lit(NUM_SALTS))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of fixed-width columns and broadcast it if it fits Spark's auto-broadcast threshold.

    Spark has no statistics for a checkpoint, and would only learn its size after shuffling the other side.
    """
    setting = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold = int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
    stored_df = materialize(df)
    return (
        F.broadcast(stored_df)
        if stored_df.count() * _estimate_row_bytes(stored_df) <= threshold
        else stored_df
    )


def join_groups(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using a broadcast or salted join to avoid skew.

    ``max_rows`` is a guaranteed upper bound on the rows in a lookup of fixed-width columns. Unless it
    shows that the lookup can be broadcast, the lookup is materialized and measured first.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    join_fn = join_groups if nulls_match else DataFrame.join
    if max_rows is not None and _can_broadcast(
        lookup_df, max_rows * _estimate_row_bytes(lookup_df)
    ):
        return join_fn(df, F.broadcast(lookup_df), list(on), how)
    lookup_df = materialize(lookup_df)
    if _can_broadcast(lookup_df, _measure_size_bytes(lookup_df)):
        return join_fn(df, F.broadcast(lookup_df), list(on), how)
    salted_df = df.withColumn("_salt", salt(*df.columns))
    replicated_df = lookup_df.withColumn("_salt", explode_range(0, NUM_SALTS - 1))
    return join_fn(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, by: Sequence[str], max_groups: int | None = None
) -> DataFrame:
    """Join each row to its group's single row in ``agg_df``, or to the global aggregates if ``by`` is empty."""
    if by:
        return join_lookup(df, agg_df, by, max_rows=max_groups, nulls_match=True)
    global_aggregates = agg_df.select(F.struct(*agg_df.columns)).scalar()
    return df.withColumn("_overall", global_aggregates).select(
        *df.columns, "_overall.*"
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], *aggregates: Column, max_groups: int | None = None
) -> DataFrame:
    """Add each ``by`` group's aggregates to its rows. Unlike a window, this scales to very large groups.

    With a guaranteed ``max_groups`` bound this stays one lazy plan. Without it ``df`` is computed twice.
    """
    return join_group_aggregates(df, df.groupBy(*by).agg(*aggregates), by, max_groups)


def _date_block(date_col: ColumnOrName) -> Column:
    return F.shiftright(F.unix_date(date_col), BLOCK_BITS)


def join_periods(
    df: DataFrame,
    periods: DataFrame,
    on: Sequence[str] = (),
    max_periods: int | None = None,
) -> DataFrame:
    """Range join each row to the periods whose ``start_date``..``end_date`` contains its ``event_date``.

    The range condition becomes an equi-join on blocks of days, so a row is only compared with the
    periods that share its block. A guaranteed ``max_periods`` bound avoids measuring ``periods``.
    """
    start_block = _date_block("start_date")
    block_range = F.sequence(
        start_block, F.least(_date_block("end_date"), start_block + NUM_BLOCKS - 1)
    )
    period_blocks_df = (
        periods.filter(F.col("start_date") <= F.col("end_date"))
        .withColumn("_block", F.explode(block_range))
        .withColumn("_block", F.pmod("_block", F.lit(NUM_BLOCKS)))
    )
    binned_df = df.withColumn(
        "_block", F.pmod(_date_block("event_date"), F.lit(NUM_BLOCKS))
    )
    max_rows = None if max_periods is None else max_periods * NUM_BLOCKS
    candidates_df = join_lookup(
        binned_df, period_blocks_df, [*on, "_block"], max_rows=max_rows
    ).drop("_block")
    return candidates_df.filter(
        F.col("event_date").between(F.col("start_date"), F.col("end_date"))
    )
