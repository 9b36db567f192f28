"""String formatting for labels and messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, to_column

UNKNOWN = "unknown"


def label(col: ColumnOrName) -> Column:
    """Cast a column to string without normalizing it, replacing nulls with ``unknown``."""
    return F.coalesce(to_column(col).cast("string"), F.lit(UNKNOWN))


def format_number(col: ColumnOrName) -> Column:
    """Format a number without scientific notation or trailing zeros. Nulls become ``n/a``."""
    decimal_str = to_column(col).cast("decimal(30,6)").cast("string")
    return F.coalesce(F.regexp_replace(decimal_str, r"\.?0+$", ""), F.lit("n/a"))


def format_metrics_message(
    heading: Column, metrics: Mapping[str, ColumnOrName]
) -> Column:
    """Format a message as the heading followed by one ``name: value`` line per metric."""
    lines = [
        F.concat(F.lit(f"{name}: "), format_number(value))
        for name, value in metrics.items()
    ]
    return F.concat_ws("\n", heading, *lines)
