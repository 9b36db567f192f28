"""General-purpose column helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def is_in(col: ColumnOrName, values: Iterable[date | int]) -> Column:
    """Like ``isin``, but pass dates as strings because PySpark cannot convert dates before the year 1000."""
    return to_column(col).isin(
        [
            F.lit(str(value)).cast("date") if isinstance(value, date) else value
            for value in values
        ]
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))
