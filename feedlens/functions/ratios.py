"""Ratios of counts. All functions return null when the denominator is zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, to_column


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", to_column(numerator), F.nullif(denominator, F.lit(0)))


def floor_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the percentage rounded down to an integer. 29/100 gives 29, whereas flooring a double gives 28."""
    return integer_divide(to_column(numerator) * 100, denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimal_places: int
) -> Column:
    """Return the exact ratio of two counts, rounded half to even.

    Rounding uses the integer remainder because doubles cannot reliably detect ties, such as 1/160
    at four decimal places.
    """
    scale = 10**decimal_places
    dividend = to_column(numerator).cast("long") * scale
    divisor = to_column(denominator)
    quotient = integer_divide(dividend, divisor)
    should_round_up = 2 * (dividend - quotient * divisor) + quotient % 2 > divisor
    return (quotient + should_round_up.cast("long")) / scale
