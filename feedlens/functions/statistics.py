"""Tail probabilities and variances as column expressions.

The special functions come from Commons Math, which ships with Spark, so computing p-values does not
require a Python worker. Spark does not allow these calls inside an aggregate: select the value first.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, to_column

SIGNIFICANCE_LEVEL = 0.05
SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.try_reflect(
        F.lit(f"{SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"),
        F.lit(method_name),
        *double_args,
    )
    return F.when(double_args[0].isNotNull(), result.cast("double"))


def critical_z(alpha: float) -> float:
    """Return the critical z-value for a two-sided test at significance level ``alpha``."""
    return NormalDist().inv_cdf(1 - alpha / 2)


def normal_tail(z: ColumnOrName) -> Column:
    """Return the upper-tail probability of the standard normal distribution at ``z``."""
    return _call_special_function("Erf", "erfc", to_column(z) / math.sqrt(2)) / 2


def student_t_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value from Student's t distribution with ``dof`` degrees of freedom.

    With millions of degrees of freedom and a small ``t``, ``dof / (dof + t**2)`` is too close to 1 for
    double precision, so that case uses the complementary integral.
    """
    t_squared = to_column(t) * to_column(t)
    dof = to_column(dof)
    half = F.lit(0.5)
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    return F.when(t_squared < 1, 1 - central_prob).otherwise(tail_prob)


def variance(col: ColumnOrName, population: bool = False) -> Column:
    """Return the variance, forced to 0 for constant input to avoid rounding error from merging partial aggregates."""
    raw_variance = F.var_pop(col) if population else F.var_samp(col)
    return raw_variance * (F.min(col) < F.max(col)).cast("int")
