"""Column expressions over numeric arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName


def all_finite(vector: ColumnOrName) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite element. Spark sorts NaN above infinity."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product in double precision. The shorter vector is padded with zeros."""
    products = F.zip_with(
        left,
        right,
        lambda x, y: F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0)),
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
