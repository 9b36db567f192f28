"""CSV exports for end users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens.periods import Period, format_date

# RFC 4180 quoting with whitespace preserved. Null is written as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def build_export_name(prefix: str, period: Period) -> str:
    """For example ``user_info_12_May_2024-19_May_2024``."""
    return f"{prefix} {format_date(period.start)}-{format_date(period.end)}".replace(
        " ", "_"
    )


def export_csv(
    df: DataFrame, output_dir: str, prefix: str, period: Period, order: Sequence[str]
) -> str:
    """Write a CSV export named after its date range, overwriting any existing one, and return its path.

    The output is a directory of part files written in parallel. Read in file name order, rows are sorted by ``order``.
    """
    path = f"{output_dir}/{build_export_name(prefix, period)}"
    df.orderBy(*order).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, including multiline records."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, lineSep="\n")
        .csv(path)
    )
