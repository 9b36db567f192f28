"""Parse text extracts of the logs and tag each malformed line with a rejection reason.

Lines contain tab-separated fields without quoting or escaping. Values are not trimmed or repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampType

from feedlens.functions.columns import any_of

NULL_MARKER = "\\N"
STATUS_LOADED = "loaded"
REQUIRED_FIELDS = ("user_id", "time")

# Spark's parsers accept padding, signs, fractions and year 0, so validate the format before casting.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def get_extract_schema(log_schema: StructType) -> StructType:
    """Return the schema of a log's extract: all fields except ``loaded_at``, which is added at load time."""
    return StructType([field for field in log_schema if field.name != "loaded_at"])


def _parse_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return F.when(raw_value.rlike(INTEGER_PATTERN), raw_value.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        return F.when(
            raw_value.rlike(TIMESTAMP_PATTERN),
            F.concat(raw_value, F.lit("Z")).try_cast(data_type),
        )
    return F.nullif(raw_value, F.lit(NULL_MARKER))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add each line's ``status`` and its typed fields, which are null unless the status is ``loaded``.

    Rejected lines get the first matching status of ``empty``, ``header``, ``field_count``,
    ``bad_number``, ``bad_time`` and ``missing_value``.
    """
    parts = F.col("_parts")
    raw_values = {field.name: F.get(parts, index) for index, field in enumerate(schema)}

    def has_parse_error(data_type: type[DataType]) -> Column:
        names = [
            field.name for field in schema if isinstance(field.dataType, data_type)
        ]
        return any_of(
            F.isnull(name) & (raw_values[name] != NULL_MARKER) for name in names
        )

    status = (
        F.when(F.isnull("raw_line") | (F.col("raw_line") == ""), "empty")
        .when(F.get(parts, 0) == schema.names[0], "header")
        .when(F.size(parts) != len(schema), "field_count")
        .when(has_parse_error(IntegralType), "bad_number")
        .when(has_parse_error(TimestampType), "bad_time")
        .when(any_of(F.isnull(name) for name in REQUIRED_FIELDS), "missing_value")
        .otherwise(STATUS_LOADED)
    )
    validated_cols = [
        F.when(F.col("status") == STATUS_LOADED, F.col(name)).alias(name)
        for name in schema.names
    ]
    return (
        lines.withColumn("_parts", F.split("raw_line", "\t"))
        .withColumns(
            {
                field.name: _parse_field(raw_values[field.name], field.dataType)
                for field in schema
            }
        )
        .withColumn("status", status)
        .select(*lines.columns, "status", *validated_cols)
    )
