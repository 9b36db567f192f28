"""Input table schemas and schema validation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()

# Output tables are partitioned by a date or an id.
PartitionValue = date | int


def build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


FEED_SCHEMA = build_schema(
    user_id=BIGINT,
    post_id=BIGINT,
    action=TEXT,
    time=INSTANT,
    os=TEXT,
    source=TEXT,
    country=TEXT,
    exp_group=INT,
    gender=INT,
    age=INT,
    loaded_at=INSTANT,
)
MESSAGES_SCHEMA = build_schema(
    user_id=BIGINT,
    receiver_id=BIGINT,
    time=INSTANT,
    os=TEXT,
    source=TEXT,
    gender=INT,
    age=INT,
    loaded_at=INSTANT,
)
LINES_SCHEMA = build_schema(line_id=BIGINT, file_name=TEXT, raw_line=TEXT)
EXPERIMENTS_SCHEMA = build_schema(
    experiment_id=BIGINT,
    kind=TEXT,
    start_date=DATE,
    end_date=DATE,
    control_group=INT,
    test_group=INT,
)
CAMPAIGNS_SCHEMA = build_schema(
    campaign_id=BIGINT, kind=TEXT, start_date=DATE, end_date=DATE
)

# Types that can be converted losslessly to each declared type.
COMPATIBLE_TYPES = {
    BIGINT: (ByteType(), ShortType(), INT),
    INT: (ByteType(), ShortType()),
    INSTANT: (TimestampNTZType(),),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def validate_schema(actual: StructType, expected: StructType, source_name: str) -> None:
    """Raise a ``SchemaError`` listing all missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif actual_type != expected_type and actual_type not in COMPATIBLE_TYPES.get(
            expected_type, ()
        ):
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")


def conform_to_schema(
    df: DataFrame, expected: StructType, source_name: str
) -> DataFrame:
    """Validate the schema of ``df`` and cast its columns to the expected types."""
    actual = df.schema
    validate_schema(actual, expected, source_name)
    casts = {
        field.name: _cast_field(field)
        for field in expected
        if actual[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df


def _cast_field(field: StructField) -> Column:
    if field.dataType == INSTANT:
        # A plain cast would interpret TIMESTAMP_NTZ in the session time zone, but the logs are in UTC.
        epoch = F.expr("timestamp_ntz'1970-01-01 00:00:00'")
        return F.timestamp_micros(F.timestamp_diff("microsecond", epoch, field.name))
    return F.col(field.name).cast(field.dataType)
