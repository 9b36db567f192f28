"""Batch and streaming readers that enforce the declared schemas of the input tables.

A source is a path, ``table:<catalog name>`` or a DataFrame. Batch reads also accept
``<jdbc url>#<schema>.<table>``. Paths are read as Parquet unless prefixed with ``orc:``, ``json:`` or ``csv:``.
Columns and types are validated before any row is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens.sources import files, schemas
from feedlens.sources.database import Database

Source = str | DataFrame

# Text formats are untyped, so parse them with the declared schema and fail on the first malformed record.
TEXT_FORMATS = {
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}


def parse_source(source: str) -> tuple[str, str]:
    """Split a source string into its type (a file format or ``table``) and location."""
    source_type, _, location = source.partition(":")
    return (
        (source_type, location)
        if source_type in ("table", "orc", *TEXT_FORMATS)
        else ("parquet", source)
    )


def read(
    spark: SparkSession, source: Source, schema: StructType, source_name: str
) -> DataFrame:
    """Read a source, raising a ``SchemaError`` that includes ``source_name`` on a schema mismatch."""
    if isinstance(source, DataFrame):
        return schemas.conform_to_schema(source, schema, source_name)
    if source.startswith("jdbc:"):
        database, table = Database.of_source(source)
        return database.read_log(spark, table, schema)
    source_type, location = parse_source(source)
    if source_type == "table":
        df = spark.read.table(location)
    elif source_type in TEXT_FORMATS:
        df = spark.read.load(location, source_type, schema, **TEXT_FORMATS[source_type])
    else:
        df = spark.read.load(location, source_type)
    return schemas.conform_to_schema(df, schema, f"{source_name} at {location}")


def read_stream(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    source_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source as a stream. The source directory may be empty when the stream starts."""
    if isinstance(source, DataFrame):
        return schemas.conform_to_schema(source, schema, source_name)
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source_type, location = parse_source(source)
    if source_type == "table":
        return schemas.conform_to_schema(
            reader.table(location), schema, f"{source_name} at {location}"
        )
    try:
        read(spark, source, schema, source_name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if files.is_file(spark, location):
        # File streams only accept directories and globs, so convert a single file path to a glob.
        parent_dir, separator, file_name = files.escape_glob(location).rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    # Date partition directories may appear at any time and must not change the stream's schema.
    return reader.load(
        location,
        source_type,
        schema,
        recursiveFileLookup=True,
        **TEXT_FORMATS.get(source_type, {}),
    )


def read_feed(spark: SparkSession, source: Source) -> DataFrame:
    return read(spark, source, schemas.FEED_SCHEMA, "feed log")


def read_messages(spark: SparkSession, source: Source) -> DataFrame:
    return read(spark, source, schemas.MESSAGES_SCHEMA, "message log")


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    return read(spark, source, schemas.LINES_SCHEMA, "extract lines")


def read_experiments(spark: SparkSession, source: Source) -> DataFrame:
    return read(spark, source, schemas.EXPERIMENTS_SCHEMA, "experiments")


def read_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    return read(spark, source, schemas.CAMPAIGNS_SCHEMA, "campaigns")
