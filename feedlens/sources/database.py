"""JDBC access to SQL databases for reading logs and query results and for loading reports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Literal
from urllib.parse import parse_qsl

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.concurrency import run_concurrently
from feedlens.functions.dates import date_literal, utc_midnight
from feedlens.periods import Period
from feedlens.session import is_local_mode
from feedlens.sources.schemas import INSTANT, conform_to_schema

SCHEMA_PLACEHOLDER = "{db}"

# Without a fetch size, some JDBC drivers buffer the entire result set in memory.
JDBC_FETCH_SIZE = 10_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties``, such as ``user`` and ``password``, are passed to JDBC.

    ``text_type`` overrides the string column type where Spark defaults to CLOB, which cannot be compared.
    ``times`` specifies how log timestamps are stored: as SQL timestamps or as epoch microseconds.
    """

    url: str
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str | None = None
    times: Literal["timestamps", "micros"] = "timestamps"

    @classmethod
    def of_source(cls, source: str) -> tuple[Database, str]:
        """Parse ``<jdbc url>#<schema>.<table>[?<name>=<value>&...]`` into a database and a table name.

        Supported options are ``connections``, ``times`` and any JDBC properties.
        """
        url, _, fragment = source.rpartition("#")
        qualified_name, _, options = fragment.partition("?")
        schema, _, table = qualified_name.rpartition(".")
        if not (url and schema):
            raise ValueError("a database source must end in #<schema>.<table>")
        properties = dict(parse_qsl(options))
        connections = int(properties.pop("connections", cls.connections))
        time_format = properties.pop("times", cls.times)
        return cls(url, schema, properties, connections, times=time_format), table

    def read_log(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        period: Period | None = None,
    ) -> DataFrame:
        """Read a table and eagerly validate it against ``schema``, matching column names case-insensitively.

        Logs are read in parallel, partitioned by ``time``, with the ``period`` filter pushed down to the database.
        """
        query = f"SELECT * FROM {SCHEMA_PLACEHOLDER}.{table}"
        raw_df = self.read_query(spark, query)
        unpartitioned_df = self._conformed(raw_df, schema, table)
        if "time" not in schema.names:
            return unpartitioned_df
        (time_col,) = [name for name in raw_df.columns if name.lower() == "time"]
        to_db_time = F.unix_micros if self.times == "micros" else F.to_timestamp
        if period is None:
            with self._transaction(spark) as statement:
                quoted_col = "{0}{1}{0}".format(
                    statement.getConnection().getMetaData().getIdentifierQuoteString(),
                    time_col,
                )
            bounds_df = self.read_query(
                spark,
                query.replace(
                    "*", f"MIN({quoted_col}) AS low, MAX({quoted_col}) AS high"
                ),
            )
            period_filter = F.lit(True)
        else:
            lower, upper = (
                to_db_time(utc_midnight(day))
                for day in (date_literal(period.start), date_literal(period.end) + 1)
            )
            bounds_df = spark.range(1).select(lower, upper)
            period_filter = (F.col(time_col) >= lower) & (F.col(time_col) < upper)
        bounds = (
            bounds_df.toDF("low", "high")
            .selectExpr("string(low)", "string(high)")
            .first()
        )
        if bounds[0] is None:
            return unpartitioned_df
        return self._conformed(
            self.read_query(spark, query, (time_col, *bounds)).filter(period_filter),
            schema,
            table,
        )

    def _conformed(self, df: DataFrame, schema: StructType, table: str) -> DataFrame:
        df = df.toDF(*[name.lower() for name in df.columns])
        if self.times == "micros":
            timestamp_cols = [
                column.name for column in schema if column.dataType == INSTANT
            ]
            micros_cols = [
                name for name in timestamp_cols if (name, "bigint") in df.dtypes
            ]
            df = df.withColumns(
                {name: F.timestamp_micros(name) for name in micros_cols}
            )
        # Many databases ignore case or trailing spaces, so block string predicate pushdown with a no-op substr.
        df = df.withColumns(
            {
                name: F.substr(name, F.lit(1))
                for name, dtype in df.dtypes
                if dtype == "string"
            }
        )
        return conform_to_schema(df, schema, f"table {self.schema}.{table}").select(
            *schema.names
        )

    def append_log(self, log_df: DataFrame, table: str) -> None:
        """Append a log to a table, as the live system would. Task retries may insert duplicates."""
        timestamp_cols = [
            name
            for name, dtype in log_df.dtypes
            if dtype == "timestamp" and self.times == "micros"
        ]
        self._append(
            log_df.withColumns({name: F.unix_micros(name) for name in timestamp_cols}),
            f"{self.schema}.{table}",
        )

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        split: tuple[str, object, object] | None = None,
    ) -> DataFrame:
        """Read a query result with the database's column types. ``{db}`` is replaced with the schema name.

        ``split`` gives a numeric or date partition column and its approximate lower and upper
        bounds for a parallel read. Rows outside the bounds are still returned.
        """
        subquery = f"({query.replace(SCHEMA_PLACEHOLDER, self.schema)}) query_result"
        reader = (
            spark.read.format("jdbc")
            .option("fetchsize", JDBC_FETCH_SIZE)
            .options(**self.properties)
        )
        reader = reader.options(url=self.url, dbtable=subquery)
        if split is not None:
            partition_col, lower, upper = split
            reader = reader.options(
                partitionColumn=partition_col,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=self.connections,
            )
        return reader.load()

    def replace_rows(
        self, df: DataFrame, table: str, key_col: str = "event_date"
    ) -> None:
        """Delete the rows that match ``df`` on ``key_col``, then insert the distinct rows of ``df``.

        The table is created if it is missing. Executors write to a staging table, which is applied in
        one transaction, so readers never see a partial load and task retries create no duplicates.
        """
        target = f"{self.schema}.{table}"
        staging = f"{target}_{uuid.uuid4().hex[:12]}"
        for name in (target, staging):
            self._append(df.limit(0), name)
        try:
            self._append(df, staging)
            with self._transaction(df.sparkSession) as statement:
                quote = (
                    statement.getConnection().getMetaData().getIdentifierQuoteString()
                )
                quoted_key, *quoted_cols = [
                    f"{quote}{name}{quote}" for name in (key_col, *df.columns)
                ]
                columns = ", ".join(quoted_cols)
                statement.execute(
                    f"DELETE FROM {target} WHERE {quoted_key} IN (SELECT {quoted_key} FROM {staging})"
                )
                statement.execute(
                    f"INSERT INTO {target} ({columns}) SELECT DISTINCT {columns} FROM {staging}"
                )
        finally:
            with self._transaction(df.sparkSession) as statement:
                statement.execute(f"DROP TABLE {staging}")

    def _append(self, df: DataFrame, table: str) -> None:
        writer = df.write.option("numPartitions", self.connections)
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        if self.text_type and string_cols:
            writer = writer.option(
                "createTableColumnTypes",
                ", ".join(f"{name} {self.text_type}" for name in string_cols),
            )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database in the driver JVM, for running jobs without an external database.

    It is not visible to other processes, so it only works in local mode, and it is discarded when
    the application exits.
    """
    limitation = "an embedded database is visible only to the process that opened it"
    if not is_local_mode(spark):
        raise RuntimeError(
            f"{limitation}; on a cluster, pass the settings of a shared database"
        )
    logger.warning("using a stand-in for the database: %s", limitation)
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:feedlens_{uuid.uuid4().hex};create=true"
    # Derby timestamps use local time, which is ambiguous when daylight saving time ends.
    return Database(url, "reports", text_type="VARCHAR(32672)", times="micros")


@contextmanager
def embedded_logs(spark: SparkSession, **logs: DataFrame) -> Iterator[Database]:
    """Yield an embedded database with one table per keyword argument, and drop it on exit to free memory."""
    # Keep strings as CLOBs, which have no practical length limit.
    database = replace(create_embedded_database(spark), text_type=None)
    try:
        with database._transaction(spark) as statement:
            statement.execute(f"CREATE SCHEMA {database.schema}")
        run_concurrently(
            spark,
            *[
                partial(database.append_log, log_df, table)
                for table, log_df in logs.items()
            ],
        )
        yield database
    finally:
        # Derby reports a successful drop as an error.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(
                database.url.replace("create=true", "drop=true")
            )
