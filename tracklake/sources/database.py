"""Publish the warehouse to a relational database and read it back over JDBC."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracklake.model import NORMALISED_TABLES, SCHEMAS, Tables
from tracklake.session import run_in_parallel, is_local
from tracklake.sources.folders import generate_unique_name

log = logging.getLogger(__name__)

URL_SETTING = "spark.tracklake.jdbc.url"

_WRITE_ATTEMPTS = 3

# Derby cannot compare CLOB values, so the playlist join keys use its maximum-length
# VARCHAR instead.
_DERBY_JOIN_COLUMNS = ("library_id", "itunes_id")
_DERBY_LONGEST_TEXT = "varchar(32672)"


@dataclass(frozen=True)
class Database:
    """A schema in a database that all executors can reach.

    ``properties`` are Spark's JDBC options, such as ``user`` and ``password``. Each table is
    written and read over at most ``connections`` connections.
    """

    url: str = field(repr=False)
    schema: str = "music"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        _validate_identifier(self.schema, "schema")

    def publish(self, tables: Tables) -> None:
        """Overwrite the four normalised tables, creating the schema and tables if needed.

        Existing tables are truncated rather than dropped to preserve users' dependent views.
        """
        spark = tables.track.sparkSession
        self._create_schema(spark)
        run_in_parallel(
            spark,
            *(partial(self._copy, name, tables[name]) for name in NORMALISED_TABLES),
        )

    def tables(self, spark: SparkSession) -> Tables:
        """Read the four normalised tables, each range-partitioned by its ID column."""
        return Tables(lambda name: self._read(spark, name, f"{name}_id"))

    def playlist(self, spark: SparkSession, view: str) -> DataFrame:
        """Read a user-defined table or view, range-partitioned by ``row_number``."""
        _validate_identifier(view, "view")
        return self._read(spark, view, "row_number")

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Run one statement in the database, such as ``CREATE VIEW``."""
        with closing(self._connect(spark)) as connection:
            connection.createStatement().executeUpdate(statement)

    def _copy(self, name: str, rows: DataFrame) -> None:
        """Write the table and verify its row count, retrying on a mismatch.

        If an executor is lost just after it commits, the task retry writes duplicate rows.
        """
        spark, expected = rows.sparkSession, rows.count()
        count_query = f"(SELECT count(*) AS copied FROM {self.schema}.{name}) counting"
        for _ in range(_WRITE_ATTEMPTS):
            self._write(name, rows)
            (actual,) = self._load(spark, count_query).first()
            if actual == expected:
                return
            log.warning(
                "%s has %d rows instead of %d; writing it again", name, actual, expected
            )
        raise RuntimeError(f"could not publish exactly the {expected} rows of {name}")

    def _write(self, name: str, rows: DataFrame) -> None:
        columns = StructType.fromDDL(SCHEMAS[name]).names
        writer = rows.select(*columns).write.format("jdbc").mode("overwrite")
        if self.url.startswith("jdbc:derby:"):
            join_keys = [key for key in _DERBY_JOIN_COLUMNS if key in columns]
            column_types = ", ".join(
                f"{key} {_DERBY_LONGEST_TEXT}" for key in join_keys
            )
            writer = writer.option("createTableColumnTypes", column_types)
        options = self._options(f"{self.schema}.{name}")
        writer.options(truncate=True, numPartitions=self.connections, **options).save()

    def _read(self, spark: SparkSession, name: str, key: str) -> DataFrame:
        table = f"{self.schema}.{name}"
        bounds_query = (
            f'(SELECT min("{key}") AS low, max("{key}") AS high FROM {table}) bounds'
        )
        low, high = self._load(spark, bounds_query).first()
        if low == high:
            return self._load(spark, table)
        range_options = {
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return self._load(spark, table, partitionColumn=key, **range_options)

    def _load(self, spark: SparkSession, table: str, **ranges: object) -> DataFrame:
        return (
            spark.read.format("jdbc").options(**self._options(table), **ranges).load()
        )

    def _options(self, table: str) -> dict[str, str]:
        defaults = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        return {**defaults, **self.properties, "url": self.url, "dbtable": table}

    def _connect(self, spark: SparkSession) -> JavaObject:
        java = spark._jvm.java
        connection_properties = java.util.Properties()
        connection_properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, connection_properties)

    def _create_schema(self, spark: SparkSession) -> None:
        """Create the schema if it does not exist, since Spark's JDBC writer only creates tables."""
        with closing(self._connect(spark)) as connection:
            schemas = connection.getMetaData().getSchemas()
            while schemas.next():
                if schemas.getString(1).lower() == self.schema.lower():
                    return
        self.execute(spark, f"CREATE SCHEMA {self.schema}")


def get_session_database(spark: SparkSession, schema: str = "music") -> Database:
    """Return the database configured by ``spark.tracklake.jdbc.url``.

    If the URL is unset, a local session falls back to a new in-memory Derby database. That database
    is only visible to the driver process, so the URL is required on a cluster.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(url, schema)
    if not is_local(spark):
        raise ValueError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(
        f"jdbc:derby:memory:tracklake_{generate_unique_name()};create=true", schema
    )


def _validate_identifier(name: str, kind: str) -> None:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"not a plain {kind} name: {name!r}")
