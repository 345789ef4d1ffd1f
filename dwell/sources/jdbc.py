"""Bulk copy of the stored tables to and from a relational database.

The tables can live in a relational store (PostgreSQL in production,
SQLite in small setups).  These functions move them in bulk with Spark's
JDBC source and sink: reads are split into parallel range or predicate
queries so that no single connection carries a whole table, and writes
go out in batches from every partition.  The JDBC driver of the target
database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import utc_date
from . import tables

# Split column per table: a numeric key for range splits, or a UUID text
# key that is split by its first hexadecimal digit.
SPLIT_KEYS = {
    tables.EVENTS: ("id", "numeric"),
    tables.SUMMARIES: ("id", "numeric"),
    tables.USERS: ("id", "uuid"),
    tables.CATEGORIES: ("id", "numeric"),
    tables.CATEGORY_MAPPING: ("domain", None),
}

HEX_DIGITS = "0123456789abcdef"


def uuid_split_predicates(column: str) -> list[str]:
    """One predicate per leading hex digit, plus one for every other value.

    Together they cover each row exactly once, so a table keyed by UUID
    text can be read over sixteen parallel connections.
    """
    predicates = [f"lower(substr({column}, 1, 1)) = '{d}'" for d in HEX_DIGITS]
    listed = ", ".join(f"'{d}'" for d in HEX_DIGITS)
    predicates.append(f"({column} IS NULL OR lower(substr({column}, 1, 1)) NOT IN ({listed}))")
    return predicates


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              num_partitions: int = 16, fetch_size: int = 10_000) -> DataFrame:
    """Read one table in parallel.

    Numeric keys are split into ``num_partitions`` ranges between their
    minimum and maximum (one small query finds the bounds); UUID keys are
    split by leading digit; other tables are read over one connection.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    column, kind = SPLIT_KEYS.get(table, (None, None))
    if kind == "numeric":
        bounds = spark.read.jdbc(
            url, f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) bounds", properties=props
        ).collect()[0]
        if bounds.lo is not None and bounds.hi is not None and bounds.hi > bounds.lo:
            return spark.read.jdbc(
                url, table, column=column, lowerBound=int(bounds.lo), upperBound=int(bounds.hi) + 1,
                numPartitions=num_partitions, properties=props,
            )
    if kind == "uuid":
        return spark.read.jdbc(url, table, predicates=uuid_split_predicates(column), properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10_000,
               max_connections: int | None = None) -> None:
    """Write a DataFrame in batches; ``max_connections`` caps parallel writers."""
    if max_connections is not None and df.rdd.getNumPartitions() > max_connections:
        df = df.coalesce(max_connections)
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def copy_store_to_database(spark: SparkSession, root: str, url: str,
                           names=(tables.USERS, tables.CATEGORIES, tables.CATEGORY_MAPPING, tables.EVENTS),
                           mode: str = "append", properties: dict[str, str] | None = None) -> None:
    """Copy tables of a store folder into the database (users before events)."""
    for name in names:
        frame = tables.read_table(spark, root, name)
        columns = [f.name for f in tables.SCHEMAS[name].fields]
        write_jdbc(frame.select(*columns), url, name, mode=mode, properties=properties)


def copy_database_to_store(spark: SparkSession, url: str, root: str,
                           names=(tables.USERS, tables.CATEGORIES, tables.CATEGORY_MAPPING, tables.EVENTS),
                           properties: dict[str, str] | None = None) -> None:
    """Copy database tables into a new store folder; the event log is partitioned by date."""
    for name in names:
        frame = read_jdbc(spark, url, name, properties)
        writer = frame.write.mode("errorifexists")
        if name == tables.EVENTS:
            frame = frame.withColumn("event_date", utc_date(F.col("timestamp")))
            writer = frame.write.mode("errorifexists").partitionBy("event_date")
        writer.parquet(tables.table_path(root, name))
