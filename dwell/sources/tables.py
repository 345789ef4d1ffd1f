"""The stored tables and their layout.

A *store* is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of part files).  Event
tables written by this package are partitioned by their UTC date column so
that date filters prune whole folders.  The summary table is partitioned by
month: one event with a far-off time makes a visit of years, and a folder for
each of its days would cost more than all other rows.
"""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USERS = "users"
CATEGORIES = "domain_categories"
CATEGORY_MAPPING = "domain_category_mapping"
EVENTS = "attention_events"
SUMMARIES = "daily_domain_summaries"
BATCHES = "event_batches"
REJECTIONS = "rejected_batches"
INVALID_EVENTS = "invalid_events"
SUMMARISED_FILES = "summarised_files"
ISSUED_REPORTS = "issued_reports"
ERASURES = "erasures"
ARCHIVES = "event_archives"

SCHEMAS: dict[str, T.StructType] = {
    USERS: T.StructType([
        T.StructField("id", T.StringType(), False),
        T.StructField("email", T.StringType()),
        T.StructField("password", T.StringType()),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("deleted_at", T.TimestampType()),
    ]),
    CATEGORIES: T.StructType([
        T.StructField("id", T.IntegerType(), False),
        T.StructField("name", T.StringType(), False),
    ]),
    CATEGORY_MAPPING: T.StructType([
        T.StructField("domain", T.StringType(), False),
        T.StructField("category_id", T.IntegerType(), False),
    ]),
    EVENTS: T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("user_id", T.StringType(), False),
        T.StructField("domain", T.StringType(), False),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
    ]),
    SUMMARIES: T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("user_id", T.StringType(), False),
        T.StructField("domain", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("total_seconds", T.LongType(), False),
        T.StructField("active_count", T.LongType(), False),
        T.StructField("generated_at", T.TimestampType(), False),
    ]),
    BATCHES: T.StructType([
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("user_header", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType(), False),
    ]),
    REJECTIONS: T.StructType([
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("pos", T.IntegerType()),
        T.StructField("field", T.StringType(), False),
        T.StructField("code", T.StringType(), False),
        T.StructField("message", T.StringType(), False),
    ]),
}

# Partition column of the tables this package writes.
PARTITION_COLUMNS = {EVENTS: "event_date", SUMMARIES: "month", REJECTIONS: "received_date"}


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of a store folder."""
    return spark.read.parquet(table_path(root, name))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table that this package writes, with its declared columns.

    A partitioned table without rows has no files to infer columns from, so
    the schema is given.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def write_dated(rows: DataFrame, path: str, mode: str, *order: str) -> None:
    """Write ``rows`` partitioned by the date column ``order[0]``, a day or the first of a month.

    Rows are dealt out by ranges of ``order`` first, so that each task writes
    to few dates and a busy date is shared by several tasks.
    """
    rows.repartitionByRange(*order).write.mode(mode).partitionBy(order[0]).parquet(path)


def replace_dates(rows: DataFrame, dates: DataFrame, path: str, *order: str) -> None:
    """Replace the partitions of ``dates`` (one column) in the table at ``path`` by ``rows``.

    The table is partitioned by ``order[0]``.  Both inputs must be fixed, since
    they are usually read from that table.  Partitions that get no rows are
    left with an empty file.  Running it again with the same rows is harmless.
    """
    day, spark = order[0], rows.sparkSession
    if not rows.isEmpty():
        rows.repartitionByRange(*order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)
    emptied = dates.toDF(day).join(rows.select(day).distinct(), day, "left_anti")
    nothing = spark.createDataFrame([], rows.drop(day).schema)
    for row in emptied.collect():  # calendar days
        nothing.coalesce(1).write.mode("overwrite").parquet(posixpath.join(path, f"{day}={row[0]}"))


def data_files(table: DataFrame) -> list[str]:
    """The files that ``table`` is read from, as Spark has listed them."""
    return [unquote(name) for name in table.inputFiles()]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, checked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def init_tables(spark: SparkSession, root: str) -> list[str]:
    """Create every table of a store that does not exist yet, empty.

    Tables get the layout the writers use: the event log partitioned by
    ``event_date``, summaries by ``month`` and the quarantine by
    ``received_date``.  Returns the names of the tables created; existing
    tables are never touched.
    """
    from pyspark.sql import functions as F

    created = []
    for name, schema in SCHEMAS.items():
        path = table_path(root, name)
        if table_exists(spark, path):
            continue
        empty = spark.createDataFrame([], schema)
        partition = PARTITION_COLUMNS.get(name)
        if partition and partition not in schema.fieldNames():
            empty = empty.withColumn(partition, F.lit(None).cast("date"))
        writer = empty.write.mode("errorifexists")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(path)
        created.append(name)
    return created
