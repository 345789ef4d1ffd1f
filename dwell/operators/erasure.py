"""Erasing the history and credentials of soft-deleted users from a store.

Receipts are written before anything is erased, so that they are complete even
if the run is stopped: ``erasures`` holds a folder for each run with its
receipts and the new users table, and a mark once the run has finished.  A run
that finds an unfinished one finishes it and returns its receipts.  Every step
gives the same tables when it is done twice.

The users table cannot be replaced in parts.  Its new form is therefore kept in
the run's folder, from which it is taken if the table was lost halfway.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fixed
from ..sources import runs, tables
from .summary_store import LAYOUT, files_to_summarise, read_by_month, record_summarised

RECEIPTS = "user_id string, deleted_at timestamp, events long, summary_rows long, first_event timestamp, last_event timestamp"


def receipts(deleted: DataFrame, events: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per deleted user what ``events`` and ``summaries`` hold about them.

    ``deleted`` has ``user_id`` and ``deleted_at``.  Rows sharing an event id count once.
    """
    # Ids are counted in two steps, so that one very active user is shared by many tasks.
    per_id = events.join(deleted, "user_id", "left_semi").groupBy("user_id", "id").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    held = per_id.groupBy("user_id").agg(
        F.count("id").alias("events"), F.min("first").alias("first_event"), F.max("last").alias("last_event"))
    rows = summaries.join(deleted, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("summary_rows"))
    return deleted.join(held, "user_id", "left").join(rows, "user_id", "left").select(
        "user_id", "deleted_at", F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("summary_rows", F.lit(0)).alias("summary_rows"), "first_event", "last_event")


def without_users(table: DataFrame, gone: DataFrame, path: str, day: str, *order: str) -> None:
    """Remove the rows of the users ``gone`` from the table at ``path``, rewriting only the dates that hold any."""
    dates = fixed(table.join(gone, "user_id", "left_semi").select(day).distinct())
    kept = fixed(table.join(F.broadcast(dates), day, "left_semi").join(gone, "user_id", "left_anti"))
    tables.replace_dates(kept, dates, path, day, *order)


def erase_deleted_users(spark: SparkSession, store: str) -> DataFrame:
    """Erase what ``store`` holds about soft-deleted users; returns one receipt per user.

    Their events, archived ones too, and summary rows go, whatever their domain or date.  Their
    users rows stay, so that a later upload does not register them anew, but
    lose email and password.  Nothing changes for other users.
    """
    folder = posixpath.join(store, tables.ERASURES)
    events_path, users_path, summaries_path = (tables.table_path(store, t) for t in (tables.EVENTS, tables.USERS, tables.SUMMARIES))
    events = spark.read.schema(T.StructType([*tables.SCHEMAS[tables.EVENTS], T.StructField("event_date", T.DateType())])).parquet(events_path)
    summaries = read_by_month(spark, summaries_path)
    run = runs.unfinished(spark, folder)
    if run is None:
        run = uuid.uuid4().hex
        users = tables.read_stored(spark, store, tables.USERS)
        deleted = fixed(users.where(F.col("deleted_at").isNotNull()).select(F.col("id").alias("user_id"), "deleted_at"))
        receipts(deleted, runs.whole_log(spark, store), summaries).write.parquet(posixpath.join(folder, run, "receipts"))
        cleared = {c: F.when(F.col("deleted_at").isNull(), F.col(c)) for c in ("email", "password")}
        users.withColumns(cleared).write.parquet(posixpath.join(folder, run, "users"))
        runs.mark(spark, folder, "planned", run)
    given = spark.read.schema(RECEIPTS).parquet(posixpath.join(folder, run, "receipts"))
    gone = fixed(given.select("user_id"))
    covered = not files_to_summarise(spark, store, events)
    without_users(summaries, gone, summaries_path, *LAYOUT)
    for path in [events_path, *runs.archives(spark, store)]:
        without_users(spark.read.schema(events.schema).parquet(path), gone, path, "event_date", "id")
    if covered:  # the summaries of the events that are left are as good as before
        record_summarised(spark, store, tables.data_files(tables.read_stored(spark, store, tables.EVENTS)), "overwrite")
    users = spark.read.schema(tables.SCHEMAS[tables.USERS]).parquet(posixpath.join(folder, run, "users"))
    if tables.table_exists(spark, users_path):  # with those who came after an unfinished run
        users = users.unionByName(tables.read_stored(spark, store, tables.USERS).join(users.select("id"), "id", "left_anti"))
    fixed(users).write.mode("overwrite").parquet(users_path)
    runs.mark(spark, folder, "done", run)
    return given
