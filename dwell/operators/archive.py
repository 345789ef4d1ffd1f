"""Moving old events out of the event log.

A visit can start before the cutoff and end after it, or still be open.  Its
``active`` event is *carried*: it stays in the log, so that the days from the
cutoff on keep their summaries.  A user has one such event at most.

The archive is written before the log is touched, together with one receipt per
user and the carried events.  A run that was stopped later is finished by the
next one, which returns its receipts.  Stored summaries stay as they are;
refreshes and replay checks read the archive along with the log.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fixed
from ..sources import runs, tables
from .event_log import clean_events
from .summary_store import files_to_summarise, record_summarised
from .visits import VISITS_SQL, build_visits

DATED_EVENTS = T.StructType([*tables.SCHEMAS[tables.EVENTS], T.StructField("event_date", T.DateType())])
RECEIPTS = "user_id string, archived_events long, first_event timestamp, last_event timestamp, carried_id long"


def carried_events(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """``user_id`` and ``carried_id`` of the visits that start before ``cutoff`` (a UTC midnight) and do not end by then.

    Events after the cutoff do not matter: what ends such a visit comes later.
    """
    midnight = F.lit(dt.datetime.combine(cutoff, dt.time(), dt.timezone.utc)).cast("timestamp")
    visits = build_visits(clean_events(events.where(F.col("timestamp") <= midnight)))
    return visits.where(F.col("end").isNull() & (F.col("start") < midnight)).select("user_id", F.col("visit_id").alias("carried_id"))


def receipts(archived: DataFrame, carried: DataFrame) -> DataFrame:
    """Per user what ``archived`` holds, with the id of the user's carried event.  Rows sharing an id count once."""
    # Ids are counted in two steps, so that one very active user is shared by many tasks.
    per_id = archived.groupBy("user_id", "id").agg(F.min("timestamp").alias("at"))
    held = per_id.groupBy("user_id").agg(
        F.count("id").alias("archived_events"), F.min("at").alias("first_event"), F.max("at").alias("last_event"))
    return held.join(carried, "user_id", "left")


def archive_events(spark: SparkSession, store: str, cutoff: dt.date) -> DataFrame:
    """Move the events of ``store`` from before ``cutoff`` to its archive; returns one receipt per user.

    Events of every domain and type move, but for carried ones.
    """
    folder, log_path = posixpath.join(store, tables.ARCHIVES), tables.table_path(store, tables.EVENTS)
    log = spark.read.schema(DATED_EVENTS).parquet(log_path)
    covered = not files_to_summarise(spark, store, log)
    run = runs.unfinished(spark, folder)
    if run is None:
        run = uuid.uuid4().hex
        plan = posixpath.join(folder, run)
        carried = fixed(carried_events(log.where(F.col("event_date") <= F.lit(cutoff)), cutoff))
        old, ids = log.where(F.col("event_date") < F.lit(cutoff)), carried.select(F.col("carried_id").alias("id"))
        old.join(ids, "id", "left_semi").select(*DATED_EVENTS.names).write.parquet(posixpath.join(plan, "carried"))
        tables.write_dated(old.join(ids, "id", "left_anti"), posixpath.join(plan, "events"), "errorifexists", "event_date", "id")
        archived = spark.read.schema(DATED_EVENTS).parquet(posixpath.join(plan, "events"))
        receipts(archived, carried).write.parquet(posixpath.join(plan, "receipts"))
        runs.mark(spark, folder, "planned", run)
    plan = posixpath.join(folder, run)
    archived, carried = (spark.read.schema(DATED_EVENTS).parquet(posixpath.join(plan, part)) for part in ("events", "carried"))
    dates = fixed(archived.select("event_date").distinct())
    # Carried events come from the plan, in case a stopped run has removed them; others have arrived since.
    arrived = log.join(F.broadcast(dates), "event_date", "left_semi").join(  # calendar days
        archived.select("id").unionAll(carried.select("id")), "id", "left_anti")
    kept = arrived.unionByName(carried.join(F.broadcast(dates), "event_date", "left_semi"))
    tables.replace_dates(fixed(kept), dates, log_path, "event_date", "id")
    if covered:  # the log holds nothing that the summaries lack
        record_summarised(spark, store, tables.data_files(tables.read_stored(spark, store, tables.EVENTS)), "overwrite")
    runs.mark(spark, folder, "done", run)
    return spark.read.schema(RECEIPTS).parquet(posixpath.join(plan, "receipts"))


# SQL cross-check (DuckDB) of the receipts, for the cutoff 2026-04-06.
ARCHIVE_RECEIPTS_SQL = f"""
WITH carried AS (
    SELECT user_id, visit_id FROM ({VISITS_SQL}) v
    WHERE "start" < TIMESTAMP '2026-04-06' AND ("end" IS NULL OR "end" > TIMESTAMP '2026-04-06')
)
SELECT e.user_id, count(DISTINCT e.id) AS archived_events, min(e."timestamp") AS first_event,
       max(e."timestamp") AS last_event, any_value(c.visit_id) AS carried_id
FROM attention_events e LEFT JOIN carried c ON c.user_id = e.user_id
WHERE e."timestamp" < TIMESTAMP '2026-04-06' AND e.id NOT IN (SELECT visit_id FROM carried)
GROUP BY e.user_id
"""
