"""Write path and summary store: replay safety, incremental refresh, streams.

Runs on the sf0.001 tables (copied into a fresh store per test) and on
event timelines built here.
"""

import datetime as dt
import os
import posixpath
import tempfile

from pyspark.sql import functions as F
from dwell.operators.summary import daily_domain_summary
from dwell.operators.uploads import rejected_batches, validated_batches
from dwell.plans import uploads as upload_jobs
from dwell.plans.uploads import append_events, ensure_users
from dwell.sources import tables
from dwell.sources.tables import EVENTS, SCHEMAS


def new_folder():
    return tempfile.mkdtemp(prefix="dwell-store-")


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


BODY = '{"data": [{"event": "active", "domain": "a.test", "timestamp": "2026-04-20T10:00:00Z"}]}'
RECEIVED = dt.datetime(2026, 4, 21, tzinfo=dt.timezone.utc)


def envelopes(spark, *bodies):
    """One envelope per body, made up for the test."""
    return spark.createDataFrame([(10**14 + k, None, body, RECEIVED) for k, body in enumerate(bodies)], SCHEMAS[tables.BATCHES])


def test_quarantine_without_rejections(spark):
    root = new_folder()
    envelopes(spark, BODY).write.parquet(tables.table_path(root, tables.BATCHES))
    assert upload_jobs.rejected_batches(spark, root).count() == 0


def test_added_users_and_events_are_stored_once(spark):
    root, store = new_folder(), new_folder()
    tables.init_tables(spark, store)
    envelopes(spark, BODY, BODY).write.parquet(tables.table_path(root, tables.BATCHES))
    for job, name in ((ensure_users, tables.USERS), (append_events, EVENTS)):
        added = job(spark, root, store)
        assert added.count() == 2
        assert rows_of(tables.read_stored(spark, store, name), ["id"]) == rows_of(added, ["id"])
        assert job(spark, root, store).count() == 0


def _arrive(df, folder, parts):
    ordered = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark").sql.Window.orderBy("id")))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)
