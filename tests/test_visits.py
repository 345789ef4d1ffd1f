import datetime as dt

import pytest
from pyspark.sql import functions as F

from dwell.operators.event_log import clean_events
from dwell.operators.reports import weekly_report
from dwell.operators.summary import daily_domain_summary, summarize_slices
from dwell.operators.visits import build_visits, cap_visits, split_by_day
from dwell.sources.tables import SCHEMAS, EVENTS

from . import timeline


def events_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS[EVENTS])


def summary_dict(df):
    return {
        (r.user_id, r.domain, r.date.isoformat()): (r.total_seconds, r.active_count)
        for r in df.collect()
    }


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600, 86400, 10**8])
def test_timeline_summary_any_bucket(spark, bucket_seconds):
    df = daily_domain_summary(events_df(spark, timeline.EVENTS), bucket_seconds=bucket_seconds)
    assert summary_dict(df) == timeline.SUMMARY


def test_timeline_visits(spark):
    visits = build_visits(clean_events(events_df(spark, timeline.EVENTS)))
    got = {
        r.visit_id: (r.domain, r.end.strftime("%Y-%m-%d %H:%M:%S.%f").removesuffix(".000000") if r.end else None, r.end_reason)
        for r in visits.collect()
    }
    assert got == timeline.VISITS


def test_timeline_weekly_report(spark):
    summary = daily_domain_summary(events_df(spark, timeline.EVENTS))
    got = {
        (r.user_id, r.week_start.isoformat()): (r.total_seconds, r.active_count, r.domains, r.days)
        for r in weekly_report(summary).collect()
    }
    assert got == timeline.WEEKLY


def test_late_event_rewrites_days(spark):
    rows = timeline.EVENTS + [timeline.LATE_EVENT]
    got = summary_dict(daily_domain_summary(events_df(spark, rows)))
    expected = dict(timeline.SUMMARY)
    expected[(timeline.B, "example.com", "2025-04-05")] = (1800, 1)
    del expected[(timeline.B, "example.com", "2025-04-06")]
    assert got == expected


def test_copies_and_raw_domains_do_not_change_summary(spark):
    # Exact copies of rows and raw (unnormalised) domain spellings.
    rows = list(timeline.EVENTS) + [timeline.EVENTS[2], timeline.EVENTS[7]]
    rows = [
        (i, u, f"  HTTPS://WWW.{d.upper()}/path " if i % 2 else d, t, s) for i, u, d, t, s in rows
    ]
    got = summary_dict(daily_domain_summary(events_df(spark, rows)))
    assert got == timeline.SUMMARY


def test_cap_shortens_long_visits(spark):
    visits = build_visits(clean_events(events_df(spark, timeline.EVENTS)))
    capped = {r.visit_id: r for r in cap_visits(visits, 1800).collect()}
    assert capped[15].end_reason == "capped"
    assert (capped[15].end - capped[15].start) == dt.timedelta(seconds=1800)
    assert capped[10].end is None and capped[10].end_reason == "open"
    assert capped[1].end_reason == "inactive"


def test_slices_sum_to_visit_length(spark):
    visits = build_visits(clean_events(events_df(spark, timeline.EVENTS)))
    slices = split_by_day(visits)
    per_visit = slices.groupBy("visit_id").agg(F.sum("micros").alias("micros"))
    lengths = visits.select(
        "visit_id", F.coalesce(F.unix_micros("end") - F.unix_micros("start"), F.lit(0)).alias("length")
    )
    bad = per_visit.join(lengths, "visit_id").where(F.col("micros") != F.col("length"))
    assert bad.count() == 0
    assert slices.where(F.col("slice_end") > F.col("slice_start") + F.expr("INTERVAL 1 DAY")).count() == 0
