"""Shape of the flagship plan: what would matter on a large cluster."""

import os
import re

from pyspark.sql import functions as F

from dwell.operators.audits import audit_unique_key
from dwell.operators.event_log import resent_events
from dwell.operators.sessions import domain_switches
from dwell.operators.summary import daily_domain_summary
from dwell.operators.visits import build_visits
from dwell.plans import logs, reports


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_scans_once_with_pruned_columns_and_pushed_filters(spark, data_dir):
    plan = physical_plan(logs.daily_domain_summary(spark, os.path.join(data_dir, "sf0.001")))
    scans = re.findall(r"FileScan parquet [^\n]*attention_events[^\n]*", plan)
    assert len(scans) == 1, plan
    scan = scans[0]
    assert "ReadSchema: struct<id:bigint,user_id:string,domain:string,event_type:string,timestamp:timestamp>" in scan
    for pushed in ("IsNotNull(user_id)", "IsNotNull(timestamp)", "In(event_type, [active,inactive])"):
        assert pushed in scan


def test_summary_windows_are_split_by_time_bucket(spark, data_dir):
    plan = physical_plan(logs.daily_domain_summary(spark, os.path.join(data_dir, "sf0.001")))
    event_window = re.search(r"Window \[lag\(id[^\n]*\], \[(user_id#\d+), (bucket#\d+L?)\]", plan)
    assert event_window is not None, plan
    # Shuffles: events by (user, bucket); aggregated facts by their keys;
    # facts by user for the tail resolution, slices apart by date; the final sum.
    assert plan.count("Exchange hashpartitioning") == 4, plan
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+, slice_day#\d+L?, ", plan), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_category_lookup_is_broadcast(spark, data_dir):
    plan = physical_plan(reports.category_report_daily(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_events_are_dealt_out_before_copies_are_dropped(spark, data_dir):
    plan = physical_plan(logs.scrub_to_domains(spark, os.path.join(data_dir, "sf0.001")))
    above, below = plan.split("Exchange hashpartitioning")  # one shuffle
    assert "Aggregate" in above and "Aggregate" not in below, plan


def made_up_events(spark):
    return spark.range(8).select(
        "id", F.format_string("user %d", F.col("id") % 2).alias("user_id"), F.format_string("site%d.test", "id").alias("domain"),
        F.when(F.col("id") < 7, "active").otherwise("inactive").alias("event_type"), F.timestamp_seconds("id").alias("timestamp"))


def test_events_of_one_user_are_spread_after_a_join_by_user(spark):
    """Rows joined by user lie together, but a busy user's events must not be put in order by one task."""
    events = made_up_events(spark)
    kept = events.join(events.select("user_id").hint("merge"), "user_id", "left_semi")
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+, bucket#", physical_plan(daily_domain_summary(kept)))


def test_event_log_is_shuffled_once_for_visits(spark, tmp_path):
    made_up_events(spark).write.parquet(str(tmp_path / "events"))
    visits = build_visits(spark.read.parquet(str(tmp_path / "events")))
    assert len(visits.collect()) == 7
    assert physical_plan(visits).partition("Initial Plan")[0].count("FileScan") == 1


def test_unique_values_are_not_gathered_ahead_of_the_shuffle(spark):
    """Nearly all ids and contents are unique: a table of them in memory would save nothing."""
    events = made_up_events(spark)
    for rows in (resent_events(events), audit_unique_key("attention_events", events, "timestamp")):
        assert "Aggregate" not in physical_plan(rows).rpartition("Exchange ")[2]


def test_next_domain_is_carried_along(spark):
    """A frame of all following rows is read anew for each row, which is quadratic in a user's buckets."""
    visits = made_up_events(spark).select(
        "user_id", F.col("id").alias("visit_id"), "domain", F.col("timestamp").alias("start"),
        F.col("timestamp").alias("end"), F.lit("switch").alias("end_reason"))
    assert "unboundedfollowing" not in physical_plan(domain_switches(visits)).lower()
