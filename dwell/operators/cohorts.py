"""Registered users among each other: how their time compares, and how long they keep using the tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.calendar import utc_date, week_start
from ..session import fixed
from .reports import _CATEGORY_CTE, _with_summary, category_report, with_week


def peer_comparison(summary: DataFrame, users: DataFrame, mapping: DataFrame, categories: DataFrame) -> DataFrame:
    """Each member's weekly time per category beside that of all members active in the week.

    Members are registered and not deleted.  ``share_below`` is the share of the
    other ``peers`` with less time in the category; those without any count as
    0 seconds.  It is NULL for a member without peers.

    Ranks come from the number of members per value, so that a week's members
    are never put in order: there are at most as many values as seconds in a week.
    """
    members = users.where(F.col("email").isNotNull() & F.col("deleted_at").isNull()).select(F.col("id").alias("user_id"))
    own = fixed(summary.join(members, "user_id", "left_semi"))
    peers = with_week(own).select("week_start", "user_id").distinct().groupBy("week_start").agg(F.count(F.lit(1)).alias("peers"))
    spent = fixed(category_report(own, mapping, categories, "week").select("user_id", "category", "week_start", "total_seconds"))

    key = ["week_start", "category"]
    per_value = spent.groupBy(*key, "total_seconds").agg(F.count(F.lit(1)).alias("n"))
    less = Window.partitionBy(*key).orderBy("total_seconds").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*key)
    ranked = per_value.select(*key, "total_seconds", F.coalesce(F.sum("n").over(less), F.lit(0)).alias("below"), F.sum("n").over(every).alias("n"))
    silent = F.when(F.col("total_seconds") > 0, F.col("peers") - F.col("n")).otherwise(F.lit(0))  # peers without the category
    values = ranked.join(peers, "week_start").select(
        *key, "total_seconds", "peers", F.try_divide(F.col("below") + silent, F.col("peers") - 1).alias("share_below"))
    return spent.join(values, [*key, "total_seconds"]).select(
        "user_id", "category", "week_start", "total_seconds", "peers", "share_below")


def user_retention(summary: DataFrame, users: DataFrame) -> DataFrame:
    """Users of each registration week that are active in that and each later week.

    Registered users have an email, deleted ones included.  Weeks start on Monday (UTC).
    """
    registered = users.where(F.col("email").isNotNull()).select(
        F.col("id").alias("user_id"), week_start(utc_date(F.col("created_at"))).alias("cohort_week"))
    sizes = registered.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = with_week(summary).select("user_id", "week_start").distinct().join(registered, "user_id").where("week_start >= cohort_week")
    counted = active.groupBy("cohort_week", "week_start").agg(F.count(F.lit(1)).alias("active_users"))
    return counted.join(sizes, "cohort_week").select(
        "cohort_week", "week_start", (F.date_diff("week_start", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


# SQL cross-checks (DuckDB).
PEER_COMPARISON_SQL = _with_summary("""SELECT s.user_id, s.category, s.week_start, s.total_seconds, p.peers,
       (SELECT count(*) FROM active a LEFT JOIN spent o
          ON o.user_id = a.user_id AND o.week_start = a.week_start AND o.category = s.category
        WHERE a.week_start = s.week_start AND coalesce(o.total_seconds, 0) < s.total_seconds) / nullif(p.peers - 1, 0) AS share_below
FROM spent s JOIN (SELECT week_start, count(*) AS peers FROM active GROUP BY week_start) p ON p.week_start = s.week_start""", _CATEGORY_CTE + """,
own AS (
  SELECT c.*, CAST(date_trunc('week', date) AS DATE) AS week_start FROM categorized c
  WHERE user_id IN (SELECT id FROM users WHERE email IS NOT NULL AND deleted_at IS NULL)
),
active AS (SELECT DISTINCT week_start, user_id FROM own),
spent AS (SELECT user_id, category, week_start, sum(total_seconds) AS total_seconds FROM own GROUP BY ALL)""")

USER_RETENTION_SQL = _with_summary("""SELECT r.cohort_week, a.week_start, CAST((a.week_start - r.cohort_week) // 7 AS INTEGER) AS weeks_since,
       any_value(c.n) AS cohort_users, count(*) AS active_users, count(*) / any_value(c.n) AS retention
FROM registered r JOIN active a ON a.user_id = r.id AND a.week_start >= r.cohort_week
JOIN (SELECT cohort_week, count(*) AS n FROM registered GROUP BY cohort_week) c ON c.cohort_week = r.cohort_week
GROUP BY r.cohort_week, a.week_start""", """,
registered AS (
  SELECT id, CAST(date_trunc('week', make_timestamp(epoch_us(created_at))) AS DATE) AS cohort_week FROM users WHERE email IS NOT NULL
),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week_start FROM summary)""")
