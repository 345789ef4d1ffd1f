"""Habit profile and suggestions, from the daily domain summary.

The profile has one row per user, domain and Monday-based week.  Its
baseline is the domain's seconds over the previous ``weeks`` weeks,
with missing weeks counted as 0, integer-divided by the number of those
weeks that lie on or after the user's first week.  Windows here are
partitioned by user and domain, or by user and week, so their size is
bounded by the weeks and domains of one user, not by the events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.calendar import week_start
from ..session import fixed

DEFAULT_WEEKS = 4


@dataclass(frozen=True)
class SuggestionThresholds:
    """Thresholds of the three suggestion rules."""

    dominant_min_seconds: int = 3600
    dominant_share: float = 0.5
    frequent_min_visits: int = 20
    frequent_max_avg_seconds: int = 60
    rising_ratio: float = 1.5
    rising_min_increase_seconds: int = 1800


def _week_number(col):
    """Whole weeks since the Monday 1970-01-05 (exact for Mondays)."""
    return F.floor((F.unix_date(col) - F.lit(4)) / F.lit(7)).cast("int")


def habit_profile(summary: DataFrame, weeks: int = DEFAULT_WEEKS) -> DataFrame:
    per_week = fixed(summary.groupBy("user_id", "domain", week_start(F.col("date")).alias("week_start")).agg(
        F.sum("total_seconds").alias("seconds"),
        F.sum("active_count").alias("visits"),
    ).withColumn("week_no", _week_number(F.col("week_start"))))
    user_week = Window.partitionBy("user_id", "week_start")
    history = Window.partitionBy("user_id", "domain").orderBy("week_no").rangeBetween(-int(weeks), -1)
    # A user's first week comes from an aggregation: their whole history is never brought into one task.
    first_week = per_week.groupBy("user_id").agg(F.min("week_no").alias("first_week"))
    profiled = per_week.join(first_week, "user_id").select(
        "*",
        F.sum("seconds").over(user_week).alias("user_week_seconds"),
        (F.col("week_no") - F.col("first_week")).alias("week_index"),
        F.coalesce(F.sum("seconds").over(history), F.lit(0)).alias("earlier_seconds"),
    )
    divisor = F.least(F.lit(int(weeks)), F.col("week_index"))
    baseline = F.when(
        F.col("week_index") > 0,
        F.floor(F.col("earlier_seconds") / divisor).cast("long"),
    )
    return profiled.select(
        "user_id", "domain", "week_start", "seconds", "visits", "user_week_seconds",
        F.col("week_index").cast("int").alias("week_index"), baseline.alias("baseline"),
    )


def suggestions(profile: DataFrame, thresholds: SuggestionThresholds = SuggestionThresholds()) -> DataFrame:
    """One row per (user, week, domain, rule) for each rule that holds."""
    t = thresholds
    s, v, b = F.col("seconds"), F.col("visits"), F.col("baseline")
    rules = [
        ("dominant_domain",
         (s >= t.dominant_min_seconds) & (s >= F.lit(t.dominant_share) * F.col("user_week_seconds"))),
        ("frequent_checking",
         (v >= t.frequent_min_visits) & (s < F.lit(t.frequent_max_avg_seconds) * v)),
        ("rising_usage",
         b.isNotNull() & (s >= F.lit(t.rising_ratio) * b) & (s - b >= t.rising_min_increase_seconds)),
    ]
    fired = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return profile.select("user_id", "week_start", "domain", F.explode(fired).alias("rule"))


def _profile_cte(weeks: int = DEFAULT_WEEKS) -> str:
    from .visits import summary_cte

    return f"""{summary_cte()},
per_week AS (
  SELECT user_id, domain, CAST(date_trunc('week', date) AS DATE) AS week_start,
         sum(total_seconds) AS seconds, sum(active_count) AS visits
  FROM summary GROUP BY ALL
),
indexed AS (
  SELECT *, CAST((week_start - min(week_start) OVER (PARTITION BY user_id)) / 7 AS INTEGER) AS week_index,
         sum(seconds) OVER (PARTITION BY user_id, week_start) AS user_week_seconds
  FROM per_week
),
profile AS (
  SELECT p.user_id, p.domain, p.week_start, p.seconds, p.visits, p.user_week_seconds, p.week_index,
         CASE WHEN p.week_index > 0 THEN CAST(floor(coalesce(
           (SELECT sum(q.seconds) FROM per_week q
             WHERE q.user_id = p.user_id AND q.domain = p.domain
               AND q.week_start >= p.week_start - INTERVAL {int(weeks) * 7} DAY
               AND q.week_start < p.week_start), 0) / least({int(weeks)}, p.week_index)) AS BIGINT) END AS baseline
  FROM indexed p
)"""


# SQL cross-checks (DuckDB) with the default parameters.
HABIT_PROFILE_SQL = f"WITH {_profile_cte()}\nSELECT * FROM profile"

SUGGESTIONS_SQL = f"""WITH {_profile_cte()}
SELECT user_id, week_start, domain, 'dominant_domain' AS rule FROM profile
 WHERE seconds >= 3600 AND 2 * seconds >= user_week_seconds
UNION ALL
SELECT user_id, week_start, domain, 'frequent_checking' FROM profile
 WHERE visits >= 20 AND seconds < 60 * visits
UNION ALL
SELECT user_id, week_start, domain, 'rising_usage' FROM profile
 WHERE baseline IS NOT NULL AND seconds >= 1.5 * baseline AND seconds - baseline >= 1800"""
