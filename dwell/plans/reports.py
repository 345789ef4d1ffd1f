"""Report jobs: each computes the daily domain summary of the stored log
and reduces it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..operators import cohorts
from ..operators import habits as habit_ops
from ..operators import reports as ops
from ..operators.summary import SUMMARY_COLUMNS
from ..session import fixed
from . import common


def categorize_events(spark: SparkSession, root: str) -> DataFrame:
    """Every summary row with the category of its domain."""
    return ops.categorize(common.summary(spark, root), common.mapping(spark, root), common.categories(spark, root))


def exclude_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary without the rows of soft-deleted users, for reporting."""
    return ops.exclude_deleted_users(common.summary(spark, root), common.users(spark, root)).select(*SUMMARY_COLUMNS)


def domain_totals(spark: SparkSession, root: str, start_date: str | None = None,
                  end_date: str | None = None) -> DataFrame:
    """Time and visits per user and domain over an inclusive date range (open ends when omitted)."""
    return ops.domain_totals(common.summary(spark, root), start_date, end_date)


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily usage per user: seconds, visits and number of domains."""
    return ops.daily_report(common.summary(spark, root))


def weekly_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly usage per user over Monday-based UTC weeks: seconds, visits, domains and active days."""
    return ops.weekly_report(common.summary(spark, root))


def category_report_daily(spark: SparkSession, root: str) -> DataFrame:
    """Seconds, visits and domains per user, category and day."""
    return ops.category_report(common.summary(spark, root), common.mapping(spark, root),
                               common.categories(spark, root), "day")


def category_report_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Seconds, visits and domains per user, category and week."""
    return ops.category_report(common.summary(spark, root), common.mapping(spark, root),
                               common.categories(spark, root), "week")


def top_domains_daily(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each user's ``k`` busiest domains per day with their share of the day."""
    return ops.top_domains(common.summary(spark, root), "day", k)


def top_domains_weekly(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each user's ``k`` busiest domains per week with their share of the week."""
    return ops.top_domains(common.summary(spark, root), "week", k)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with any attention per UTC day, with their total time and visits."""
    return ops.active_users(common.summary(spark, root), "day")


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with any attention per Monday-based week, with their total time and visits."""
    return ops.active_users(common.summary(spark, root), "week")


def domain_daily_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users, seconds and visits per domain and day."""
    return ops.domain_daily_popularity(common.summary(spark, root))


def uncategorized_domains(spark: SparkSession, root: str) -> DataFrame:
    """Domains without a category ranked by total time, to guide extending the mapping."""
    return ops.uncategorized_domains(common.summary(spark, root), common.mapping(spark, root),
                                     common.categories(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per known user id: account state and overall activity in the log."""
    return ops.user_activity_summary(common.events(spark, root), common.summary(spark, root),
                                     common.users(spark, root))


def habit_profile(spark: SparkSession, root: str, weeks: int = habit_ops.DEFAULT_WEEKS) -> DataFrame:
    """Per user, domain and week: time, visits, the user's week total and a trailing baseline."""
    return habit_ops.habit_profile(common.summary(spark, root), weeks)


def suggestions(spark: SparkSession, root: str, weeks: int = habit_ops.DEFAULT_WEEKS,
                thresholds: habit_ops.SuggestionThresholds = habit_ops.SuggestionThresholds()) -> DataFrame:
    """Habit-based suggestions: one row per rule that holds for a user, domain and week."""
    return habit_ops.suggestions(habit_ops.habit_profile(common.summary(spark, root), weeks), thresholds)


def peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each registered user's weekly time per category beside that of the other registered users."""
    return cohorts.peer_comparison(common.summary(spark, root), common.users(spark, root), common.mapping(spark, root),
                                   common.categories(spark, root))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who registered in a week, how many are active in that and each later week."""
    return cohorts.user_retention(common.summary(spark, root), common.users(spark, root))


def weekly_digest(spark: SparkSession, root: str) -> DataFrame:
    """One row per user and week: totals, top domain, top category, suggestions fired.

    Four reductions read the summary, each needing different columns, so
    the optimizer would prune four different plans and build the visits
    four times; the summary is fixed once (under the shared
    ``spark.checkpoint.dir``) and the reductions read it.
    """
    summary = fixed(common.summary(spark, root))
    weekly = ops.weekly_report(summary)
    top_domain = ops.top_domains(summary, "week", 1).select(
        "user_id", "week_start", F.col("domain").alias("top_domain")
    )
    per_category = ops.category_report(summary, common.mapping(spark, root), common.categories(spark, root), "week")
    best = Window.partitionBy("user_id", "week_start").orderBy(F.col("total_seconds").desc(), F.col("category").asc())
    top_category = per_category.select(
        "user_id", "week_start", F.col("category").alias("top_category"),
        F.row_number().over(best).alias("rn"),
    ).where("rn = 1").drop("rn")
    fired = habit_ops.suggestions(habit_ops.habit_profile(summary)).groupBy("user_id", "week_start").agg(
        F.count(F.lit(1)).alias("suggestions")
    )
    keys = ["user_id", "week_start"]
    return (
        weekly.join(top_domain, keys, "left")
        .join(top_category, keys, "left")
        .join(fired, keys, "left")
        .select(
            "user_id", "week_start", "total_seconds", "active_count", "domains",
            "top_domain", "top_category",
            F.coalesce(F.col("suggestions"), F.lit(0)).cast("long").alias("suggestions"),
        )
    )


def _weekly_digest_sql() -> str:
    from ..operators.habits import _profile_cte
    from ..operators.reports import _CATEGORY_CTE

    return f"""WITH {_profile_cte()}{_CATEGORY_CTE},
weekly AS (
  SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(total_seconds) AS total_seconds,
         sum(active_count) AS active_count, count(DISTINCT domain) AS domains
  FROM summary GROUP BY ALL
),
top_domain AS (
  SELECT user_id, week_start, arg_min(domain, (-seconds, domain)) AS top_domain
  FROM (SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week_start, domain, sum(total_seconds) AS seconds
        FROM summary GROUP BY ALL)
  GROUP BY ALL
),
top_category AS (
  SELECT user_id, week_start, arg_min(category, (-seconds, category)) AS top_category
  FROM (SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week_start, category, sum(total_seconds) AS seconds
        FROM categorized GROUP BY ALL)
  GROUP BY ALL
),
fired AS (
  SELECT user_id, week_start, count(*) AS suggestions FROM (
    SELECT user_id, week_start FROM profile WHERE seconds >= 3600 AND 2 * seconds >= user_week_seconds
    UNION ALL SELECT user_id, week_start FROM profile WHERE visits >= 20 AND seconds < 60 * visits
    UNION ALL SELECT user_id, week_start FROM profile
      WHERE baseline IS NOT NULL AND seconds >= 1.5 * baseline AND seconds - baseline >= 1800)
  GROUP BY ALL
)
SELECT w.user_id, w.week_start, w.total_seconds, w.active_count, w.domains, d.top_domain, c.top_category,
       coalesce(f.suggestions, 0) AS suggestions
FROM weekly w
LEFT JOIN top_domain d USING (user_id, week_start)
LEFT JOIN top_category c USING (user_id, week_start)
LEFT JOIN fired f USING (user_id, week_start)"""


# SQL cross-check (DuckDB) with default parameters.
WEEKLY_DIGEST_SQL = _weekly_digest_sql()
