"""Reports computed from the daily domain summary ``S``.

Every report sums summary rows, so it reconciles exactly with ``S``.
Week-based reports use Monday-based UTC weeks: a visit that crosses
into a new week counts its time in both weeks and its visit only in the
week it started, because that is how ``S`` splits it.

Category lookups join the summary with the two fixed-size lookup tables
(``domain_category_mapping`` and ``domain_categories``).  They are
broadcast: their size does not grow with the event log, and
``categorize`` checks the optimizer's size estimate before it hints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.calendar import week_start
from .ranking import global_row_number

UNCATEGORIZED = "uncategorized"

# Largest lookup, by the optimizer's size estimate, that is broadcast;
# larger lookups are joined with a shuffle.
MAX_BROADCAST_LOOKUP_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes; no job runs)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def with_week(summary: DataFrame) -> DataFrame:
    return summary.withColumn("week_start", week_start(F.col("date")))


def domain_totals(summary: DataFrame, start_date: str | None = None,
                  end_date: str | None = None) -> DataFrame:
    """Time and visits per user and domain over an inclusive date range.

    ``None`` leaves that end of the range open.
    """
    in_range = summary
    if start_date is not None:
        in_range = in_range.where(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        in_range = in_range.where(F.col("date") <= F.lit(end_date).cast("date"))
    return in_range.groupBy("user_id", "domain").agg(
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("active_count").alias("active_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def daily_report(summary: DataFrame) -> DataFrame:
    """Seconds, visits and domains used per user and day."""
    return summary.groupBy("user_id", "date").agg(
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("active_count").alias("active_count"),
        F.count(F.lit(1)).alias("domains"),
    )


def weekly_report(summary: DataFrame) -> DataFrame:
    """Seconds, visits, distinct domains and active days per user and week.

    Pre-aggregates to one row per (user, week, domain) so that distinct
    domains are a plain count; distinct days are a 7-bit weekday mask
    combined with ``bit_or``, so no distinct aggregate or list is needed.
    """
    weekday_bit = F.pow(F.lit(2), F.datediff(F.col("date"), F.col("week_start"))).cast("int")
    per_domain = with_week(summary).groupBy("user_id", "week_start", "domain").agg(
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("active_count").alias("active_count"),
        F.bit_or(weekday_bit).alias("weekdays"),
    )
    return per_domain.groupBy("user_id", "week_start").agg(
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("active_count").alias("active_count"),
        F.count(F.lit(1)).alias("domains"),
        F.bit_count(F.bit_or("weekdays")).cast("long").alias("days"),
    )


def category_lookup(mapping: DataFrame, categories: DataFrame) -> DataFrame:
    """``domain -> category`` name for mapping rows whose category exists."""
    return mapping.join(
        categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")),
        "category_id",
        "inner",
    ).select("domain", "category").dropDuplicates(["domain"])


def categorize(df: DataFrame, mapping: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category`` by exact domain match; unmapped domains are ``uncategorized``.

    A left join on a lookup with unique domains, so the row count is kept.
    """
    lookup = category_lookup(mapping, categories)
    # The estimate of a join is the product of its sides; the lookup holds at most their sum.
    if estimated_size_bytes(mapping) + estimated_size_bytes(categories) <= MAX_BROADCAST_LOOKUP_BYTES:
        lookup = F.broadcast(lookup)
    return df.join(lookup, "domain", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit(UNCATEGORIZED))
    ).select(*df.columns, "category")


def category_report(summary: DataFrame, mapping: DataFrame, categories: DataFrame,
                    period: str = "day") -> DataFrame:
    """Seconds, visits and domains per user, category and day or week."""
    rows = categorize(summary, mapping, categories)
    if period == "day":
        return rows.groupBy("user_id", "category", "date").agg(
            F.sum("total_seconds").alias("total_seconds"),
            F.sum("active_count").alias("active_count"),
            F.count(F.lit(1)).alias("domains"),
        )
    if period != "week":
        raise ValueError("period must be 'day' or 'week'")
    per_domain = with_week(rows).groupBy("user_id", "category", "week_start", "domain").agg(
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("active_count").alias("active_count"),
    )
    return per_domain.groupBy("user_id", "category", "week_start").agg(
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("active_count").alias("active_count"),
        F.count(F.lit(1)).alias("domains"),
    )


def top_domains(summary: DataFrame, period: str = "day", k: int = 5) -> DataFrame:
    """Each user's top ``k`` domains per day or week, with their share of the total.

    Ranking is by seconds descending, ties by domain name.  The window
    partition is one user's day or week, bounded by the domains used.
    """
    if period == "day":
        unit, rows = "date", summary.select("user_id", "date", "domain", "total_seconds")
    elif period == "week":
        unit = "week_start"
        rows = with_week(summary).groupBy("user_id", "week_start", "domain").agg(
            F.sum("total_seconds").alias("total_seconds")
        )
    else:
        raise ValueError("period must be 'day' or 'week'")
    group = Window.partitionBy("user_id", unit)
    ranked = rows.select(
        "*",
        F.row_number().over(group.orderBy(F.col("total_seconds").desc(), F.col("domain").asc())).alias("rank"),
        F.sum("total_seconds").over(group).alias("period_total"),
    )
    return ranked.where(F.col("rank") <= k).select(
        "user_id",
        unit,
        "rank",
        "domain",
        "total_seconds",
        F.when(F.col("period_total") != 0, F.col("total_seconds") / F.col("period_total")).alias("share"),
    )


def active_users(summary: DataFrame, period: str = "day") -> DataFrame:
    """Distinct users, seconds and visits per day or week, over all users."""
    if period == "day":
        rows, unit = summary, "date"
    elif period == "week":
        rows, unit = with_week(summary), "week_start"
    else:
        raise ValueError("period must be 'day' or 'week'")
    per_user = rows.groupBy(unit, "user_id").agg(
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("active_count").alias("active_count"),
    )
    return per_user.groupBy(unit).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("active_count").alias("active_count"),
    )


def domain_daily_popularity(summary: DataFrame) -> DataFrame:
    """Distinct users, seconds and visits per domain and day."""
    return summary.groupBy("domain", "date").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("active_count").alias("active_count"),
    )


def uncategorized_domains(summary: DataFrame, mapping: DataFrame, categories: DataFrame) -> DataFrame:
    """Domains without a category, ranked by total time across all users."""
    per_user = summary.groupBy("domain", "user_id").agg(
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("active_count").alias("active_count"),
    )
    per_domain = per_user.groupBy("domain").agg(
        F.sum("total_seconds").alias("total_seconds"),
        F.sum("active_count").alias("active_count"),
        F.count(F.lit(1)).alias("users"),
    )
    unmapped = categorize(per_domain, mapping, categories).where(F.col("category") == UNCATEGORIZED)
    ranked = global_row_number(
        unmapped.select("domain", "total_seconds", "active_count", "users"),
        [F.col("total_seconds").desc(), F.col("domain").asc()],
    )
    return ranked.select("domain", "total_seconds", "active_count", "users", "rank")


def exclude_deleted_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Drop rows of soft-deleted users; users absent from ``users`` stay."""
    deleted = users.where(F.col("deleted_at").isNotNull()).select(F.col("id").alias("user_id"))
    return df.join(deleted, "user_id", "left_anti")


def user_activity_summary(events: DataFrame, summary: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user id known to ``users`` or the event log."""
    per_event = events.select("user_id", "id", "timestamp").where(F.col("user_id").isNotNull())
    activity = (
        per_event.groupBy("user_id", "id")
        .agg(F.min("timestamp").alias("timestamp"))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("timestamp").alias("first_event"),
            F.max("timestamp").alias("last_event"),
        )
    )
    usage = (
        summary.groupBy("user_id", "date").agg(F.sum("total_seconds").alias("seconds"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("active_days"), F.sum("seconds").alias("total_seconds"))
    )
    accounts = users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id")).agg(
        F.max(F.col("email").isNotNull()).alias("registered"),
        F.max(F.col("deleted_at").isNotNull()).alias("deleted"),
    ).withColumn("in_users", F.lit(True))
    joined = accounts.join(activity, "user_id", "full_outer").join(usage, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce(F.col("in_users"), F.lit(False)).alias("in_users"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        F.coalesce(F.col("deleted"), F.lit(False)).alias("deleted"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        "first_event",
        "last_event",
        F.coalesce(F.col("active_days"), F.lit(0)).cast("long").alias("active_days"),
        F.coalesce(F.col("total_seconds"), F.lit(0)).cast("long").alias("total_seconds"),
    )


# SQL cross-checks (DuckDB).  Each starts from the ``summary`` CTE, the daily
# domain summary of attention_events computed in DuckDB.
def _with_summary(select: str, extra: str = "") -> str:
    from .visits import summary_cte

    return f"WITH {summary_cte()}{extra}\n{select}"


_CATEGORY_CTE = """,
lookup AS (
  SELECT m.domain, c.name AS category
  FROM domain_category_mapping m JOIN domain_categories c ON m.category_id = c.id
),
categorized AS (
  SELECT s.*, coalesce(l.category, 'uncategorized') AS category
  FROM summary s LEFT JOIN lookup l ON s.domain = l.domain
)"""

_WEEK = "CAST(date_trunc('week', date) AS DATE)"

CATEGORIZE_EVENTS_SQL = _with_summary(
    "SELECT user_id, domain, date, total_seconds, active_count, category FROM categorized", _CATEGORY_CTE
)

EXCLUDE_DELETED_USERS_SQL = _with_summary(
    "SELECT user_id, domain, date, total_seconds, active_count FROM summary s "
    "WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = s.user_id AND u.deleted_at IS NOT NULL)"
)

DOMAIN_TOTALS_SQL = _with_summary(
    "SELECT user_id, domain, sum(total_seconds) AS total_seconds, sum(active_count) AS active_count, "
    "min(date) AS first_date, max(date) AS last_date FROM summary GROUP BY user_id, domain"
)

DAILY_REPORT_SQL = _with_summary(
    "SELECT user_id, date, sum(total_seconds) AS total_seconds, sum(active_count) AS active_count, "
    "count(*) AS domains FROM summary GROUP BY user_id, date"
)

WEEKLY_REPORT_SQL = _with_summary(
    f"SELECT user_id, {_WEEK} AS week_start, sum(total_seconds) AS total_seconds, "
    "sum(active_count) AS active_count, count(DISTINCT domain) AS domains, count(DISTINCT date) AS days "
    "FROM summary GROUP BY ALL"
)

CATEGORY_REPORT_DAILY_SQL = _with_summary(
    "SELECT user_id, category, date, sum(total_seconds) AS total_seconds, sum(active_count) AS active_count, "
    "count(*) AS domains FROM categorized GROUP BY user_id, category, date",
    _CATEGORY_CTE,
)

CATEGORY_REPORT_WEEKLY_SQL = _with_summary(
    f"SELECT user_id, category, {_WEEK} AS week_start, sum(total_seconds) AS total_seconds, "
    "sum(active_count) AS active_count, count(DISTINCT domain) AS domains FROM categorized GROUP BY ALL",
    _CATEGORY_CTE,
)

TOP_DOMAINS_DAILY_SQL = _with_summary(
    "SELECT user_id, date, rank, domain, total_seconds, share FROM ("
    " SELECT user_id, date, domain, total_seconds,"
    "  CAST(row_number() OVER (PARTITION BY user_id, date ORDER BY total_seconds DESC, domain) AS INTEGER) AS rank,"
    "  total_seconds / nullif(sum(total_seconds) OVER (PARTITION BY user_id, date), 0) AS share"
    " FROM summary) WHERE rank <= 5"
)

TOP_DOMAINS_WEEKLY_SQL = _with_summary(
    "SELECT user_id, week_start, rank, domain, total_seconds, share FROM ("
    " SELECT user_id, week_start, domain, seconds AS total_seconds,"
    "  CAST(row_number() OVER (PARTITION BY user_id, week_start ORDER BY seconds DESC, domain) AS INTEGER) AS rank,"
    "  seconds / nullif(sum(seconds) OVER (PARTITION BY user_id, week_start), 0) AS share"
    f" FROM (SELECT user_id, {_WEEK} AS week_start, domain, sum(total_seconds) AS seconds"
    "       FROM summary GROUP BY ALL)) WHERE rank <= 5"
)

DAILY_ACTIVE_USERS_SQL = _with_summary(
    "SELECT date, count(DISTINCT user_id) AS users, sum(total_seconds) AS total_seconds, "
    "sum(active_count) AS active_count FROM summary GROUP BY date"
)

WEEKLY_ACTIVE_USERS_SQL = _with_summary(
    f"SELECT {_WEEK} AS week_start, count(DISTINCT user_id) AS users, sum(total_seconds) AS total_seconds, "
    "sum(active_count) AS active_count FROM summary GROUP BY ALL"
)

DOMAIN_DAILY_POPULARITY_SQL = _with_summary(
    "SELECT domain, date, count(DISTINCT user_id) AS users, sum(total_seconds) AS total_seconds, "
    "sum(active_count) AS active_count FROM summary GROUP BY domain, date"
)

UNCATEGORIZED_DOMAINS_SQL = _with_summary(
    "SELECT domain, total_seconds, active_count, users,"
    " CAST(row_number() OVER (ORDER BY total_seconds DESC, domain) AS INTEGER) AS rank FROM ("
    "  SELECT domain, sum(total_seconds) AS total_seconds, sum(active_count) AS active_count,"
    "         count(DISTINCT user_id) AS users"
    "  FROM categorized WHERE category = 'uncategorized' GROUP BY domain)",
    _CATEGORY_CTE,
)

USER_ACTIVITY_SUMMARY_SQL = _with_summary(
    """SELECT ids.user_id,
       u.id IS NOT NULL AS in_users,
       coalesce(u.email IS NOT NULL, false) AS registered,
       coalesce(u.deleted_at IS NOT NULL, false) AS deleted,
       coalesce(e.events, 0) AS events, e.first_event, e.last_event,
       coalesce(s.active_days, 0) AS active_days, coalesce(s.total_seconds, 0) AS total_seconds
FROM (SELECT id AS user_id FROM users WHERE id IS NOT NULL
      UNION SELECT user_id FROM attention_events WHERE user_id IS NOT NULL) ids
LEFT JOIN users u ON u.id = ids.user_id
LEFT JOIN (SELECT user_id, count(DISTINCT id) AS events, min("timestamp") AS first_event,
                  max("timestamp") AS last_event FROM attention_events GROUP BY user_id) e
       ON e.user_id = ids.user_id
LEFT JOIN (SELECT user_id, count(DISTINCT date) AS active_days, sum(total_seconds) AS total_seconds
           FROM summary GROUP BY user_id) s ON s.user_id = ids.user_id"""
)
