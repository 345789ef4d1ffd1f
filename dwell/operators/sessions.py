"""What users do across visits: sittings without a long break, and switches from one domain to another.

Both follow each user's visits in order of ``(start, visit_id)``.  A window over
a user's whole history would run in one task, however active the user.  Visits
are therefore ordered within time buckets, as in ``visits``, and only a few
facts per bucket are put in order per user: where its sittings begin and end,
and the domains of its first and last visit.  The bucket width does not change
the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.calendar import MICROS_PER_SECOND, floor_div, seconds_floor, utc_date, week_start
from ..session import fixed
from .visits import DEFAULT_BUCKET_SECONDS, _capped_sql, _visits_cte

DEFAULT_GAP_SECONDS = 1800


def _bucketed(visits: DataFrame, bucket_seconds: int) -> DataFrame:
    return visits.withColumn("bucket", floor_div(F.unix_micros("start"), int(bucket_seconds) * MICROS_PER_SECOND))


def _after_gap(start: str, earlier_end: Column, gap_seconds: int) -> Column:
    """Whether a visit or part begins a session: none came before it, or only one that ended long ago."""
    gap = F.unix_micros(start) - F.unix_micros(earlier_end)
    return earlier_end.isNull() | (gap > int(gap_seconds) * MICROS_PER_SECOND)


def browsing_sessions(visits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sittings of each user: visits that start at most ``gap_seconds`` after the one before has ended.

    An open visit counts as ending at its start.
    """
    rows = _bucketed(visits.withColumn("end", F.coalesce("end", "start")), bucket_seconds)
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("start", "visit_id")
    opens = _after_gap("start", F.lag("end").over(in_bucket), gap_seconds)
    parts = rows.withColumn("opens", opens.cast("int")).withColumn(
        "part", F.sum("opens").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    key = ["user_id", "bucket", "part"]
    per_domain = fixed(parts.groupBy(*key, "domain").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("visits"),
        F.sum(F.unix_micros("end") - F.unix_micros("start")).alias("micros")))

    # A user's parts are few: within a bucket they lie more than a gap apart.
    user = Window.partitionBy("user_id").orderBy("bucket", "part")
    spans = per_domain.groupBy(*key).agg(F.min("start").alias("start"), F.max("end").alias("end"))
    begun = spans.withColumn("opens", _after_gap("start", F.lag("end").over(user), gap_seconds)).select(
        *key, F.last(F.when(F.col("opens"), F.col("start")), ignorenulls=True).over(user).alias("session"))
    per_session = per_domain.join(begun, key).groupBy("user_id", "session", "domain").agg(
        F.max("end").alias("end"), F.sum("visits").alias("visits"), F.sum("micros").alias("micros"))
    return per_session.groupBy("user_id", F.col("session").alias("start")).agg(
        F.max("end").alias("end"), F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("domains"),
        seconds_floor(F.sum("micros")).alias("total_seconds"))


def domain_switches(visits: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Switches from one domain straight to another, per pair of domains and Monday-based week of the switch.

    ``visits`` are uncapped: a visit with ``end_reason`` ``switch`` is ended by
    the visit that follows it.
    """
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("start", "visit_id")
    rows = _bucketed(visits, bucket_seconds).select(
        "user_id", "bucket", "domain", (F.col("end_reason") == "switch").alias("switched"),
        week_start(utc_date(F.col("end"))).alias("week_start"),
        F.lag("domain").over(in_bucket).isNull().alias("first"), F.lead("domain").over(in_bucket).alias("next_domain"))

    def fact(from_domain: Column | None, to_domain: Column | None, week: Column | None, bucket: Column | None) -> Column:
        columns = {"from_domain": (from_domain, "string"), "to_domain": (to_domain, "string"),
                   "week_start": (week, "date"), "bucket": (bucket, "long")}
        return F.struct(*[(F.lit(None) if c is None else c).cast(t).alias(name) for name, (c, t) in columns.items()])

    domain, follower, week, bucket = (F.col(c) for c in ("domain", "next_domain", "week_start", "bucket"))
    facts = rows.select("user_id", F.explode(F.array_compact(F.array(
        F.when(F.col("switched") & (follower != domain), fact(domain, follower, week, None)),
        F.when(F.col("switched") & follower.isNull(), fact(domain, None, week, bucket)),  # ended in a later bucket
        F.when(F.col("first"), fact(None, domain, None, bucket)),
    ))).alias("f")).select("user_id", "f.*")
    counted = fixed(facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("switches")))

    inside = counted.where("from_domain is not null and to_domain is not null").drop("bucket")
    # Latest first: a frame that ends before the row is carried along, one of all following rows is read anew for each row.
    later = Window.partitionBy("user_id").orderBy(F.desc("bucket"), F.col("to_domain").isNull().desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    across = counted.where("bucket is not null").withColumn("to_domain", F.when(
        F.col("from_domain").isNotNull(), F.last("to_domain", ignorenulls=True).over(later))).where("from_domain != to_domain").drop("bucket")
    pair = ["week_start", "from_domain", "to_domain"]
    per_user = inside.unionByName(across).groupBy("user_id", *pair).agg(F.sum("switches").alias("switches"))
    return per_user.groupBy(*pair).agg(F.sum("switches").alias("switches"), F.count(F.lit(1)).alias("users"))


# SQL cross-checks (DuckDB) with the default parameters.
BROWSING_SESSIONS_SQL = f"""
WITH capped AS ({_capped_sql(3600)}),
ordered AS (
  SELECT user_id, visit_id, domain, start, coalesce("end", start) AS stop,
         lag(coalesce("end", start)) OVER (PARTITION BY user_id ORDER BY start, visit_id) AS earlier
  FROM capped
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE earlier IS NULL OR epoch_us(start) - epoch_us(earlier) > {DEFAULT_GAP_SECONDS * MICROS_PER_SECOND})
            OVER (PARTITION BY user_id ORDER BY start, visit_id) AS session
  FROM ordered
)
SELECT user_id, min(start) AS start, arg_max(stop, (start, visit_id)) AS "end", count(*) AS visits, count(DISTINCT domain) AS domains,
       CAST(sum(epoch_us(stop) - epoch_us(start)) // {MICROS_PER_SECOND} AS BIGINT) AS total_seconds
FROM numbered GROUP BY user_id, session"""

DOMAIN_SWITCHES_SQL = f"""
WITH {_visits_cte()},
followed AS (
  SELECT *, lead(domain) OVER (PARTITION BY user_id ORDER BY start_us, visit_id) AS next_domain FROM visits
)
SELECT CAST(date_trunc('week', make_timestamp(end_us)) AS DATE) AS week_start, domain AS from_domain, next_domain AS to_domain,
       count(*) AS switches, count(DISTINCT user_id) AS users
FROM followed WHERE end_reason = 'switch' AND next_domain <> domain GROUP BY ALL"""
