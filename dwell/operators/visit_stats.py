"""Distribution of visit lengths and domain reach.

All three are aggregations with map-side partial aggregation: quantiles
use Spark's mergeable percentile sketch and reach counts distinct
(domain, user) pairs in two steps, so a popular domain never gathers
its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import MICROS_PER_SECOND, floor_div, seconds_floor

# Relative rank accuracy of the percentile sketch (1 / accuracy).
QUANTILE_ACCURACY = 1000

LENGTH_BANDS = (
    # (band, lower bound in seconds, inclusive)
    ("under_10s", 0),
    ("under_1m", 10),
    ("under_10m", 60),
    ("under_1h", 600),
    ("under_1d", 3600),
    ("day_or_more", 86400),
)


def _length_micros():
    return F.unix_micros("end") - F.unix_micros("start")


def visit_length_quantiles(visits: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of closed-visit length in seconds, per domain."""
    closed = visits.where(F.col("end").isNotNull()).select(
        "domain", (_length_micros() / F.lit(float(MICROS_PER_SECOND))).alias("length")
    )
    q = F.percentile_approx("length", list(quantiles), QUANTILE_ACCURACY)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return closed.groupBy("domain").agg(F.count(F.lit(1)).alias("visits"), q.alias("q")).select(
        "domain", "visits", *[F.col("q")[i].alias(name) for i, name in enumerate(names)]
    )


def visit_length_histogram(visits: DataFrame) -> DataFrame:
    """Exact count and total time of visits per domain and length band."""
    length = _length_micros()
    band = F.lit(LENGTH_BANDS[0][0])
    for name, lower in LENGTH_BANDS[1:]:
        band = F.when(length >= F.lit(lower * MICROS_PER_SECOND), F.lit(name)).otherwise(band)
    band = F.when(F.col("end").isNull(), F.lit("open")).otherwise(band)
    return (
        visits.select("domain", band.alias("band"), F.coalesce(length, F.lit(0)).alias("micros"))
        .groupBy("domain", "band")
        .agg(F.count(F.lit(1)).alias("visits"), seconds_floor(F.sum("micros")).alias("total_seconds"))
    )


def approx_domain_reach(candidates: DataFrame) -> DataFrame:
    """Distinct users per normalised domain.

    ``candidates`` are events with N(domain) (NULL when invalid) and
    ``domain_valid`` (``event_log.candidate_events``).  The count is
    exact: distinct ``(domain, user)`` pairs are aggregated map-side and
    then counted per domain, which is within any error bound and cheaper
    than per-domain HyperLogLog++ sketches, whose dense registers Spark
    allocates for every domain, however few users it has.  Invalid
    domains form one group that the final ``having`` drops; a filter on
    the domain itself would be pushed below the normalisation and
    evaluate it twice.
    """
    pairs = candidates.groupBy("domain", "user_id").agg(F.max("domain_valid").alias("valid"))
    return (
        pairs.groupBy("domain")
        .agg(F.count(F.lit(1)).alias("users"), F.max("valid").alias("valid"))
        .where(F.col("valid"))
        .select("domain", "users")
    )


def _stats_sql():
    from .event_log import CLEAN_EVENTS_SQL
    from .visits import VISITS_SQL

    histogram = f"""
SELECT domain, band, count(*) AS visits,
       CAST(floor(sum(coalesce(epoch_us("end") - epoch_us(start), 0)) / 1000000) AS BIGINT) AS total_seconds
FROM (
  SELECT domain, "end", start,
    CASE WHEN "end" IS NULL THEN 'open'
         WHEN epoch_us("end") - epoch_us(start) < 10000000 THEN 'under_10s'
         WHEN epoch_us("end") - epoch_us(start) < 60000000 THEN 'under_1m'
         WHEN epoch_us("end") - epoch_us(start) < 600000000 THEN 'under_10m'
         WHEN epoch_us("end") - epoch_us(start) < 3600000000 THEN 'under_1h'
         WHEN epoch_us("end") - epoch_us(start) < 86400000000 THEN 'under_1d'
         ELSE 'day_or_more' END AS band
  FROM ({VISITS_SQL}))
GROUP BY domain, band"""
    reach = f"SELECT domain, count(DISTINCT user_id) AS users FROM ({CLEAN_EVENTS_SQL}) GROUP BY domain"
    return histogram, reach


# SQL cross-checks (DuckDB).  Reach is exact, which is within the allowed error.
VISIT_LENGTH_HISTOGRAM_SQL, APPROX_DOMAIN_REACH_SQL = _stats_sql()


MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def hourly_profile(visits: DataFrame) -> DataFrame:
    """Seconds and visits per user, domain and UTC hour of day (0 to 23).

    Closed visits are cut at UTC hour boundaries and each piece is added
    to its hour of day; ``visits`` counts visits that start in that hour
    (open visits count there with 0 seconds).  The number of pieces per
    visit is its length in hours, which a cap bounds when clocks cannot
    be trusted.  Partial sums are combined map-side per (user, domain,
    hour), so a busy user yields at most 24 rows per domain.
    """
    start = F.unix_micros("start")
    end = F.unix_micros("end")
    first_hour = floor_div(start, MICROS_PER_HOUR)
    last_hour = F.when(end > start, floor_div(end - F.lit(1), MICROS_PER_HOUR)).otherwise(first_hour)
    pieces = visits.select(
        "user_id", "domain", start.alias("s"), end.alias("e"), first_hour.alias("h0"),
        F.explode(F.sequence(first_hour, last_hour)).alias("h"),
    )
    hour_start = F.col("h") * F.lit(MICROS_PER_HOUR)
    micros = F.when(
        F.col("e").isNotNull(),
        F.least(F.col("e"), hour_start + F.lit(MICROS_PER_HOUR)) - F.greatest(F.col("s"), hour_start),
    ).otherwise(F.lit(0))
    return (
        pieces.select(
            "user_id", "domain",
            F.pmod(F.col("h"), F.lit(24)).cast("int").alias("hour"),
            micros.alias("micros"),
            (F.col("h") == F.col("h0")).cast("long").alias("starts"),
        )
        .groupBy("user_id", "domain", "hour")
        .agg(seconds_floor(F.sum("micros")).alias("total_seconds"), F.sum("starts").alias("visits"))
    )


def _hourly_sql() -> str:
    from .visits import _visits_cte

    hour = MICROS_PER_HOUR
    return f"""
WITH {_visits_cte()},
spans AS (
  SELECT user_id, domain, start_us, end_us, CAST(floor(start_us / {hour}.0) AS BIGINT) AS h0,
         CASE WHEN end_us > start_us THEN CAST(floor((end_us - 1) / {hour}.0) AS BIGINT)
              ELSE CAST(floor(start_us / {hour}.0) AS BIGINT) END AS h1
  FROM visits
),
pieces AS (SELECT *, unnest(generate_series(h0, h1)) AS h FROM spans)
SELECT user_id, domain, CAST(((h % 24) + 24) % 24 AS INTEGER) AS hour,
       CAST(floor(sum(CASE WHEN end_us IS NULL THEN 0
                           ELSE least(end_us, (h + 1) * {hour}) - greatest(start_us, h * {hour}) END) / 1000000)
            AS BIGINT) AS total_seconds,
       count(*) FILTER (WHERE h = h0) AS visits
FROM pieces GROUP BY user_id, domain, CAST(((h % 24) + 24) % 24 AS INTEGER)
"""


# SQL cross-check (DuckDB).
HOURLY_PROFILE_SQL = _hourly_sql()
