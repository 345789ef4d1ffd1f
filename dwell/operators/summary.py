"""The daily domain summary: seconds and visits per user, domain and UTC date.

``total_seconds`` sums the microseconds of a day's slices and rounds
down once per row.  ``active_count`` counts visits that *start* that
day, so a day covered only by a visit carried over from the previous
day has a count of 0, and an open visit adds 0 seconds and 1 visit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import seconds_floor
from .event_log import candidate_events
from .visits import DEFAULT_BUCKET_SECONDS, build_visits, cap_visits, daily_slice_totals, split_by_day

SUMMARY_KEY = ("user_id", "domain", "date")
SUMMARY_COLUMNS = ("user_id", "domain", "date", "total_seconds", "active_count")


def summarize_slices(slices: DataFrame) -> DataFrame:
    """Aggregate day slices into summary rows (partial aggregation before the shuffle)."""
    return slices.groupBy(*SUMMARY_KEY).agg(
        seconds_floor(F.sum("micros")).alias("total_seconds"),
        F.count_if(F.col("starts_visit")).alias("active_count"),
    )


def visits_of_log(events: DataFrame, max_visit_seconds: int | None = None,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Visits of a raw stored event log (cleaning and normalisation included)."""
    visits = build_visits(candidate_events(events), bucket_seconds=bucket_seconds)
    if max_visit_seconds is not None:
        visits = cap_visits(visits, max_visit_seconds)
    return visits


def daily_domain_summary(events: DataFrame, max_visit_seconds: int | None = None,
                         bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Daily domain summary of a raw stored event log.

    Without a cap the single-pass form (``visits.daily_slice_totals``) is
    used; with a cap the visits are built, capped and split.
    """
    if max_visit_seconds is not None:
        visits = visits_of_log(events, max_visit_seconds, bucket_seconds)
        return summarize_slices(split_by_day(visits))
    totals = daily_slice_totals(candidate_events(events), bucket_seconds=bucket_seconds)
    return totals.groupBy(*SUMMARY_KEY).agg(
        seconds_floor(F.sum("micros")).alias("total_seconds"),
        F.sum("starts").cast("long").alias("active_count"),
    )


def _summary_sql() -> str:
    from .visits import summary_cte

    return f"WITH {summary_cte()}\nSELECT user_id, domain, date, total_seconds, active_count FROM summary"


# SQL cross-check (DuckDB): the daily domain summary of attention_events.
DAILY_DOMAIN_SUMMARY_SQL = _summary_sql()
