"""Jobs over the stored event log: visits, slices, the daily summary and
the per-event views of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import event_log as log_ops
from ..operators import sessions, visit_stats
from ..operators.ingest import with_event_date
from ..operators.summary import SUMMARY_COLUMNS, visits_of_log
from ..operators.visits import SLICE_COLUMNS, VISIT_COLUMNS, split_by_day as split_visits
from ..sources import tables
from . import common


def visits(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits to domains as time intervals."""
    return visits_of_log(common.events(spark, root)).select(*VISIT_COLUMNS)


def visits_capped(spark: SparkSession, root: str, max_visit_seconds: int = 3600) -> DataFrame:
    """Visits whose closed intervals are cut at ``max_visit_seconds``."""
    return visits_of_log(common.events(spark, root), max_visit_seconds=max_visit_seconds).select(*VISIT_COLUMNS)


def split_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per-UTC-date slices of every visit."""
    return split_visits(visits_of_log(common.events(spark, root))).select(*SLICE_COLUMNS)


def daily_domain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Seconds of attention and visits per user, domain and UTC date."""
    return common.summary(spark, root).select(*SUMMARY_COLUMNS)


def normalize_domains(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct event id: the raw domain, its normalised form when valid, and the validity flag."""
    return log_ops.normalize_domains(common.events(spark, root))


def scrub_to_domains(spark: SparkSession, root: str) -> DataFrame:
    """Privacy scrub of the log: every domain value reduced to its bare host (NULL without one)."""
    return log_ops.scrub_to_domains(common.events(spark, root))


def domain_variants(spark: SparkSession, root: str) -> DataFrame:
    """How raw domain texts collapse onto normalised domains, with events, users and first and last use per variant."""
    return log_ops.domain_variants(common.events(spark, root))


def resent_events(spark: SparkSession, root: str) -> DataFrame:
    """Events stored more than once under different ids because a client re-sent its batch."""
    return log_ops.resent_events(common.events(spark, root))


def approx_domain_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per normalised domain over the whole log."""
    return visit_stats.approx_domain_reach(log_ops.candidate_events(common.events(spark, root)))


def visit_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of closed-visit length per domain (mergeable sketch)."""
    return visit_stats.visit_length_quantiles(visits_of_log(common.events(spark, root)))


def visit_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Visits and time per domain in fixed length bands, open visits included."""
    return visit_stats.visit_length_histogram(visits_of_log(common.events(spark, root)))


def normalize_event_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the event log of ``root`` with normalised domains into the store ``out``.

    The rewritten log goes to ``out/attention_events.parquet``, partitioned
    by ``event_date``; rows with an invalid domain go to
    ``out/invalid_events.parquet`` with their id and raw value.  Returns
    the rewritten log as read back from storage.
    """
    store = common.output_folder(spark, out, "normalized-log")
    normalised, invalid = log_ops.normalize_event_log(common.events(spark, root))
    tables.write_dated(normalised, tables.table_path(store, tables.EVENTS), "overwrite", "event_date", "id")
    invalid.write.mode("overwrite").parquet(tables.table_path(store, tables.INVALID_EVENTS))
    return with_event_date(tables.read_stored(spark, store, tables.EVENTS).select(
        "id", "user_id", "domain", "event_type", "timestamp"))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seconds and visits per user, domain and UTC hour of day, over the whole log."""
    return visit_stats.hourly_profile(visits_of_log(common.events(spark, root)))


def browsing_sessions(spark: SparkSession, root: str, gap_seconds: int = sessions.DEFAULT_GAP_SECONDS,
                      max_visit_seconds: int = 3600) -> DataFrame:
    """Each user's sittings across all domains, parted by breaks of more than ``gap_seconds``."""
    return sessions.browsing_sessions(visits_of_log(common.events(spark, root), max_visit_seconds), gap_seconds)


def domain_switches(spark: SparkSession, root: str) -> DataFrame:
    """How often users go from one domain straight to another, per pair of domains and week."""
    return sessions.domain_switches(visits_of_log(common.events(spark, root)))
