"""Operators over the stored event log ``attention_events``.

The stored log may hold exact copies of a row (same id, same values) and
keeps domains as the extension sent them.  ``clean_events`` is the input
every time-based operator uses: valid event types and domains only, with
domains normalised.  Copies are *not* removed here; the visit builder
drops them inside its own sort, which saves a shuffle of the whole log
by id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.calendar import utc_date
from ..functions.domains import (
    domain_is_valid_sql,
    normalize_domain_sql,
    scrub_domain,
    valid_domain,
    valid_domain_by_pattern,
)
from ..session import fixed

EVENT_TYPES = ("active", "inactive")

EVENT_COLUMNS = ("id", "user_id", "domain", "event_type", "timestamp")


def with_normalized_domain(events: DataFrame, column: str = "domain") -> DataFrame:
    """Replace ``column`` by N(column), NULL when invalid, and add ``domain_valid``."""
    others = [c for c in events.columns if c != column]
    normalized = events.select(*others, valid_domain(F.col(column)).alias(column))
    return normalized.select(*others, column, F.col(column).isNotNull().alias("domain_valid"))


def candidate_events(events: DataFrame) -> DataFrame:
    """Events with a known type, N(domain) and a ``domain_valid`` flag.

    Rows with an invalid domain are still present.  Consumers that shuffle
    anyway drop them after the shuffle (``build_visits`` does), because a
    filter placed here would be pushed below the projection and evaluate
    the domain rules once per use of the column instead of once per row.
    """
    typed = events.select(*EVENT_COLUMNS).where(
        F.col("id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("event_type").isin(*EVENT_TYPES)
    )
    return with_normalized_domain(typed)


def clean_events(events: DataFrame) -> DataFrame:
    """Events fit for visit building: known type, valid domain, N(domain)."""
    return candidate_events(events).where("domain_valid").drop("domain_valid")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id: rows sharing an id are copies, equal in every column.

    Copies are rare, so rows are dealt out by id first: looking for copies
    before that would sort every input once more and find next to none.
    """
    return events.repartition("id").dropDuplicates(["id"])


def normalize_domains(events: DataFrame) -> DataFrame:
    """Per distinct id: the raw domain, N(raw) when valid, and the validity flag."""
    return distinct_events(events.select("id", "domain")).select(
        "id",
        F.col("domain").alias("raw"),
        valid_domain(F.col("domain")).alias("domain"),
    ).withColumn("valid", F.col("domain").isNotNull())


def scrub_to_domains(events: DataFrame) -> DataFrame:
    """Privacy scrub: replace each stored domain value by its bare host."""
    # Scrubbed first: a host is shorter to shuffle than a full address.
    return distinct_events(events.select(
        "id", "user_id", scrub_domain(F.col("domain")).alias("domain"), "event_type", "timestamp"
    ))


def domain_variants(events: DataFrame) -> DataFrame:
    """How raw domain texts collapse onto normalised domains, with usage per variant."""
    per_id = (
        events.select("id", F.col("domain").alias("raw"), "user_id", "timestamp")
        .groupBy("raw", "id")
        .agg(F.first("user_id").alias("user_id"), F.min("timestamp").alias("timestamp"))
    )
    return (
        per_id.groupBy("raw")
        .agg(
            F.count("id").alias("events"),
            F.countDistinct("user_id").alias("users"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .select(
            "raw",
            valid_domain(F.col("raw")).alias("domain"),
            "events",
            "users",
            "first_seen",
            "last_seen",
        )
    )


def resent_events(events: DataFrame) -> DataFrame:
    """Events stored more than once under different ids (a client re-sent its batch).

    Groups by the content exactly as stored.  The id list of a group is
    bounded by the number of times one batch was re-sent.
    """
    keys = ["user_id", "event_type", "timestamp", "domain"]
    # Re-sent events are rare: the others are sorted out first, so that their contents need not be gathered in memory.
    alike = Window.partitionBy(*keys)
    several = events.select(*keys, "id", (F.min("id").over(alike) != F.max("id").over(alike)).alias("several")).where("several")
    per_id = several.select(*keys, "id").dropDuplicates([*keys, "id"])
    return (
        per_id.groupBy(*keys)
        .agg(F.count("id").alias("copies"), F.min("id").alias("first_id"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("copies") >= 2)
    )


def normalize_event_log(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rewrite the log with normalised domains.

    The log is read once, so the results may replace it.
    Returns ``(normalised, invalid)``: one row per distinct id with a valid
    domain, with ``event_date`` as its UTC date; and the ids and raw
    values of the rows set aside.
    """
    # Fixed, since both results are made of it.  Raw values are kept of invalid domains only.
    base = fixed(distinct_events(
        events.select(*EVENT_COLUMNS, valid_domain_by_pattern(F.col("domain")).alias("normalized"))
        .withColumn("domain", F.when(F.col("normalized").isNull(), F.col("domain")))
    ))
    normalised = base.where(F.col("normalized").isNotNull()).select(
        "id",
        "user_id",
        F.col("normalized").alias("domain"),
        "event_type",
        "timestamp",
        utc_date(F.col("timestamp")).alias("event_date"),
    )
    invalid = base.where(F.col("normalized").isNull()).select("id", F.col("domain").alias("raw"))
    return normalised, invalid


# SQL cross-check (DuckDB, tables registered as views under their names):
# the distinct clean events every time-based query starts from.
CLEAN_EVENTS_SQL = f"""
SELECT DISTINCT id, user_id, {normalize_domain_sql('domain')} AS domain, event_type,
       epoch_us("timestamp") AS ts
FROM attention_events
WHERE id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND event_type IN ('active', 'inactive') AND {domain_is_valid_sql('domain')}
"""

NORMALIZE_DOMAINS_SQL = f"""
SELECT id, raw,
       CASE WHEN {domain_is_valid_sql('raw')} THEN {normalize_domain_sql('raw')} END AS domain,
       {domain_is_valid_sql('raw')} AS valid
FROM (SELECT DISTINCT id, domain AS raw FROM attention_events)
"""

DOMAIN_VARIANTS_SQL = f"""
SELECT raw,
       CASE WHEN {domain_is_valid_sql('raw')} THEN {normalize_domain_sql('raw')} END AS domain,
       count(DISTINCT id) AS events, count(DISTINCT user_id) AS users,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT domain AS raw, id, user_id, "timestamp" FROM attention_events)
GROUP BY raw
"""

RESENT_EVENTS_SQL = """
SELECT user_id, event_type, "timestamp", domain, count(*) AS copies, min(id) AS first_id,
       list(id ORDER BY id) AS ids
FROM (SELECT DISTINCT user_id, event_type, "timestamp", domain, id FROM attention_events)
GROUP BY user_id, event_type, "timestamp", domain
HAVING count(*) >= 2
"""


def _scrub_sql() -> str:
    from ..functions.domains import scrub_domain_sql

    return (
        f"SELECT DISTINCT id, user_id, {scrub_domain_sql('domain')} AS domain, event_type, \"timestamp\" "
        "FROM attention_events"
    )


SCRUB_TO_DOMAINS_SQL = _scrub_sql()

NORMALIZE_EVENT_LOG_SQL = f"""
SELECT DISTINCT id, user_id, {normalize_domain_sql('domain')} AS domain, event_type, "timestamp",
       CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS event_date
FROM attention_events WHERE {domain_is_valid_sql('domain')}
"""
