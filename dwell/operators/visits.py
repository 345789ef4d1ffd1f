"""Visits: intervals of attention built from the event stream of each user.

Semantics.  A user attends to one domain at a time.  Events are ordered
by ``(timestamp, id)``.  Every ``active`` event opens a visit whose
``visit_id`` is the event id.  The visit ends at the first later event
that is an ``active`` on any domain (``end_reason = 'switch'``) or an
``inactive`` on the visit's own domain (``'inactive'``).  Other
``inactive`` events are ignored.  A visit that nothing ends is
``'open'`` with a NULL end.

Plan.  The textbook plan partitions the window by user, which puts a
user's whole history into one sorted task; a shared account that holds
a large share of all rows would then run in a single task.  Here the
window is partitioned by ``(user_id, time bucket)`` instead, and the
only state that crosses a bucket boundary is tiny:

1. Within a bucket, carry the last ``active`` domain forward and keep
   ``active`` rows, ``inactive`` rows on the carried domain, and the
   ``inactive`` rows that precede the bucket's first ``active`` (the
   "prefix", which may end a visit opened in an earlier bucket).  A
   ``lead`` over the kept rows ends every visit except possibly the
   bucket's last one (its "tail").  Exact copies of an event are
   adjacent in this order and are dropped here.
2. One summary row per ``(user, bucket)`` holds the bucket's first
   ``active`` and its tail.  A window over these rows, partitioned by
   user, finds the next bucket that has an ``active``.  Its size is the
   number of buckets a user touched, not the number of events.
3. A tail on domain ``D`` in bucket ``b`` ends at the earliest prefix
   ``inactive`` on ``D`` in a later bucket up to and including that
   next bucket, else at the next bucket's first ``active``.  The prefix
   rows are pre-aggregated to one per ``(user, bucket, domain)`` and
   matched to tails by a running window over ``(user, domain)``, again
   bounded by the number of buckets.

Only the first step shuffles the events; the other steps shuffle
per-bucket summaries.  The bucket width is a parameter; the result does
not depend on it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.calendar import MICROS_PER_DAY, MICROS_PER_SECOND, floor_div

VISIT_COLUMNS = ("user_id", "visit_id", "domain", "start", "end", "end_reason")

DEFAULT_BUCKET_SECONDS = 3600

SLICE_COLUMNS = ("visit_id", "user_id", "domain", "date", "slice_start", "slice_end", "micros")


# Kinds of the per-bucket facts (see ``_facts``).
SLICE, FIRST_ACTIVE, PREFIX, TAIL = 0, 1, 2, 3


def _ordered_in_buckets(events: DataFrame, bucket_seconds: int) -> DataFrame:
    """Step 1: the kept rows of each (user, bucket), each with its successor.

    Columns: ``id, user_id, domain, event_type, timestamp, bucket, us,
    active, first_active, carried, next_ts, next_type``.  ``carried`` is
    NULL exactly on the prefix rows (inactive events before the bucket's
    first active).
    """
    bucket_micros = int(bucket_seconds) * MICROS_PER_SECOND
    valid = F.col("domain_valid") if "domain_valid" in events.columns else F.lit(True)
    ev = events.select(
        "id", "user_id", "domain", "event_type", "timestamp",
        floor_div(F.unix_micros("timestamp"), bucket_micros).alias("bucket"),
        valid.alias("domain_valid"),
    ).repartition("user_id", "bucket")  # named, so that what the window is computed from is not shuffled along, and shuffled once
    is_active = (F.col("event_type") == "active") & F.col("domain_valid")

    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("timestamp", "id")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = ev.select(
        "*",
        is_active.alias("active"),
        F.coalesce(F.lag("id").over(in_bucket) == F.col("id"), F.lit(False)).alias("copy"),
        F.last(F.when(is_active, F.col("domain")), ignorenulls=True).over(running).alias("carried"),
        F.sum(is_active.cast("int")).over(running).alias("actives_so_far"),
    )
    kept = marked.where(
        F.col("domain_valid")
        & ~F.col("copy")
        & (F.col("active") | F.col("carried").isNull() | (F.col("domain") == F.col("carried")))
    )
    return kept.select(
        "id", "user_id", "domain", "event_type", "timestamp", "bucket", "active", "carried",
        (F.col("active") & (F.col("actives_so_far") == 1)).alias("first_active"),
        F.unix_micros("timestamp").alias("us"),
        F.lead("timestamp").over(in_bucket).alias("next_ts"),
        F.lead("event_type").over(in_bucket).alias("next_type"),
    )


def _end_reason(next_type):
    return F.when(next_type == "active", F.lit("switch")).otherwise(F.lit("inactive"))


def _fact(kind: int, domain, unit, micros=None, starts=None, first_us=None, prefix_us=None,
          tail_us=None, tail_id=None):
    def value(c, type_):
        return (F.lit(None).cast(type_) if c is None else c.cast(type_))

    return F.struct(
        F.lit(kind).alias("kind"),
        value(domain, "string").alias("domain"),
        value(unit, "long").alias("unit"),
        value(micros, "long").alias("micros"),
        value(starts, "long").alias("starts"),
        value(first_us, "long").alias("first_us"),
        value(prefix_us, "long").alias("prefix_us"),
        value(tail_us, "long").alias("tail_us"),
        value(tail_id, "long").alias("tail_id"),
    )


def _bucket_fact_list():
    """Facts of one kept row that cross bucket boundaries (kinds 1 to 3)."""
    prefix = ~F.col("active") & F.col("carried").isNull()
    tail = F.col("active") & F.col("next_ts").isNull()
    return [
        F.when(F.col("first_active"), _fact(FIRST_ACTIVE, None, F.col("bucket"), first_us=F.col("us"))),
        F.when(prefix, _fact(PREFIX, F.col("domain"), F.col("bucket"), prefix_us=F.col("us"))),
        F.when(tail, _fact(TAIL, F.col("domain"), F.col("bucket"), tail_us=F.col("us"), tail_id=F.col("id"))),
    ]


def _explode_facts(led: DataFrame, facts: list) -> DataFrame:
    """One row per non-NULL fact of each kept row (``explode`` stays in generated code)."""
    return (
        led.select("user_id", F.explode(F.array(*facts)).alias("f"))
        .where(F.col("f").isNotNull())
        .select("user_id", "f.*")
    )


def _aggregate_facts(facts: DataFrame) -> DataFrame:
    """One row per (user, kind, domain, unit); every buffer is a long, so this
    is a hash aggregation with map-side combining."""
    return facts.groupBy("user_id", "kind", "domain", "unit").agg(
        F.sum("micros").alias("micros"),
        F.sum("starts").alias("starts"),
        F.min("first_us").alias("first_us"),
        F.min("prefix_us").alias("prefix_us"),
        F.max("tail_us").alias("tail_us"),
        F.max("tail_id").alias("tail_id"),
    )


def _with_tail_ends(parts: DataFrame) -> DataFrame:
    """Steps 2 and 3: attach to every tail fact its end from later buckets.

    ``parts`` holds aggregated facts; rows of other kinds pass through
    unchanged.  Slice facts are dealt by their date, so that only the facts
    that decide an end meet in the window of a user.  Both windows run in descending bucket order so that the
    rows before a tail are the later buckets; at an equal bucket the tail
    sorts first, which keeps its own bucket's first active and prefix out.
    The second window's partitioning adds the domain to the first's, so the facts are shuffled once.  Adds ``end_us`` and
    ``end_reason`` (NULL on rows that are not tails).
    """
    is_tail = F.col("kind") == TAIL
    bucket = F.when(F.col("kind") != SLICE, F.col("unit"))
    slice_day = F.when(F.col("kind") == SLICE, F.col("unit"))
    rows = parts.select("*", bucket.alias("bucket"), slice_day.alias("slice_day"), is_tail.alias("is_tail"))
    order = [F.col("bucket").desc_nulls_last(), F.col("is_tail").desc()]
    by_user = Window.partitionBy("user_id", "slice_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    by_domain = Window.partitionBy("user_id", "slice_day", "domain").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_next = rows.select(
        "*",
        F.last(
            F.when(F.col("kind") == FIRST_ACTIVE, F.struct("bucket", "first_us")), ignorenulls=True
        ).over(by_user).alias("next_active"),
    ).select(
        "*",
        F.last(
            F.when(F.col("kind") == PREFIX, F.struct("bucket", "prefix_us")), ignorenulls=True
        ).over(by_domain).alias("next_prefix"),
    )
    ends_on_prefix = F.col("next_prefix").isNotNull() & (
        F.col("next_active").isNull() | (F.col("next_prefix.bucket") <= F.col("next_active.bucket"))
    )
    end_us = F.when(ends_on_prefix, F.col("next_prefix.prefix_us")).otherwise(F.col("next_active.first_us"))
    reason = (
        F.when(ends_on_prefix, F.lit("inactive"))
        .when(F.col("next_active").isNotNull(), F.lit("switch"))
        .otherwise(F.lit("open"))
    )
    return with_next.select(
        *parts.columns,
        F.when(F.col("is_tail"), end_us).alias("end_us"),
        F.when(F.col("is_tail"), reason).alias("end_reason"),
    )


def _resolve_tails(parts: DataFrame) -> DataFrame:
    """Tail visits with their ends, from aggregated facts of kinds 1 to 3."""
    return _with_tail_ends(parts.where(F.col("kind") != SLICE)).where(F.col("kind") == TAIL).select(
        "user_id",
        F.col("tail_id").alias("visit_id"),
        "domain",
        F.timestamp_micros("tail_us").alias("start"),
        F.timestamp_micros("end_us").alias("end"),
        "end_reason",
    )


def _day_slices(start_us, end_us, domain):
    """Array of SLICE facts of the visit ``[start_us, end_us)`` (end NULL: open)."""
    first_day = floor_div(start_us, MICROS_PER_DAY)
    last_day = F.when(end_us > start_us, floor_div(end_us - F.lit(1), MICROS_PER_DAY)).otherwise(first_day)

    def day_slice(day):
        micros = F.when(
            end_us.isNotNull(),
            F.least(end_us, (day + 1) * F.lit(MICROS_PER_DAY)) - F.greatest(start_us, day * F.lit(MICROS_PER_DAY)),
        ).otherwise(F.lit(0))
        return _fact(SLICE, domain, day, micros=micros, starts=(day == first_day).cast("long"))

    return F.transform(F.sequence(first_day, last_day), day_slice)


def build_visits(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Visits of clean events (see ``event_log.clean_events``).

    Input columns: ``id, user_id, domain, event_type, timestamp`` and
    optionally ``domain_valid``: rows where it is false are ignored (see
    ``event_log.candidate_events``).  Rows sharing an id must be identical
    copies.  Output: ``VISIT_COLUMNS``.
    """
    led = _ordered_in_buckets(events, bucket_seconds)
    closed_here = led.where(F.col("active") & F.col("next_ts").isNotNull()).select(
        "user_id",
        F.col("id").alias("visit_id"),
        "domain",
        F.col("timestamp").alias("start"),
        F.col("next_ts").alias("end"),
        _end_reason(F.col("next_type")).alias("end_reason"),
    )
    facts = _explode_facts(led, _bucket_fact_list())
    return closed_here.unionByName(_resolve_tails(_aggregate_facts(facts)))


def daily_slice_totals(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per (user, domain, date): summed slice micros and visits started.

    The same result as splitting :func:`build_visits` by day and summing,
    computed as one chain so the event window is evaluated once: every
    kept row emits the day slices of the visit it closes inside its bucket
    and its bucket facts; one hash aggregation combines them map-side; the
    facts that decide how tails end are shuffled by user (their number per
    user is bounded by buckets and domains, not by events) and the slices by
    user and date; the tails get their ends and are split into days.  Rows of
    one key are still to be summed.  Columns: ``user_id, domain, date,
    micros, starts``.
    """
    led = _ordered_in_buckets(events, bucket_seconds)
    closed = F.col("active") & F.col("next_ts").isNotNull()
    if MICROS_PER_DAY % (int(bucket_seconds) * MICROS_PER_SECOND) == 0:
        # Buckets tile days, so a visit that ends inside its bucket is one slice.
        only_slice = _fact(
            SLICE, F.col("domain"), floor_div(F.col("us"), MICROS_PER_DAY),
            micros=F.unix_micros("next_ts") - F.col("us"), starts=F.lit(1),
        )
        facts = _explode_facts(led, [F.when(closed, only_slice), *_bucket_fact_list()])
    else:
        slices = F.when(closed, _day_slices(F.col("us"), F.unix_micros("next_ts"), F.col("domain")))
        facts = led.select(
            "user_id",
            F.explode(F.flatten(F.array_compact(F.array(slices, F.array(*_bucket_fact_list()))))).alias("f"),
        ).where(F.col("f").isNotNull()).select("user_id", "f.*")
    resolved = _with_tail_ends(_aggregate_facts(facts))
    kept = F.when(F.col("kind") == SLICE, F.array(F.struct("domain", "unit", "micros", "starts"))).when(
        F.col("kind") == TAIL,
        F.transform(
            _day_slices(F.col("tail_us"), F.col("end_us"), F.col("domain")),
            lambda f: F.struct(f["domain"], f["unit"], f["micros"], f["starts"]),
        ),
    )
    return resolved.select("user_id", F.explode(kept).alias("s")).select(
        "user_id",
        F.col("s.domain").alias("domain"),
        F.date_from_unix_date(F.col("s.unit").cast("int")).alias("date"),
        F.col("s.micros").alias("micros"),
        F.col("s.starts").alias("starts"),
    )


def cap_visits(visits: DataFrame, max_visit_seconds: int) -> DataFrame:
    """Shorten closed visits longer than ``max_visit_seconds`` (``end_reason='capped'``)."""
    if max_visit_seconds is None or int(max_visit_seconds) <= 0:
        raise ValueError("max_visit_seconds must be a positive integer")
    limit = F.timestamp_micros(F.unix_micros("start") + F.lit(int(max_visit_seconds) * MICROS_PER_SECOND))
    too_long = F.col("end").isNotNull() & (F.col("end") > limit)
    return visits.select(
        "user_id",
        "visit_id",
        "domain",
        "start",
        F.when(too_long, limit).otherwise(F.col("end")).alias("end"),
        F.when(too_long, F.lit("capped")).otherwise(F.col("end_reason")).alias("end_reason"),
    )


def split_by_day(visits: DataFrame) -> DataFrame:
    """Cut visits at UTC midnights into per-date slices.

    A visit is the half-open interval ``[start, end)``; it yields one row
    per UTC date it overlaps, and one row on its start date when it is
    open or has zero length.  ``micros`` is the slice length (0 for open
    visits).  The number of rows per visit is its length in days, which a
    cap (``cap_visits``) bounds when clocks cannot be trusted.
    """
    start_day = floor_div(F.unix_micros("start"), MICROS_PER_DAY)
    last_micro = F.unix_micros("end") - F.lit(1)
    end_day = F.when(
        F.col("end").isNotNull() & (F.col("end") > F.col("start")),
        floor_div(last_micro, MICROS_PER_DAY),
    ).otherwise(start_day)
    days = visits.select(
        "visit_id", "user_id", "domain", "start", "end",
        F.explode(F.sequence(start_day, end_day)).alias("day"),
    )
    date = F.date_from_unix_date(F.col("day").cast("int"))
    day_start = F.timestamp_micros(F.col("day") * F.lit(MICROS_PER_DAY))
    day_end = F.timestamp_micros((F.col("day") + 1) * F.lit(MICROS_PER_DAY))
    slice_start = F.greatest(F.col("start"), day_start)
    slice_end = F.when(F.col("end").isNotNull(), F.least(F.col("end"), day_end))
    return days.select(
        "visit_id",
        "user_id",
        "domain",
        date.alias("date"),
        slice_start.alias("slice_start"),
        slice_end.alias("slice_end"),
        F.coalesce(F.unix_micros(slice_end) - F.unix_micros(slice_start), F.lit(0)).alias("micros"),
        (F.col("day") == start_day).alias("starts_visit"),
    )


# SQL cross-check (DuckDB).  A different formulation from the plan above:
# each active event looks up the earliest later event that ends it.
# Times are epoch microseconds until the final projection.
def _visits_cte() -> str:
    from .event_log import CLEAN_EVENTS_SQL

    return f"""
ev AS ({CLEAN_EVENTS_SQL}),
visits AS (
  SELECT a.user_id, a.id AS visit_id, a.domain, a.ts AS start_us, nx.ts AS end_us,
         CASE WHEN nx.event_type IS NULL THEN 'open'
              WHEN nx.event_type = 'active' THEN 'switch' ELSE 'inactive' END AS end_reason
  FROM ev a
  LEFT JOIN LATERAL (
    SELECT e.ts, e.event_type FROM ev e
    WHERE e.user_id = a.user_id
      AND (e.ts > a.ts OR (e.ts = a.ts AND e.id > a.id))
      AND (e.event_type = 'active' OR e.domain = a.domain)
    ORDER BY e.ts, e.id LIMIT 1
  ) nx ON TRUE
  WHERE a.event_type = 'active'
)"""


def _slices_cte() -> str:
    day = MICROS_PER_DAY
    return f"""
days AS (
  SELECT *, CAST(floor(start_us / {day}.0) AS BIGINT) AS first_day,
         CASE WHEN end_us > start_us THEN CAST(floor((end_us - 1) / {day}.0) AS BIGINT)
              ELSE CAST(floor(start_us / {day}.0) AS BIGINT) END AS last_day
  FROM visits
),
slices AS (
  SELECT visit_id, user_id, domain, day, day = first_day AS starts_visit,
         greatest(start_us, day * {day}) AS slice_start_us,
         CASE WHEN end_us IS NOT NULL THEN least(end_us, (day + 1) * {day}) END AS slice_end_us
  FROM (SELECT *, unnest(generate_series(first_day, last_day)) AS day FROM days)
)"""


VISITS_SQL = f"""
WITH {_visits_cte()}
SELECT user_id, visit_id, domain, make_timestamp(start_us) AS start, make_timestamp(end_us) AS "end", end_reason
FROM visits
"""

SPLIT_BY_DAY_SQL = f"""
WITH {_visits_cte()}, {_slices_cte()}
SELECT visit_id, user_id, domain, DATE '1970-01-01' + CAST(day AS INTEGER) AS date,
       make_timestamp(slice_start_us) AS slice_start, make_timestamp(slice_end_us) AS slice_end,
       coalesce(slice_end_us - slice_start_us, 0) AS micros
FROM slices
"""


def summary_cte() -> str:
    """``summary`` CTE: the daily domain summary of ``attention_events`` in DuckDB."""
    return f"""{_visits_cte()}, {_slices_cte()},
summary AS (
  SELECT user_id, domain, DATE '1970-01-01' + CAST(day AS INTEGER) AS date,
         CAST(floor(sum(coalesce(slice_end_us - slice_start_us, 0)) / 1000000) AS BIGINT) AS total_seconds,
         count(*) FILTER (WHERE starts_visit) AS active_count
  FROM slices GROUP BY user_id, domain, day
)"""


def _capped_sql(max_visit_seconds: int = 3600) -> str:
    limit = int(max_visit_seconds) * MICROS_PER_SECOND
    return f"""
WITH {_visits_cte()}
SELECT user_id, visit_id, domain, make_timestamp(start_us) AS start,
       make_timestamp(CASE WHEN end_us - start_us > {limit} THEN start_us + {limit} ELSE end_us END) AS "end",
       CASE WHEN end_us - start_us > {limit} THEN 'capped' ELSE end_reason END AS end_reason
FROM visits"""


# SQL cross-check (DuckDB) with a one-hour cap.
VISITS_CAPPED_SQL = _capped_sql(3600)
