"""Upload envelopes: decoding, validation, quarantine and flattening.

An envelope row is ``batch_id, user_header, body, received_at``; rows
sharing a ``batch_id`` are redeliveries of the same upload.  A batch is
accepted only when every check passes; one bad event rejects the whole
batch.  All checks run as array expressions on the decoded body, in one
narrow stage after the redeliveries are dropped: there is no explode or
shuffle per event until accepted batches are flattened.

Error codes: ``INVALID_USER_ID`` for a bad header, ``TIMESTAMP_ERROR``
for an unreadable or future event time, ``VALIDATION_ERROR`` for
everything else.  Quarantine rows never carry the raw value, which may
be a full URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.batches import MAX_EVENTS_PER_BATCH, decode_events, event_count, numbers_as_strings, with_written_numbers
from ..functions.calendar import MICROS_PER_SECOND, floor_div, utc_date
from ..functions.domains import MAX_DOMAIN_LENGTH, valid_domain_by_pattern
from ..functions.identity import DEFAULT_ANONYMOUS_SALT, anonymous_user_id, canonical_user_id, header_is_uuid4
from ..functions.timestamps import parse_event_time
from .event_log import EVENT_TYPES

INVALID_USER_ID = "INVALID_USER_ID"
VALIDATION_ERROR = "VALIDATION_ERROR"
TIMESTAMP_ERROR = "TIMESTAMP_ERROR"

MESSAGES = {
    "user_id": "X-User-ID header is not a version 4 UUID",
    "body": "body is not a JSON object with a data array",
    "data": f"data must hold 1 to {MAX_EVENTS_PER_BATCH} events",
    "event": "event must be the string active or inactive",
    "domain": f"domain must be a string of 1 to {MAX_DOMAIN_LENGTH} characters naming a dotted domain",
    "timestamp_type": "timestamp must be an ISO 8601 string or an epoch number",
    "timestamp_value": "timestamp is unreadable or lies after the time the batch was received",
}


def distinct_batches(batches: DataFrame) -> DataFrame:
    """One row per batch id (redeliveries are identical copies)."""
    return batches.dropDuplicates(["batch_id"])


def parse_batches(batches: DataFrame) -> DataFrame:
    """Decode each body; ``parsed`` is false when there is no data array."""
    quoted = batches.select("*", numbers_as_strings(F.col("body")).alias("quoted"))
    decoded = quoted.select(
        "batch_id", "user_header", "received_at",
        decode_events(F.col("body")).alias("events"), decode_events(F.col("quoted")).alias("quoted"))
    return decoded.select(
        "batch_id", "user_header", "received_at",
        F.col("events").isNotNull().alias("parsed"),
        with_written_numbers(F.col("events"), F.col("quoted")).alias("events"),
    )


# Per-element predicates on a decoded element struct ``e`` (which may be NULL).

def event_ok(e: Column) -> Column:
    return F.coalesce((e["event_kind"] == "string") & e["event"].isin(*EVENT_TYPES), F.lit(False))


def domain_text(e: Column) -> Column:
    """The domain member when it is a JSON string, else NULL."""
    return F.when(e["domain_kind"] == "string", e["domain"])






def timestamp_present(e: Column) -> Column:
    return F.coalesce(e["timestamp_kind"].isin("string", "number"), F.lit(False))


def event_time(e: Column) -> Column:
    return parse_event_time(e["timestamp"], e["timestamp_kind"])




def _first_failure(checked: Column, ok) -> Column:
    """0-based position of the first element failing ``ok``; NULL when none fails."""
    position = F.array_position(F.transform(checked, lambda c: ~ok(c)), True)
    return F.when(position > 0, (position - 1).cast("int"))


def check_element(e: Column) -> Column:
    """The checks of one decoded element, each expensive step evaluated once.

    Lambdas of ``transform`` are interpreted without sharing repeated
    subexpressions, so the domain rule (in its one-pattern form) and the
    time parser each appear exactly once here; ``domain_ok`` and
    ``ts_ok`` are derived from these fields.  A NULL element fails every
    check.
    """
    return F.struct(
        e["event"].alias("event"),
        F.when(e["event_kind"] == "string", e["event"]).alias("event_text"),
        event_ok(e).alias("event_ok"),
        F.length(domain_text(e)).cast("int").alias("domain_length"),
        valid_domain_by_pattern(domain_text(e)).alias("domain"),
        timestamp_present(e).alias("ts_present"),
        event_time(e).alias("ts"),
        F.coalesce(
            (e["event_kind"] == "string") & (e["domain_kind"] == "string") & timestamp_present(e), F.lit(False)
        ).alias("required_ok"),
    )


def element_domain_ok(c: Column) -> Column:
    return F.coalesce(c["domain_length"].between(1, MAX_DOMAIN_LENGTH) & c["domain"].isNotNull(), F.lit(False))


def element_ts_ok(c: Column, as_of: Column) -> Column:
    return F.coalesce(c["ts"] <= as_of, F.lit(False))


def _rejection(field: str, code: Column | str, pos: Column, message: Column | str) -> Column:
    return F.struct(
        F.lit(field).alias("field"),
        (F.lit(code) if isinstance(code, str) else code).alias("code"),
        pos.cast("int").alias("pos"),
        (F.lit(message) if isinstance(message, str) else message).alias("message"),
    )


def _rejection_list() -> Column:
    """Array of ``(field, code, pos, message)`` from the columns of ``checked_batches``."""
    parsed = F.col("checked").isNotNull()
    header = F.col("user_header")
    event_pos, domain_pos, ts_pos = F.col("event_pos"), F.col("domain_pos"), F.col("ts_pos")
    ts_missing = ~F.col("ts_first_present")
    candidates = [
        F.when(header.isNotNull() & ~header_is_uuid4(header),
               _rejection("user_id", INVALID_USER_ID, F.lit(None), MESSAGES["user_id"])),
        F.when(~parsed, _rejection("body", VALIDATION_ERROR, F.lit(None), MESSAGES["body"])),
        F.when(parsed & ~F.size("checked").between(1, MAX_EVENTS_PER_BATCH),
               _rejection("data", VALIDATION_ERROR, F.lit(None), MESSAGES["data"])),
        F.when(parsed & event_pos.isNotNull(),
               _rejection("event", VALIDATION_ERROR, event_pos, MESSAGES["event"])),
        F.when(parsed & domain_pos.isNotNull(),
               _rejection("domain", VALIDATION_ERROR, domain_pos, MESSAGES["domain"])),
        F.when(parsed & ts_pos.isNotNull(),
               _rejection(
                   "timestamp",
                   F.when(ts_missing, F.lit(VALIDATION_ERROR)).otherwise(F.lit(TIMESTAMP_ERROR)),
                   ts_pos,
                   F.when(ts_missing, F.lit(MESSAGES["timestamp_type"])).otherwise(F.lit(MESSAGES["timestamp_value"])),
               )),
    ]
    return F.array_compact(F.array(*candidates))


def resolved_user(header: Column, batch_id: Column, salt: str) -> Column:
    """User of a batch: the canonical header id, or an anonymous id without header."""
    return F.when(header.isNull(), anonymous_user_id(batch_id, salt)).otherwise(canonical_user_id(header))


def checked_batches(batches: DataFrame) -> DataFrame:
    """Distinct batches with every element decoded and checked once.

    Columns: ``batch_id, user_header, received_at, checked`` where
    ``checked`` is NULL for a body without a data array, else one
    :func:`check_element` struct per element.  Later steps only read
    fields of these structs, so the parsers run once per element
    whichever way the optimizer arranges the consumers.
    """
    decoded = distinct_batches(batches).select(
        "batch_id", "user_header", "received_at", decode_events(F.col("body")).alias("events")
    )
    return decoded.select(
        "batch_id", "user_header", "received_at",
        F.transform("events", check_element).alias("checked"),
    )


def validated_batches(batches: DataFrame, salt: str = DEFAULT_ANONYMOUS_SALT) -> DataFrame:
    """Distinct batches with checked events, their rejections and their user.

    Columns: ``batch_id, user_header, received_at, checked, rejections,
    accepted, user_id``.
    """
    checked = checked_batches(batches)
    positions = checked.select(
        "*",
        _first_failure(F.col("checked"), lambda c: c["event_ok"]).alias("event_pos"),
        _first_failure(F.col("checked"), element_domain_ok).alias("domain_pos"),
        _first_failure(F.col("checked"), lambda c: element_ts_ok(c, F.col("received_at"))).alias("ts_pos"),
    )
    with_first = positions.select(
        "*", F.element_at("checked", F.col("ts_pos") + 1)["ts_present"].alias("ts_first_present")
    )
    return with_first.select(
        "batch_id", "user_header", "received_at", "checked",
        _rejection_list().alias("rejections"),
    ).select(
        "*",
        (F.size("rejections") == 0).alias("accepted"),
        resolved_user(F.col("user_header"), F.col("batch_id"), salt).alias("user_id"),
    )


# The three functions below select rows of ``validated_batches`` with
# generators (``inline``/``posexplode`` over an array that is empty or NULL
# for the rows to drop) rather than with a filter.  The optimizer pushes a
# filter below the projection that decodes and checks the body, where it
# would decode every body a second time; a generator keeps that work in
# the one projection.  The array must be more than a column: of a bare column
# the optimizer infers a filter on its size, and pushes that one down too.

def rejected_batches(validated: DataFrame) -> DataFrame:
    """Quarantine rows: one per rejected batch and failing field."""
    rejections = F.when(~F.col("accepted"), F.col("rejections"))
    return validated.select("batch_id", "received_at", F.inline(rejections)).select(
        "batch_id", "pos", "field", "code", "message", "received_at"
    )


def flatten_events(validated: DataFrame) -> DataFrame:
    """One row per event of an accepted batch, with its id, user, domain and time."""
    rows = validated.select(
        "batch_id", "user_id",
        F.posexplode(F.when(F.col("accepted"), F.col("checked"))).alias("pos", "c"),
    )
    return rows.select(
        (F.col("batch_id") * F.lit(MAX_EVENTS_PER_BATCH) + F.col("pos")).alias("id"),
        "batch_id",
        F.col("pos").cast("int").alias("pos"),
        "user_id",
        F.col("c.event").alias("event_type"),
        F.col("c.domain").alias("domain"),
        F.col("c.ts").alias("timestamp"),
    )


def accepted_batches(validated: DataFrame) -> DataFrame:
    """One row per accepted batch: ``batch_id, user_id, events, received_at``."""
    receipt = F.struct(
        F.col("batch_id"),
        F.col("user_id"),
        F.size("checked").cast("long").alias("events"),
        F.col("received_at"),
    )
    return validated.select(F.inline(F.when(F.col("accepted"), F.array(receipt))))


def ingest_receipts(validated: DataFrame) -> DataFrame:
    """One row per accepted batch: its user and the number of events stored."""
    return accepted_batches(validated)


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """Rejected batches per UTC receipt date, field and code."""
    return rejected.groupBy(
        utc_date(F.col("received_at")).alias("received_date"), "field", "code"
    ).agg(F.count(F.lit(1)).alias("batches"))


def element_rows(batches: DataFrame) -> DataFrame:
    """One row per element of each parsed body: ``batch_id, pos, received_at, c``."""
    return checked_batches(batches).select(
        "batch_id", "received_at", F.posexplode("checked").alias("pos", "c")
    ).withColumn("pos", F.col("pos").cast("int"))


def check_required_fields(batches: DataFrame) -> DataFrame:
    """Per batch: are ``data`` and the three members present with the right JSON types?"""
    checked = checked_batches(batches)
    failed = _first_failure(F.col("checked"), lambda c: c["required_ok"])
    return checked.select(
        "batch_id",
        (F.col("checked").isNotNull() & failed.isNull()).alias("ok"),
        failed.alias("failed_pos"),
    )


def check_batch_size(batches: DataFrame) -> DataFrame:
    """Per batch: the number of events, NULL without a data list, and whether it is allowed."""
    counted = distinct_batches(batches).select("batch_id", event_count(F.col("body")).cast("int").alias("n_events"))
    return counted.select(
        "batch_id", "n_events", F.coalesce(F.col("n_events").between(1, MAX_EVENTS_PER_BATCH), F.lit(False)).alias("ok"))


def check_event_type(batches: DataFrame) -> DataFrame:
    return element_rows(batches).select(
        "batch_id", "pos", F.col("c.event_text").alias("event"), F.col("c.event_ok").alias("ok")
    )


def check_domain_length(batches: DataFrame) -> DataFrame:
    return element_rows(batches).select(
        "batch_id", "pos", F.col("c.domain_length").alias("domain_length"),
        F.coalesce(F.col("c.domain_length").between(1, MAX_DOMAIN_LENGTH), F.lit(False)).alias("ok"),
    )


def check_domain_format(batches: DataFrame) -> DataFrame:
    return element_rows(batches).select(
        "batch_id", "pos", F.col("c.domain").alias("domain"), F.col("c.domain").isNotNull().alias("ok")
    )


def parse_timestamps(batches: DataFrame) -> DataFrame:
    return element_rows(batches).select(
        "batch_id", "pos", F.col("c.ts").alias("ts"), F.col("c.ts").isNotNull().alias("ok")
    )


def check_not_future(batches: DataFrame, as_of: str | None = None) -> DataFrame:
    """``ok`` when the event time is at or before ``as_of`` (default: receipt time)."""
    limit = F.col("received_at") if as_of is None else F.lit(as_of).cast("timestamp")
    return element_rows(batches).select(
        "batch_id", "pos", F.col("c.ts").alias("ts"), limit.alias("as_of"),
        F.coalesce(F.col("c.ts") <= limit, F.lit(False)).alias("ok"),
    )


def resolve_user_ids(batches: DataFrame) -> DataFrame:
    """Per batch with a header: its canonical UUID4, or NULL and ``ok`` false."""
    rows = distinct_batches(batches.select("batch_id", "user_header")).where(F.col("user_header").isNotNull())
    return rows.select(
        "batch_id", "user_header",
        canonical_user_id(F.col("user_header")).alias("user_id"),
        header_is_uuid4(F.col("user_header")).alias("ok"),
    )


def assign_anonymous_ids(batches: DataFrame, salt: str = DEFAULT_ANONYMOUS_SALT) -> DataFrame:
    """Per batch without a header: a deterministic anonymous UUID4."""
    rows = distinct_batches(batches.select("batch_id", "user_header")).where(F.col("user_header").isNull())
    return rows.select("batch_id", anonymous_user_id(F.col("batch_id"), salt).alias("user_id"))


LATENESS_BANDS = (
    # (band, lower bound in seconds, inclusive; None for no bound)
    ("future", None),
    ("under_1m", 0),
    ("under_1h", 60),
    ("under_1d", 3600),
    ("under_7d", 86400),
    ("older", 7 * 86400),
)


def late_arrivals(batches: DataFrame) -> DataFrame:
    """Events per receipt day and lateness band, with the largest lateness seen."""
    rows = element_rows(batches).select("received_at", F.col("c.ts").alias("ts")).where(F.col("ts").isNotNull())
    lateness = F.unix_micros("received_at") - F.unix_micros("ts")
    band = F.lit("future")
    for name, lower in LATENESS_BANDS[1:]:
        band = F.when(lateness >= F.lit(lower * 1_000_000), F.lit(name)).otherwise(band)
    return (
        rows.select(utc_date(F.col("received_at")).alias("received_date"), band.alias("band"), lateness.alias("lateness"))
        .groupBy("received_date", "band")
        .agg(
            F.count(F.lit(1)).alias("events"),
            floor_div(F.max("lateness"), MICROS_PER_SECOND).alias("max_lateness_seconds"),
        )
    )


# SQL cross-checks (DuckDB).  ``elements`` has one row per element of each
# parsed body with the member texts, JSON kinds and per-element checks.
_NUMBER_KINDS = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _uploads_cte(salt: str = DEFAULT_ANONYMOUS_SALT) -> str:
    from ..functions.domains import domain_is_valid_sql, normalize_domain_sql
    from ..functions.identity import anonymous_user_id_sql, canonical_user_id_sql
    from ..functions.timestamps import parse_epoch_number_sql, parse_iso_text_sql

    members = []
    for m in ("event", "domain", "timestamp"):
        members.append(f"CASE WHEN json_type(e) = 'OBJECT' THEN json_type(e, '$.{m}') END AS {m}_t")
        members.append(f"CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.{m}') END AS {m}_v")
    return f"""
b AS (SELECT DISTINCT batch_id, user_header, body, received_at FROM event_batches),
p AS (
  SELECT *,
    CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.data') = 'ARRAY', false)
         ELSE false END AS parsed,
    {canonical_user_id_sql('user_header')} AS resolved
  FROM b
),
p2 AS (
  SELECT *, CASE WHEN parsed THEN CAST(json_array_length(body, '$.data') AS BIGINT) END AS n_events,
    CASE WHEN user_header IS NULL THEN {anonymous_user_id_sql('batch_id', salt)} ELSE resolved END AS user_id
  FROM p
),
raw_elements AS (
  SELECT batch_id, received_at, CAST(pos AS INTEGER) AS pos, json_extract(body, '$.data[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(n_events)) AS pos FROM p2 WHERE parsed)
),
typed AS (
  SELECT batch_id, received_at, pos, {", ".join(members)} FROM raw_elements
),
elements AS (
  SELECT *,
    CASE WHEN event_t = 'VARCHAR' THEN event_v END AS event_text,
    CASE WHEN domain_t = 'VARCHAR' THEN domain_v END AS domain_text,
    coalesce(event_t = 'VARCHAR' AND event_v IN ('active', 'inactive'), false) AS event_ok,
    CASE WHEN domain_t = 'VARCHAR' THEN length(domain_v) END AS domain_length,
    CASE WHEN domain_t = 'VARCHAR' AND {domain_is_valid_sql('domain_v')} THEN {normalize_domain_sql('domain_v')} END
      AS domain_n,
    coalesce(timestamp_t = 'VARCHAR' OR timestamp_t IN {_NUMBER_KINDS}, false) AS ts_present,
    CASE WHEN timestamp_t = 'VARCHAR' THEN {parse_iso_text_sql('timestamp_v')}
         WHEN timestamp_t IN {_NUMBER_KINDS} THEN {parse_epoch_number_sql('timestamp_v')} END AS ts_us
  FROM typed
),
checked AS (
  SELECT *, coalesce(domain_length BETWEEN 1 AND {MAX_DOMAIN_LENGTH}, false) AND domain_n IS NOT NULL AS domain_ok,
    coalesce(ts_us <= epoch_us(received_at), false) AS ts_ok
  FROM elements
),
firsts AS (
  SELECT batch_id,
    min(pos) FILTER (WHERE NOT event_ok) AS event_pos,
    min(pos) FILTER (WHERE NOT domain_ok) AS domain_pos,
    min(pos) FILTER (WHERE NOT ts_ok) AS ts_pos,
    arg_min(ts_present, pos) FILTER (WHERE NOT ts_ok) AS ts_first_present
  FROM checked GROUP BY batch_id
),
rejections AS (
  SELECT batch_id, CAST(NULL AS INTEGER) AS pos, 'user_id' AS field, '{INVALID_USER_ID}' AS code,
         '{MESSAGES["user_id"]}' AS message FROM p2 WHERE user_header IS NOT NULL AND resolved IS NULL
  UNION ALL
  SELECT batch_id, NULL, 'body', '{VALIDATION_ERROR}', '{MESSAGES["body"]}' FROM p2 WHERE NOT parsed
  UNION ALL
  SELECT batch_id, NULL, 'data', '{VALIDATION_ERROR}', '{MESSAGES["data"]}' FROM p2
   WHERE parsed AND n_events NOT BETWEEN 1 AND {MAX_EVENTS_PER_BATCH}
  UNION ALL
  SELECT batch_id, event_pos, 'event', '{VALIDATION_ERROR}', '{MESSAGES["event"]}' FROM firsts WHERE event_pos IS NOT NULL
  UNION ALL
  SELECT batch_id, domain_pos, 'domain', '{VALIDATION_ERROR}', '{MESSAGES["domain"]}' FROM firsts WHERE domain_pos IS NOT NULL
  UNION ALL
  SELECT batch_id, ts_pos, 'timestamp',
         CASE WHEN ts_first_present THEN '{TIMESTAMP_ERROR}' ELSE '{VALIDATION_ERROR}' END,
         CASE WHEN ts_first_present THEN '{MESSAGES["timestamp_value"]}' ELSE '{MESSAGES["timestamp_type"]}' END
  FROM firsts WHERE ts_pos IS NOT NULL
),
accepted AS (SELECT * FROM p2 WHERE batch_id NOT IN (SELECT batch_id FROM rejections)),
flat AS (
  SELECT c.batch_id * {MAX_EVENTS_PER_BATCH} + c.pos AS id, c.batch_id, c.pos, a.user_id, c.event_text AS event_type,
         c.domain_n AS domain, c.ts_us
  FROM checked c JOIN accepted a ON a.batch_id = c.batch_id
)"""


def _with_uploads(select: str) -> str:
    return f"WITH {_uploads_cte()}\n{select}"


PARSE_TIMESTAMPS_SQL = _with_uploads(
    "SELECT batch_id, pos, make_timestamp(ts_us) AS ts, ts_us IS NOT NULL AS ok FROM checked"
)
CHECK_NOT_FUTURE_SQL = _with_uploads(
    "SELECT batch_id, pos, make_timestamp(ts_us) AS ts, make_timestamp(epoch_us(received_at)) AS as_of, ts_ok AS ok "
    "FROM checked"
)
CHECK_EVENT_TYPE_SQL = _with_uploads("SELECT batch_id, pos, event_text AS event, event_ok AS ok FROM checked")
CHECK_DOMAIN_LENGTH_SQL = _with_uploads(
    "SELECT batch_id, pos, CAST(domain_length AS INTEGER) AS domain_length, "
    f"coalesce(domain_length BETWEEN 1 AND {MAX_DOMAIN_LENGTH}, false) AS ok FROM checked"
)
CHECK_DOMAIN_FORMAT_SQL = _with_uploads(
    "SELECT batch_id, pos, domain_n AS domain, domain_n IS NOT NULL AS ok FROM checked"
)
CHECK_BATCH_SIZE_SQL = _with_uploads(
    "SELECT batch_id, CAST(n_events AS INTEGER) AS n_events, "
    f"coalesce(n_events BETWEEN 1 AND {MAX_EVENTS_PER_BATCH}, false) AS ok FROM p2"
)
CHECK_REQUIRED_FIELDS_SQL = _with_uploads(
    """SELECT p2.batch_id, p2.parsed AND f.failed_pos IS NULL AS ok, f.failed_pos
FROM p2 LEFT JOIN (
  SELECT batch_id, min(pos) AS failed_pos FROM checked
  WHERE NOT (coalesce(event_t = 'VARCHAR', false) AND coalesce(domain_t = 'VARCHAR', false) AND ts_present)
  GROUP BY batch_id) f ON f.batch_id = p2.batch_id"""
)
RESOLVE_USER_IDS_SQL = _with_uploads(
    "SELECT batch_id, user_header, resolved AS user_id, resolved IS NOT NULL AS ok FROM p2 WHERE user_header IS NOT NULL"
)
ASSIGN_ANONYMOUS_IDS_SQL = _with_uploads("SELECT batch_id, user_id FROM p2 WHERE user_header IS NULL")
REJECTED_BATCHES_SQL = _with_uploads("SELECT batch_id, pos, field, code, message FROM rejections")
FLATTEN_EVENTS_SQL = _with_uploads(
    "SELECT id, batch_id, pos, user_id, event_type, domain, make_timestamp(ts_us) AS timestamp FROM flat"
)
INGEST_RECEIPTS_SQL = _with_uploads(
    "SELECT batch_id, user_id, n_events AS events, make_timestamp(epoch_us(received_at)) AS received_at FROM accepted"
)
REJECTION_COUNTS_SQL = _with_uploads(
    """SELECT CAST(make_timestamp(epoch_us(b.received_at)) AS DATE) AS received_date, r.field, r.code,
       count(DISTINCT r.batch_id) AS batches
FROM rejections r JOIN b ON b.batch_id = r.batch_id GROUP BY ALL"""
)
LATE_ARRIVALS_SQL = _with_uploads(
    """SELECT received_date, band, count(*) AS events, CAST(floor(max(lateness) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM (
  SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_date,
         epoch_us(received_at) - ts_us AS lateness,
         CASE WHEN epoch_us(received_at) - ts_us < 0 THEN 'future'
              WHEN epoch_us(received_at) - ts_us < 60000000 THEN 'under_1m'
              WHEN epoch_us(received_at) - ts_us < 3600000000 THEN 'under_1h'
              WHEN epoch_us(received_at) - ts_us < 86400000000 THEN 'under_1d'
              WHEN epoch_us(received_at) - ts_us < 604800000000 THEN 'under_7d'
              ELSE 'older' END AS band
  FROM checked WHERE ts_us IS NOT NULL)
GROUP BY received_date, band"""
)
def _replayed_sql() -> str:
    from ..functions.domains import domain_is_valid_sql, normalize_domain_sql

    return _with_uploads(
        _REPLAYED_TEMPLATE.format(valid=domain_is_valid_sql("domain"), norm=normalize_domain_sql("domain"))
    )


_REPLAYED_TEMPLATE = (
    """SELECT f.id, f.batch_id, s.stored_rows,
       coalesce(s.event_type = f.event_type AND s.ts_us = f.ts_us AND s.domain = f.domain, false) AS same_content
FROM flat f JOIN (
  SELECT id, count(*) AS stored_rows, any_value(event_type) AS event_type, any_value(epoch_us("timestamp")) AS ts_us,
         any_value(CASE WHEN {valid} THEN {norm} END) AS domain
  FROM attention_events GROUP BY id) s ON s.id = f.id"""
)

REPLAYED_EVENTS_SQL = _replayed_sql()
ENSURE_USERS_SQL = _with_uploads(
    """SELECT user_id AS id, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS password,
       make_timestamp(min(epoch_us(received_at))) AS created_at, CAST(NULL AS TIMESTAMP) AS deleted_at
FROM accepted WHERE user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id"""
)
APPEND_EVENTS_SQL = _with_uploads(
    """SELECT id, user_id, domain, event_type, make_timestamp(ts_us) AS timestamp,
       CAST(make_timestamp(ts_us) AS DATE) AS event_date
FROM flat WHERE id NOT IN (SELECT id FROM attention_events WHERE id IS NOT NULL)"""
)
