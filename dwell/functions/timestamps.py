"""Event times as uploaded: ISO 8601 text or an epoch number.

Text must start with a calendar date.  ``T``, ``t`` or a space may join
an optional ``HH:MM[:SS[.fraction]]``; an offset ``Z`` or ``+HH:MM``
(colon optional) converts to UTC and text without one is UTC already.
A date alone is midnight.  Impossible dates, a bare time of day and any
trailing text are unreadable.  Numbers are epoch seconds, or epoch
milliseconds when their magnitude exceeds 2e10; fractions keep
microseconds.  Values outside years 1 to 9999 are unreadable.

Parsing never raises: an unreadable value gives NULL.  The result does
not depend on the session time zone, because the text handed to Spark
always carries an explicit offset.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[Tt ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?([Zz]|[+-]\d{2}:?\d{2})?)?\z"
)

# Epoch numbers above this magnitude are milliseconds, below it seconds.
MILLISECONDS_THRESHOLD = 20_000_000_000

# Instants of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999999Z in epoch microseconds.
MIN_MICROS = -62_135_596_800_000_000
MAX_MICROS = 253_402_300_799_999_999


def parse_iso_text(text: Column) -> Column:
    """Instant of ISO 8601 text, or NULL."""
    def group(i: int) -> Column:
        return F.regexp_extract(text, ISO_PATTERN, i)

    matched = F.coalesce(text.rlike(ISO_PATTERN), F.lit(False))
    hhmm = F.when(group(2) != "", group(2)).otherwise(F.lit("00:00"))
    ss = F.when(group(3) != "", group(3)).otherwise(F.lit("00"))
    frac = F.when(group(4) != "", F.concat(F.lit("."), group(4))).otherwise(F.lit(""))
    zone = F.when(group(5).isin("", "z", "Z"), F.lit("Z")).otherwise(group(5))
    canonical = F.concat(group(1), F.lit(" "), hhmm, F.lit(":"), ss, frac, zone)
    return F.when(matched, F.try_to_timestamp(canonical))


def parse_epoch_number(number_text: Column) -> Column:
    """Instant of an epoch number given as JSON number text, or NULL."""
    parsed = number_text.try_cast("decimal(38,6)")
    # Anything this large is far outside the range; bounding it first keeps
    # the decimal arithmetic below from overflowing.
    value = F.when(F.abs(parsed) < F.lit(10**17), parsed)
    micros = F.when(
        F.abs(value) > F.lit(MILLISECONDS_THRESHOLD), value * F.lit(1000)
    ).otherwise(value * F.lit(1_000_000))
    whole = F.floor(micros)
    in_range = whole.between(MIN_MICROS, MAX_MICROS)
    return F.when(in_range, F.timestamp_micros(whole.cast("long")))


def parse_event_time(text: Column, kind: Column) -> Column:
    """Instant of an uploaded ``timestamp`` member given its text and JSON kind."""
    return (
        F.when(kind == "string", parse_iso_text(text))
        .when(kind == "number", parse_epoch_number(text))
    )


# DuckDB forms of the same rules (epoch microseconds), used by the SQL cross-checks.
ISO_PATTERN_RE2 = ISO_PATTERN.replace(r"\z", "$")


def parse_iso_text_sql(x: str) -> str:
    def group(i: int) -> str:
        return f"regexp_extract({x}, '{ISO_PATTERN_RE2}', {i})"

    canonical = (
        f"{group(1)} || ' ' || coalesce(nullif({group(2)}, ''), '00:00') || ':' "
        f"|| coalesce(nullif({group(3)}, ''), '00') "
        f"|| CASE WHEN {group(4)} <> '' THEN '.' || {group(4)} ELSE '' END "
        f"|| CASE WHEN {group(5)} IN ('', 'z', 'Z') THEN '+00:00' ELSE {group(5)} END"
    )
    return f"CASE WHEN regexp_matches({x}, '{ISO_PATTERN_RE2}') THEN epoch_us(try_cast({canonical} AS TIMESTAMPTZ)) END"


def parse_epoch_number_sql(x: str) -> str:
    value = f"try_cast({x} AS DECIMAL(38, 6))"
    micros = (
        f"CAST(floor(CASE WHEN abs({value}) > {MILLISECONDS_THRESHOLD} THEN {value} * 1000 "
        f"ELSE {value} * 1000000 END) AS BIGINT)"
    )
    return (
        f"CASE WHEN abs({value}) < 100000000000000000 AND {micros} BETWEEN {MIN_MICROS} AND {MAX_MICROS} "
        f"THEN {micros} END"
    )
