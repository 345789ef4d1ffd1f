"""Scalar rules: domain normalisation, privacy scrub, user ids, event times."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dwell.functions.domains import domain_is_valid, scrub_domain, valid_domain
from dwell.functions.timestamps import parse_event_time

# (raw, N(raw) or None when invalid)
DOMAIN_CASES = [
    ("example.com", "example.com"),
    ("  HTTPS://WWW.YouTube.com:443/watch?v=1 ", "youtube.com"),
    ("\texample.com\n", "example.com"),
    ("http://m.reddit.com/r/x", "m.reddit.com"),
    ("www.www.example.com", "www.example.com"),
    ("192.168.0.1:8080", "192.168.0.1"),
    ("ПРИМЕР.РФ", "пример.рф"),
    ("example.com.", "example.com."),
    ("www.com", "com"),
    ("localhost/a.b", "localhost"),
    ("example.com?q=secret", "example.com?q=secret"),
    ("example.com#top", "example.com#top"),
    ("user:pw@example.com", "user"),
    ("ftp://example.com", "ftp"),
    (" 　a.test \x1c", "a.test"),
    ("localhost", None),
    ("   ", None),
    ("//example.com", None),
    ("www.", None),
    ("", None),
    (None, None),
    ("a" * 250 + ".test", "a" * 250 + ".test"),
    ("a" * 251 + ".test", None),
    ("https://" + "a" * 240 + ".test/" + "p" * 100, "a" * 240 + ".test"),
]

# (raw, scrubbed host or None)
SCRUB_CASES = [
    ("example.com?q=secret", "example.com"),
    ("example.com#top", "example.com"),
    ("user:pw@example.com", "example.com"),
    ("ftp://example.com", "example.com"),
    (" HTTPS://WWW.A.test:443/x#y", "a.test"),
    ("about:blank", None),
    ("file:///x.txt", None),
    ("chrome://settings", None),
    ("localhost", None),
    ("a@b@c.test/x@y", "c.test"),
]


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_normalize_domain_cases(spark):
    df = one_column(spark, [raw for raw, _ in DOMAIN_CASES])
    got = [r.d for r in df.select(valid_domain(F.col("v")).alias("d")).collect()]
    assert got == [expected for _, expected in DOMAIN_CASES]


def test_domain_validity_never_null(spark):
    df = one_column(spark, [raw for raw, _ in DOMAIN_CASES])
    assert df.where(domain_is_valid(F.col("v")).isNull()).count() == 0


def test_case_and_padding_do_not_change_domain(spark):
    values = ["A.Test", " a.test\t", "WWW.A.TEST", "https://a.TEST/x"]
    df = one_column(spark, values)
    assert {r.d for r in df.select(valid_domain(F.col("v")).alias("d")).collect()} == {"a.test"}


def test_scrub_cases(spark):
    df = one_column(spark, [raw for raw, _ in SCRUB_CASES])
    got = [r.d for r in df.select(scrub_domain(F.col("v")).alias("d")).collect()]
    assert got == [expected for _, expected in SCRUB_CASES]


U = "f47ac10b-58cc-4372-a567-0e02b2c3d479"

HEADER_CASES = [
    (U, U),
    (U.upper(), U),
    (U.replace("-", ""), U),
    ("{" + U + "}", U),
    ("urn:uuid:" + U, U),
    ("URN:UUID:" + U.upper(), U),
    ("6ba7b810-9dad-11d1-80b4-00c04fd430c8", None),  # version 1
    ("6fa459ea-ee8a-3ca4-894e-db77e160355e", None),  # version 3
    ("886313e1-3b8a-5372-9b90-0c9aee199e5d", None),  # version 5
    ("not-a-uuid", None),
    ("123", None),
    (U[:-1], None),
    (U + "-extra", None),
    ("", None),
    (U.replace("a567", "c567"), None),
    (U + "\n", None),
    (" " + U, None),
    ("{" + U, None),
]


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


# (text, JSON kind, expected instant or None)
TIME_CASES = [
    ("2025-04-05T13:00:00+03:00", "string", utc(2025, 4, 5, 10)),
    ("2025-04-05T10:00:00", "string", utc(2025, 4, 5, 10)),
    ("2025-04-05T10:00:00Z", "string", utc(2025, 4, 5, 10)),
    ("2025-04-05 10:00:00.123456Z", "string", utc(2025, 4, 5, 10, 0, 0, 123456)),
    ("2025-04-05T07:00:00.5-03:00", "string", utc(2025, 4, 5, 10, 0, 0, 500000)),
    ("2025-04-05", "string", utc(2025, 4, 5)),
    ("2025-04-05T10:00", "string", utc(2025, 4, 5, 10)),
    ("1743847200", "number", utc(2025, 4, 5, 10)),
    ("1743847200000", "number", utc(2025, 4, 5, 10)),
    ("1743847200.25", "number", utc(2025, 4, 5, 10, 0, 0, 250000)),
    ("-1", "number", utc(1969, 12, 31, 23, 59, 59)),
    ("1e300", "number", None),
    ("99999999999999999", "number", None),
    ("10:00:00", "string", None),
    ("2025-02-30T00:00:00Z", "string", None),
    ("junk", "string", None),
    ("", "string", None),
    ("2025-04-05T10:00:00Z garbage", "string", None),
    ("2025", "string", None),
    ("true", "boolean", None),
    (None, "null", None),
    (None, None, None),
]


def test_event_time_cases(spark):
    df = spark.createDataFrame([(t, k) for t, k, _ in TIME_CASES], "t string, k string")
    got = [r.ts for r in df.select(parse_event_time(F.col("t"), F.col("k")).alias("ts")).collect()]
    expected = [e.replace(tzinfo=None) if e else None for _, _, e in TIME_CASES]
    assert [g.replace(tzinfo=None) if g else None for g in got] == expected


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-04-05T10:00:00", "string"), ("2025-04-05", "string")], "t string, k string")
    expr = F.unix_micros(parse_event_time(F.col("t"), F.col("k"))).alias("us")
    before = [r.us for r in df.select(expr).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [r.us for r in df.select(expr).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [1743847200000000, 1743811200000000]


def test_domain_forms_agree_on_cases(spark):
    from dwell.functions.domains import valid_domain_by_pattern

    df = one_column(spark, [raw for raw, _ in DOMAIN_CASES])
    rows = df.select(valid_domain(F.col("v")).alias("a"), valid_domain_by_pattern(F.col("v")).alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows]


def test_domain_forms_agree_on_stored_log(spark, data_dir):
    import os

    from dwell.functions.domains import valid_domain_by_pattern

    for folder in ("sf0.01", "odd"):
        events = spark.read.parquet(os.path.join(data_dir, folder, "attention_events.parquet"))
        both = events.select(
            valid_domain(F.col("domain")).alias("a"), valid_domain_by_pattern(F.col("domain")).alias("b")
        )
        assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
