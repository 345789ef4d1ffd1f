"""Upload validation, quarantine and flattening on envelopes built here.

All envelopes, headers and bodies below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from dwell.operators import uploads
from dwell.sources.tables import BATCHES, SCHEMAS

U = "f47ac10b-58cc-4372-a567-0e02b2c3d479"
RECEIVED = dt.datetime(2025, 4, 5, 12, 0, tzinfo=dt.timezone.utc)


def event(kind="active", domain="example.com", ts="2025-04-05T10:00:00Z"):
    return {"event": kind, "domain": domain, "timestamp": ts}


def body(*events):
    return json.dumps({"data": list(events)})


ENVELOPES = [
    # batch_id, header, body, expected failing fields {field: (code, pos)}
    (1, U, body(event()), {}),
    (2, None, body(event(), event("inactive", ts="2025-04-05T10:05:22Z")), {}),
    (3, U.upper(), body(*[event()] * 100), {}),
    (4, U, body(), {"data": ("VALIDATION_ERROR", None)}),
    (5, U, body(*[event()] * 101), {"data": ("VALIDATION_ERROR", None)}),
    (6, U, "{}", {"body": ("VALIDATION_ERROR", None)}),
    (7, U, "{bad", {"body": ("VALIDATION_ERROR", None)}),
    (8, U, None, {"body": ("VALIDATION_ERROR", None)}),
    (9, "not-a-uuid", '{"data": 5}', {"user_id": ("INVALID_USER_ID", None), "body": ("VALIDATION_ERROR", None)}),
    (10, U, '{"data": [null]}', {
        "event": ("VALIDATION_ERROR", 0), "domain": ("VALIDATION_ERROR", 0), "timestamp": ("VALIDATION_ERROR", 0)}),
    (11, U, body(event(), event("ACTIVE")), {"event": ("VALIDATION_ERROR", 1)}),
    (12, U, body(event(domain=1.5)), {"domain": ("VALIDATION_ERROR", 0)}),
    (13, U, body(event(domain="a" * 252 + ".com")), {"domain": ("VALIDATION_ERROR", 0)}),
    (14, U, body(event(domain="localhost")), {"domain": ("VALIDATION_ERROR", 0)}),
    (15, U, body(event(ts="10:00:00")), {"timestamp": ("TIMESTAMP_ERROR", 0)}),
    (16, U, body(event(ts="2025-02-30T00:00:00Z")), {"timestamp": ("TIMESTAMP_ERROR", 0)}),
    (17, U, body(event(ts="2025-04-05T12:00:00Z")), {}),
    (18, U, body(event(ts="2025-04-05T12:00:00.000001Z")), {"timestamp": ("TIMESTAMP_ERROR", 0)}),
    (19, U, body(event(ts=True)), {"timestamp": ("VALIDATION_ERROR", 0)}),
    (20, U, body(event(), {"event": "active", "domain": "a.test"}), {"timestamp": ("VALIDATION_ERROR", 1)}),
    (21, U, body(event(ts=1743847200)), {}),
    (22, "", body(event()), {"user_id": ("INVALID_USER_ID", None)}),
    (23, U, body(event(domain="  HTTPS://WWW.Example.com/x ", ts="2025-04-05T13:00:00+03:00"),
                 {**event(), "extra": {"nested": [1, 2]}}), {}),
    (24, U, body(event(" inactive")), {"event": ("VALIDATION_ERROR", 0)}),
    # Not JSON, though lenient parsers take it.
    (25, U, body(event()).replace('"', "'"), {"body": ("VALIDATION_ERROR", None)}),
    (26, U, '{"data": [{"event": "active", "domain": "a.test", "timestamp": NaN}]}', {"body": ("VALIDATION_ERROR", None)}),
    (27, U, '{"data": [{"event": "active", "domain": "a.test", "timestamp": +INF}]}', {"body": ("VALIDATION_ERROR", None)}),
    # A repeated member beside an element that is no object.
    (28, U, '{"x": 1, "x": 2, "data": [{"event": "active", "domain": "a.test", "timestamp": 1743847200}, 5]}', {
        "event": ("VALIDATION_ERROR", 1), "domain": ("VALIDATION_ERROR", 1), "timestamp": ("VALIDATION_ERROR", 1)}),
]


def envelopes(spark):
    rows = [(b, h, text, RECEIVED) for b, h, text, _ in ENVELOPES]
    # A redelivered envelope: same batch_id, same values.
    rows.append(rows[0])
    return spark.createDataFrame(rows, SCHEMAS[BATCHES])


def test_rejections(spark):
    validated = uploads.validated_batches(envelopes(spark))
    got = {}
    for r in uploads.rejected_batches(validated).collect():
        assert r.message and "example" not in r.message
        got.setdefault(r.batch_id, {})[r.field] = (r.code, r.pos)
    expected = {b: fails for b, _, _, fails in ENVELOPES if fails}
    assert got == expected


def test_flatten_accepted_batches(spark):
    validated = uploads.validated_batches(envelopes(spark))
    rows = uploads.flatten_events(validated).collect()
    accepted = {b for b, _, _, fails in ENVELOPES if not fails}
    assert {r.batch_id for r in rows} == accepted
    by_id = {r.id: r for r in rows}
    assert len(by_id) == len(rows)
    assert by_id[100].user_id == U and by_id[100].domain == "example.com"
    assert by_id[100].timestamp.replace(tzinfo=None) == dt.datetime(2025, 4, 5, 10)
    assert by_id[2301].domain == "example.com"
    assert by_id[2300].domain == "example.com"
    assert by_id[2300].timestamp.replace(tzinfo=None) == dt.datetime(2025, 4, 5, 10)
    assert by_id[2100].timestamp.replace(tzinfo=None) == dt.datetime(2025, 4, 5, 10)
    assert sum(1 for r in rows if r.batch_id == 3) == 100
    anonymous = {r.user_id for r in rows if r.batch_id == 2}
    assert len(anonymous) == 1 and U not in anonymous


def test_receipts(spark):
    validated = uploads.validated_batches(envelopes(spark))
    receipts = {r.batch_id: r.events for r in uploads.ingest_receipts(validated).collect()}
    assert receipts == {1: 1, 2: 2, 3: 100, 17: 1, 21: 1, 23: 2}


def test_element_checks(spark):
    df = envelopes(spark)
    sizes = {r.batch_id: (r.n_events, r.ok) for r in uploads.check_batch_size(df).collect()}
    assert sizes[4] == (0, False) and sizes[5] == (101, False) and sizes[3] == (100, True)
    assert sizes[6] == (None, False) and sizes[10] == (1, True)
    required = {r.batch_id: (r.ok, r.failed_pos) for r in uploads.check_required_fields(df).collect()}
    assert required[1] == (True, None) and required[10] == (False, 0) and required[20] == (False, 1)
    assert required[12] == (False, 0) and required[19] == (False, 0) and required[8] == (False, None)
    lengths = {(r.batch_id, r.pos): r.domain_length for r in uploads.check_domain_length(df).collect()}
    assert lengths[(13, 0)] == 256 and lengths[(12, 0)] is None and lengths[(23, 0)] == len("  HTTPS://WWW.Example.com/x ")
    future = {(r.batch_id, r.pos): r.ok for r in uploads.check_not_future(df).collect()}
    assert future[(17, 0)] is True and future[(18, 0)] is False


def test_late_arrival_bands(spark):
    df = envelopes(spark)
    bands = {r.band: r for r in uploads.late_arrivals(df).collect()}
    assert bands["under_1d"].max_lateness_seconds == 7200
    assert bands["under_1m"].max_lateness_seconds == 0
    assert bands["future"].max_lateness_seconds == -1


def test_bodies_are_read_as_one_whole_value(spark):
    """The bodies are made up for the test: damaged ones and one that repeats unknown members."""
    event = '{"event": "active", "domain": "a.test", "timestamp": "2026-04-20T10:00:00Z", "x": 1, "x": 2}'
    good = '{"y": 1, "y": 2, "data": [%s]}' % event
    bodies = {1: good, 2: good + " trailing", 3: good + "}", 4: good + good, 5: good + "," + good, 6: '{"data": []}],['}
    received = dt.datetime(2026, 4, 21, tzinfo=dt.timezone.utc)
    batches = spark.createDataFrame([(k, None, b, received) for k, b in bodies.items()], SCHEMAS[BATCHES])
    assert {r.batch_id for r in uploads.parse_batches(batches).where("parsed").collect()} == {1}
    validated = uploads.validated_batches(batches)
    assert {(r.batch_id, r.field) for r in uploads.rejected_batches(validated).collect()} == {(k, "body") for k in range(2, 7)}
    assert [r.id for r in uploads.flatten_events(validated).collect()] == [100]


def test_numbers_come_back_as_written(spark):
    numbers = ["1.50e9", "-0.0", "1E+2", "12345678901234567890.10"]
    elements = ", ".join(f'{{"event": "\\" 7", "domain": "#1 -2", "timestamp": {n}}}' for n in numbers)
    rows = [(1, None, f'{{"data": [{elements}, 8]}}', RECEIVED), (2, None, f'{{"x": 1, "x": 2, "data": [9, {elements}]}}', RECEIVED)]
    parsed = uploads.parse_batches(spark.createDataFrame(rows, SCHEMAS[BATCHES])).orderBy("batch_id").collect()
    for row, other in zip(parsed, (-1, 0)):
        assert row.events.pop(other) is None
        assert [tuple(e) for e in row.events] == [('" 7', "string", "#1 -2", "string", n, "number") for n in numbers]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_quarantine_checks_each_body_once(spark):
    """A filter on the rejections would be pushed below the checks and repeat them all."""
    envelopes = spark.createDataFrame([(1, U, "{}", RECEIVED)], SCHEMAS[BATCHES])
    assert "Filter" not in _plan(uploads.rejected_batches(uploads.validated_batches(envelopes)))


def test_counts_of_rejections_check_each_body_once(spark):
    envelopes = spark.createDataFrame([(1, U, "{}", RECEIVED)], SCHEMAS[BATCHES])
    assert "Filter" not in _plan(uploads.rejection_counts(uploads.rejected_batches(uploads.validated_batches(envelopes))))
