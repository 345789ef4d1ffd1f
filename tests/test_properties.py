"""Visits and the daily summary against a brute-force walk on random logs.

The brute-force version walks each user's events in order with an
explicit state machine; the Spark plan must agree on every generated log,
including timestamp ties, exact copies of rows, invalid domains and
unknown types.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest

from dwell.operators.event_log import clean_events
from dwell.operators.summary import daily_domain_summary
from dwell.operators.visits import build_visits
from dwell.sources.tables import EVENTS, SCHEMAS

BASE = dt.datetime(2025, 4, 5, 22, 0, tzinfo=dt.timezone.utc)
# Domain texts as sent, and what each counts as.
DOMAINS = {
    "a.test": "a.test",
    "B.test": "b.test",
    "www.c.test": "c.test",
    "https://a.test/x": "a.test",
    "localhost": None,
    "d.test:8080": "d.test",
}


def brute_visits(rows):
    by_user = defaultdict(dict)
    for i, u, d, t, ts in rows:
        if t in ("active", "inactive") and DOMAINS[d] is not None:
            by_user[u][i] = (ts, i, DOMAINS[d], t)
    visits = {}
    for u, events in by_user.items():
        ordered = sorted(events.values())
        for k, (ts, i, d, t) in enumerate(ordered):
            if t != "active":
                continue
            end = None
            for ts2, i2, d2, t2 in ordered[k + 1:]:
                if t2 == "active" or d2 == d:
                    end = (ts2, "switch" if t2 == "active" else "inactive")
                    break
            visits[i] = (u, d, ts, end[0] if end else None, end[1] if end else "open")
    return visits


def brute_summary(visits):
    out = defaultdict(lambda: [0, 0])
    for u, d, start, end, _ in visits.values():
        day = start.date()
        out[(u, d, day)][1] += 1
        if end is None or end == start:
            out[(u, d, day)][0] += 0
            continue
        cursor = start
        while cursor < end:
            midnight = dt.datetime.combine(cursor.date() + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
            piece_end = min(end, midnight)
            out[(u, d, cursor.date())][0] += (piece_end - cursor) // dt.timedelta(microseconds=1)
            cursor = piece_end
    return {k: (v[0] // 1_000_000, v[1]) for k, v in out.items()}


def random_log(seed, n=60):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        user = rng.choice(["u1", "u2", "u3"])
        ts = BASE + dt.timedelta(seconds=rng.choice([0, 1, 30, 600, 3600, 7200]) * rng.randint(0, 40))
        kind = rng.choice(["active", "active", "inactive", "inactive", "ACTIVE"])
        rows.append((i, user, rng.choice(list(DOMAINS)), kind, ts))
    rows += rng.sample(rows, 5)  # exact copies of some rows
    return rows


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("bucket_seconds", [600, 3600])
def test_visits_and_summary_match_brute_force(spark, seed, bucket_seconds):
    rows = random_log(seed)
    df = spark.createDataFrame(rows, SCHEMAS[EVENTS])
    expected = brute_visits(rows)
    got = {
        r.visit_id: (r.user_id, r.domain, r.start, r.end, r.end_reason)
        for r in build_visits(clean_events(df), bucket_seconds=bucket_seconds).collect()
    }
    norm = {k: (v[0], v[1], v[2].replace(tzinfo=None), v[3].replace(tzinfo=None) if v[3] else None, v[4])
            for k, v in expected.items()}
    got = {k: (v[0], v[1], v[2].replace(tzinfo=None), v[3].replace(tzinfo=None) if v[3] else None, v[4])
           for k, v in got.items()}
    assert got == norm
    summary = {
        (r.user_id, r.domain, r.date): (r.total_seconds, r.active_count)
        for r in daily_domain_summary(df, bucket_seconds=bucket_seconds).collect()
    }
    assert summary == brute_summary(expected)


def brute_hourly(visits):
    out = defaultdict(lambda: [0, 0])
    for u, d, start, end, _ in visits.values():
        out[(u, d, start.hour)][1] += 1
        if end is None:
            out[(u, d, start.hour)][0] += 0
            continue
        cursor = start
        while cursor < end:
            next_hour = cursor.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
            piece_end = min(end, next_hour)
            out[(u, d, cursor.hour)][0] += (piece_end - cursor) // dt.timedelta(microseconds=1)
            cursor = piece_end
    return {k: (v[0] // 1_000_000, v[1]) for k, v in out.items()}


@pytest.mark.parametrize("seed", range(3))
def test_hourly_profile_matches_brute_force(spark, seed):
    from dwell.operators.visit_stats import hourly_profile

    rows = random_log(100 + seed)
    df = spark.createDataFrame(rows, SCHEMAS[EVENTS])
    got = {
        (r.user_id, r.domain, r.hour): (r.total_seconds, r.visits)
        for r in hourly_profile(build_visits(clean_events(df))).collect()
    }
    assert got == brute_hourly(brute_visits(rows))
