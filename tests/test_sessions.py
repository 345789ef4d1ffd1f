"""Sessions and switches against a walk over each user's visits, for several bucket widths.  Visits are made up for the tests."""

import datetime as dt
import random

import pytest

from dwell.operators.sessions import browsing_sessions, domain_switches

START = dt.datetime(2026, 3, 1, 22, tzinfo=dt.timezone.utc)
VISITS = "user_id string, visit_id long, domain string, start timestamp, end timestamp, end_reason string"


def made_up_visits():
    """Visits of three users that never overlap, with gaps around 100 seconds, ties and an open end."""
    rng, rows = random.Random(1), []
    for user in ("a", "b", "c"):
        at = 0
        for k in range(120):
            length, domain = rng.choice([0, 0, 5, 60]), rng.choice("xyz")
            switched = rng.random() < 0.7
            gap = 0 if switched else rng.choice([0, 99, 100, 101, 5000, 90_000])
            last = k == 119
            end = None if last else START + dt.timedelta(seconds=at + length)
            rows.append((user, len(rows), f"{domain}.test", START + dt.timedelta(seconds=at), end,
                         "open" if last else "switch" if switched else "inactive"))
            at += length + gap
    return rows


def walked(rows):
    sessions, switches = [], {}
    for k, (user, _, domain, start, end, reason) in enumerate(rows):
        end = end or start
        before = sessions[-1] if sessions and sessions[-1][0] == user else None
        if before is None or (start - before[2]).total_seconds() > 100:
            before = [user, start, end, 0, set(), 0]
            sessions.append(before)
        before[2], before[3], before[5] = end, before[3] + 1, before[5] + (end - start).total_seconds()
        before[4].add(domain)
        if reason == "switch" and rows[k + 1][2] != domain:
            day = end.date()
            switches.setdefault((day - dt.timedelta(days=day.weekday()), domain, rows[k + 1][2]), []).append(user)
    return ([(u, s.replace(tzinfo=None), e.replace(tzinfo=None), n, len(d), int(t)) for u, s, e, n, d, t in sessions],
            [(*key, len(users), len(set(users))) for key, users in switches.items()])


@pytest.mark.parametrize("bucket_seconds", [30, 3600, 10**8])
def test_sessions_and_switches_match_a_walk(spark, bucket_seconds):
    rows = made_up_visits()
    visits = spark.createDataFrame(rows, VISITS).repartition(3)
    sessions, switches = walked(rows)
    assert sorted(tuple(r) for r in browsing_sessions(visits, 100, bucket_seconds).collect()) == sorted(sessions)
    assert sorted(tuple(r) for r in domain_switches(visits, bucket_seconds).collect()) == sorted(switches)
