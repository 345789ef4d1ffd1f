"""A hand-worked event timeline with its expected daily summary and weekly report.

Two users, A and B, exercise every visit rule: a plain pair, a switch,
a stray ``inactive`` on another domain, repeated ``inactive`` events, a
visit across midnight and into a new week, an open visit, an
``inactive`` with no earlier ``active``, sub-second visits, a visit
covering a whole day and ending exactly at midnight, and a timestamp
tie broken by id.  2025-04-07 is a Monday.
"""

import datetime as dt

A = "aaaaaaaa-aaaa-4aaa-8aaa-aaaaaaaaaaaa"
B = "bbbbbbbb-bbbb-4bbb-8bbb-bbbbbbbbbbbb"


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


EVENTS = [
    (1, A, "reddit.com", "active", ts("2025-04-05 09:00:00")),
    (2, A, "reddit.com", "inactive", ts("2025-04-05 09:05:22")),
    (3, A, "youtube.com", "active", ts("2025-04-05 10:00:00")),
    (4, A, "example.com", "active", ts("2025-04-05 10:10:00")),
    (5, A, "youtube.com", "inactive", ts("2025-04-05 10:10:01")),
    (6, A, "example.com", "inactive", ts("2025-04-05 10:15:00")),
    (7, A, "example.com", "inactive", ts("2025-04-05 10:16:00")),
    (8, A, "youtube.com", "active", ts("2025-04-06 23:50:00")),
    (9, A, "youtube.com", "inactive", ts("2025-04-07 00:20:00")),
    (10, A, "reddit.com", "active", ts("2025-04-07 08:00:00")),
    (11, B, "instagram.com", "inactive", ts("2025-04-05 08:00:00")),
    (12, B, "instagram.com", "active", ts("2025-04-05 18:30:00")),
    (13, B, "instagram.com", "active", ts("2025-04-05 18:30:00.600000")),
    (14, B, "instagram.com", "inactive", ts("2025-04-05 18:30:01.200000")),
    (15, B, "example.com", "active", ts("2025-04-05 23:00:00")),
    (16, B, "example.com", "inactive", ts("2025-04-07 00:00:00")),
    (17, B, "reddit.com", "active", ts("2025-04-07 12:00:00")),
    (18, B, "reddit.com", "inactive", ts("2025-04-07 12:00:00")),
]

SUMMARY = {
    (A, "example.com", "2025-04-05"): (300, 1),
    (A, "reddit.com", "2025-04-05"): (322, 1),
    (A, "youtube.com", "2025-04-05"): (600, 1),
    (A, "youtube.com", "2025-04-06"): (600, 1),
    (A, "reddit.com", "2025-04-07"): (0, 1),
    (A, "youtube.com", "2025-04-07"): (1200, 0),
    (B, "example.com", "2025-04-05"): (3600, 1),
    (B, "instagram.com", "2025-04-05"): (1, 2),
    (B, "example.com", "2025-04-06"): (86400, 0),
    (B, "reddit.com", "2025-04-07"): (0, 1),
}

WEEKLY = {
    (A, "2025-03-31"): (1822, 4, 3, 2),
    (A, "2025-04-07"): (1200, 1, 2, 1),
    (B, "2025-03-31"): (90001, 3, 2, 2),
    (B, "2025-04-07"): (0, 1, 1, 1),
}

VISITS = {
    1: ("reddit.com", "2025-04-05 09:05:22", "inactive"),
    3: ("youtube.com", "2025-04-05 10:10:00", "switch"),
    4: ("example.com", "2025-04-05 10:15:00", "inactive"),
    8: ("youtube.com", "2025-04-07 00:20:00", "inactive"),
    10: ("reddit.com", None, "open"),
    12: ("instagram.com", "2025-04-05 18:30:00.600000", "switch"),
    13: ("instagram.com", "2025-04-05 18:30:01.200000", "inactive"),
    15: ("example.com", "2025-04-07 00:00:00", "inactive"),
    17: ("reddit.com", "2025-04-07 12:00:00", "inactive"),
}

# A late event for user B: ends B's example.com visit at 23:30.
LATE_EVENT = (19, B, "example.com", "inactive", ts("2025-04-05 23:30:00"))
