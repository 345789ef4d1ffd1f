"""dwell: browser-attention analytics on Apache Spark.

A browser extension reports that a user entered (``active``) or left
(``inactive``) a tab on some domain and uploads these events in small
batches.  This package validates those uploads, normalises raw URLs to
domains, turns the event log into visits and per-day slices, and builds
the daily domain summary together with the reports, audits and habit
suggestions that are computed from it.  Every job is a DataFrame plan;
batch and Structured Streaming entry points share the same operators.
"""

__version__ = "0.1.0"
