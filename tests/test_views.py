"""Queries without a DuckDB statement, checked against exact Python versions."""

import datetime as dt
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dwell.operators.summary import SUMMARY_COLUMNS
from dwell.plans import common, logs, uploads


def python_kind(value):
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    if isinstance(value, str):
        return "string"
    if isinstance(value, (int, float)):
        return "number"
    return "object" if isinstance(value, dict) else "array"


def python_parse(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return False, None
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
        return False, None
    events = []
    for element in doc["data"]:
        if not isinstance(element, dict):
            events.append(None)
            continue
        fields = {}
        for member in ("event", "domain", "timestamp"):
            if member in element:
                kind = python_kind(element[member])
                fields[f"{member}_kind"] = kind
                value = element[member]
                fields[member] = None if value is None else value if kind == "string" else None
            else:
                fields[f"{member}_kind"] = None
                fields[member] = None
        events.append(fields)
    return True, events


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_batches_matches_python_json(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    parsed = {}
    for r in uploads.parse_batches(spark, root).collect():
        events = None if r.events is None else [
            None if e is None else e.asDict() for e in r.events
        ]
        parsed[r.batch_id] = (r.parsed, events)
    raw = common.batches(spark, root).select("batch_id", "body").distinct().collect()
    for r in raw:
        ok, events = python_parse(r.body)
        got_ok, got_events = parsed[r.batch_id]
        assert got_ok == ok, r.body
        if not ok:
            assert got_events is None
            continue
        assert len(got_events) == len(events)
        for g, e in zip(got_events, events):
            if e is None:
                assert g is None
                continue
            for member in ("event", "domain", "timestamp"):
                assert g[f"{member}_kind"] == e[f"{member}_kind"], (r.body, member)
                if e[f"{member}_kind"] == "string":
                    assert g[member] == e[member]
                if e[f"{member}_kind"] in (None, "null"):
                    assert g[member] is None


def test_visit_length_quantiles_within_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    visits = logs.visits(spark, root).where(F.col("end").isNotNull()).select(
        "domain", ((F.unix_micros("end") - F.unix_micros("start")) / 1e6).alias("length")
    )
    lengths = {}
    for r in visits.collect():
        lengths.setdefault(r.domain, []).append(r.length)
    got = {r.domain: r for r in logs.visit_length_quantiles(spark, root).collect()}
    assert set(got) == set(lengths)
    for domain, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[domain].visits == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[domain], name)
            target = math.ceil(q * n)
            allowed = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= allowed, (domain, name)


def test_normalize_event_log_law(spark, data_dir):
    """Summing visits over the rewritten log gives the summary of the raw log."""
    from dwell.operators.summary import summarize_slices
    from dwell.operators.visits import build_visits, split_by_day

    root = os.path.join(data_dir, "odd")
    rewritten = logs.normalize_event_log(spark, root, out=tempfile.mkdtemp(prefix="normalized-"))
    # Domains are taken as they are: no second normalisation.
    kept = rewritten.where(F.col("event_type").isin("active", "inactive")).drop("event_date")
    again = summarize_slices(split_by_day(build_visits(kept))).select(*SUMMARY_COLUMNS)
    assert sorted(tuple(r) for r in again.collect()) == sorted(
        tuple(r) for r in logs.daily_domain_summary(spark, root).collect()
    )
