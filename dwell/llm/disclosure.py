"""Personal data and the terms that give it away.

E-mail addresses, IP addresses, payment card and telephone numbers are found
by pattern; these are the protected entities.  Removing them is not enough
when a nearby word still tells who is meant.  Over the whole corpus we
therefore count in how many documents a term stands near an entity, and
compare the information it gives about the entity (pointwise mutual
information) with the information the entity itself carries (minus the
logarithm of its frequency).  A term that discloses at least ``threshold``
of it is marked wherever it occurs, and generalised with the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .letters import WORD, letter_words, lowered
from .tables import blocks, free_name, settle

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
AFTER_LOCAL_PART = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words on either side of an entity that count as near it.
REACH = 5
#: Terms held against the corpus in one pass.
PASS_TERMS = 500_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address starts where the run of characters before its ``@`` starts, so each ``@`` is looked at once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (rest := AFTER_LOCAL_PART.match(text, at)):
            yield start, rest.end()
            done = rest.end()
        else:
            done = max(done, at)
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def entities(text: str) -> list[tuple[str, int, int]]:
    """Protected entities of a text (kind, start, end), by kind and then by place."""
    out = [("email", *span) for span in _emails(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text)
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return out


def _near(text: str, low: str, start: int, end: int) -> tuple[set[str], int]:
    """Words near a span, and a hash of that surrounding."""
    room = 40 * REACH
    left = [m[0] for m in WORD.finditer(low, max(0, start - room), start)][-REACH:]
    right = [m[0] for m in WORD.finditer(low, end, min(len(low), end + room))][:REACH]
    return {w for w in left + right if len(w) > 2}, xxhash.xxh64_intdigest(" ".join([*left, "|", *right])) >> 1


def disclosing_terms(docs: DataFrame, threshold: float = 0.95, least_support: int = 3) -> DataFrame:
    """Terms that give a protected entity away: ``term``, ``disclosure`` (the largest share over entities).

    ``least_support`` is the number of different surroundings in which term and
    entity must have met: copies of one passage are one piece of evidence.
    """
    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                found = entities(text)
                low = lowered(text) if found else ""
                once: dict[tuple[str, str], set[int]] = {}
                for kind, start, end in found:
                    value = f"{kind}:{low[start:end] if kind == 'email' else _digits(text[start:end]) if kind != 'ip' else text[start:end]}"
                    terms, place = _near(text, low, start, end)
                    for term in ("", *terms):
                        once.setdefault((value, term), set()).add(place)
                rows += [(value, term, place, k == 0) for (value, term), places in once.items() for k, place in enumerate(places)]
            columns = zip(*rows) if rows else [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.bool_()))],
                ["entity", "term", "place", "first"])

    texts = docs.where(F.col("text").isNotNull()).select("text")
    met = texts.mapInArrow(meetings, "entity string, term string, place long, first boolean")
    together = met.groupBy("entity", "term", "place").agg(F.count_if("first").alias("n")).groupBy("entity", "term").agg(
        F.sum("n").alias("documents"), F.count(F.lit(1)).alias("surroundings")).where(F.col("surroundings") >= least_support)
    together = settle(together)
    total = docs.count()
    frequency = None
    for block in blocks(together.where("term != ''").select("term").distinct(), PASS_TERMS):
        counted = _document_frequency(texts, [r["term"] for r in block]) if block else None
        frequency = counted if frequency is None or counted is None else frequency.unionAll(counted)
    if frequency is None:
        return together.select("term", F.lit(0.0).alias("disclosure")).limit(0)
    alone = together.where("term = ''").select("entity", F.col("documents").alias("entity_documents"))
    information = -F.log(F.col("entity_documents") / F.lit(total))
    mutual = F.log(F.col("documents") * F.lit(total) / (F.col("entity_documents") * F.col("term_documents")))
    return (together.where("term != ''").join(alone, "entity").join(frequency, "term")
            .where(F.col("entity_documents") < F.lit(total))
            .groupBy("term").agg(F.max(mutual / information).alias("disclosure")).where(F.col("disclosure") >= threshold))


def _document_frequency(texts: DataFrame, terms: list[str]) -> DataFrame:
    """In how many texts each of ``terms`` occurs."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)  # PASS_TERMS at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, found = {t.encode() for t in shared.value}, Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(wanted.intersection(letter_words(lowered(text))))
        yield pa.RecordBatch.from_pydict({"term": pa.array([t.decode() for t in found], pa.string()),
                                          "n": pa.array(found.values(), pa.int64())})

    return texts.mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("term_documents"))


SPANS = "array<struct<kind: string, start: int, end: int>>"


def with_private_spans(docs: DataFrame, terms: DataFrame, name: str = "private") -> DataFrame:
    """``docs`` and a column ``name``: spans (``kind``, ``start``, ``end``) of entities and disclosing terms.

    Places count characters, ``end`` is exclusive; spans are sorted by kind in
    the order of ``KINDS``, then ``term``, and by place.  A term inside an entity
    has no span of its own.  Null and empty texts have no spans.  All rows and
    columns stay, repeated ones too.
    """
    terms = settle(terms.select("term"))
    for k, block in enumerate(blocks(terms, PASS_TERMS)):
        spans = _span_finder(docs, [r["term"] for r in block], entities_too=k == 0)
        if k == 0:
            docs = docs.withColumn(name, spans)
        else:
            more = free_name(docs, "more")
            docs = settle(docs).withColumn(more, spans).withColumn(name, F.concat(name, more)).drop(more)
    found = F.filter(name, lambda s: s["kind"] == TERM)  # each pass has its terms in order, all passes together do not
    return docs.withColumn(name, F.concat(F.filter(name, lambda s: s["kind"] != TERM), F.array_sort(found))) if k else docs


def _span_finder(docs: DataFrame, terms: list[str], entities_too: bool) -> F.Column:
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(t.encode() for t in terms))  # PASS_TERMS at most

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        wanted, out = shared.value, []
        for text in texts:
            text = text or ""
            found = entities(text)
            marked = []
            if wanted and not wanted.isdisjoint(letter_words(low := lowered(text))):
                taken = sorted((start, end) for _, start, end in found)
                marked = [(TERM, *m.span()) for m in WORD.finditer(low) if m[0].encode() in wanted]
                marked = [s for s in marked if not any(a < s[2] and s[1] < b for a, b in taken)]
            out.append([{"kind": k, "start": a, "end": b} for k, a, b in (found if entities_too else []) + marked])
        return pd.Series(out)

    return find("text")


def sanitised(text: F.Column, spans: F.Column) -> F.Column:
    """``text`` with each entity generalised to its kind, as in ``[email]``, and disclosing terms removed."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, places in zip(texts, found):
            parts, done = [], 0
            for span in sorted(places if places is not None else [], key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= done:
                    parts += [text[done:span["start"]], "" if span["kind"] == TERM else f"[{span['kind']}]"]
                done = max(done, span["end"])
            out.append(None if text is None else "".join([*parts, text[done:]]))
        return pd.Series(out)

    return replace(text, spans)
