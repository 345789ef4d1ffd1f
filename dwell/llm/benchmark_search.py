"""Finding benchmark passages in documents by Wu-Manber search over words.

The patterns are all runs of ``window`` consecutive words of the benchmark
items; an item of fewer words is one pattern.  The search looks at the last
two words under its window.  A shift table tells how far the window may
jump before any pattern could end there; when it says zero, a table keyed
by these two words leads to the patterns that end so, and the words
themselves are compared.
Most of a document is never looked at.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import free_name, settle

#: Lower-cases A-Z and turns every other ASCII character but 0-9 and a-z into a space.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Text of benchmark items, in bytes, that one pass over the documents searches for.
PASS_BYTES = 4 << 20


def words(text: str | None) -> list[bytes]:
    """Runs of digits, letters a-z (lower-cased) and non-ASCII characters."""
    return (text or "").encode().translate(WORD_BYTES).split()


class PatternTable:
    """Shift and suffix tables for patterns of one length, in words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.farthest = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.ends: dict[tuple, dict[tuple, frozenset]] = defaultdict(dict)

    def add(self, pattern: tuple, owner: frozenset) -> None:
        for end in range(self.block, self.length + 1):
            key = pattern[end - self.block:end]
            self.shifts[key] = min(self.shifts.get(key, self.farthest), self.length - end)
        same = self.ends[pattern[-self.block:]]
        same[pattern] = same[pattern] | owner if pattern in same else owner

    def search(self, text: list[bytes]) -> Iterable[tuple[int, frozenset]]:
        """Start and owners of each occurrence, in order."""
        length, block, shifts, farthest = self.length, self.block, self.shifts, self.farthest
        end, last = length, len(text)
        while end <= last:
            key = tuple(text[end - block:end])
            shift = shifts.get(key, farthest)
            if shift:
                end += shift
                continue
            if owners := self.ends[key].get(tuple(text[end - length:end])):
                yield end - length, owners
            end += 1


class Benchmark:
    """Search tables for all items; patterns are grouped by length so that short items do not shorten the jumps."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int = 10):
        self.tables: dict[int, PatternTable] = {}
        for item, text in items:
            item_words = words(text)
            length = min(window, len(item_words))
            if length:
                table, owner = self.tables.setdefault(length, PatternTable(length)), frozenset([item])
                for start in range(len(item_words) - length + 1):
                    table.add(tuple(item_words[start:start + length]), owner)

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged stretches of words inside an occurrence, and items found."""
        text_words = words(text)
        found, items = [], set()
        for table in self.tables.values():
            for start, owners in table.search(text_words):
                items |= owners
                found.append((start, start + table.length))
        return len(text_words), merge(found), items


def merge(stretches: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted stretches (start, end) without overlaps."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


MATCHES = "struct<n_words: long, hits: array<struct<start: int, end: int>>, items: array<string>>"


def find_items(docs: DataFrame, benchmark: DataFrame, name: str = "matches", window: int = 10) -> DataFrame:
    """``docs`` and a column ``name`` with what was found of ``benchmark`` (``item_id``, ``text``) in ``text``.

    The column holds ``n_words``, ``hits`` (stretches of words, numbered from 0,
    end exclusive, inside any occurrence of a pattern) and the sorted
    ``items``, as text.  Null texts have no words; null or empty items have no
    patterns; rows that repeat an ``item_id`` are one item; a null ``item_id``
    is the item ``null``.  All rows and columns of ``docs`` stay.

    A large benchmark is searched in passes of at most ``PASS_BYTES`` of items
    each, so that the tables always fit a task.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = -(-size // PASS_BYTES) or 1
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()  # PASS_BYTES on average
        docs = _one_pass(docs, [tuple(r) for r in part], name, window, first=k == 0)
        if k < passes - 1:
            docs = settle(docs)
    return docs


def _one_pass(docs: DataFrame, items: list[tuple[str, str]], name: str, window: int, first: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    tables: list[Benchmark] = []

    def search(texts: pd.Series) -> pd.DataFrame:
        if not tables:
            tables.append(Benchmark(shared.value, window))
        rows = []
        for text in texts:
            n_words, hits, found = tables[0].search(text)
            rows.append((n_words, [{"start": a, "end": b} for a, b in hits], sorted(found)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    found = F.pandas_udf(search, MATCHES)("text")
    if first:
        return docs.withColumn(name, found)
    new = free_name(docs, "new")
    return docs.withColumn(new, found).withColumn(name, _joined(F.col(name), F.col(new))).drop(new)


def _joined(old: F.Column, new: F.Column) -> F.Column:
    """What two passes found, as one result."""
    @F.pandas_udf("array<struct<start: int, end: int>>")
    def stretches(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "end": e} for s, e in merge((x["start"], x["end"]) for x in [*p, *q])]
                          for p, q in zip(a, b)])

    return F.struct(old["n_words"].alias("n_words"), stretches(old["hits"], new["hits"]).alias("hits"),
                    F.array_sort(F.array_union(old["items"], new["items"])).alias("items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold any benchmark passage; all columns are kept."""
    name = free_name(docs, "matches")
    return find_items(docs, benchmark, name, window).where(F.size(F.col(name)["hits"]) == 0).drop(name)
