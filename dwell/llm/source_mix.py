"""Mixing sources to target weights, by fitting word budgets with whole documents.

Each source gets a share of the budget by its weight, up to a number of
repeats; what a small source cannot use goes to the others.  A source's budget
is met in whole documents:

1. Every document is taken as often as the budget covers the whole source.
2. Of what is left, documents of each length get their even share, by count.
3. Longest first, further documents are added while they fit and much is left.
4. The last words are fitted by a subset-sum dynamic programme over the counts
   of documents per length: bit *s* of a bitset says whether some choice of
   documents adds up to *s* words.  The sum nearest to the budget is taken.

Only counts per length take part in this, so a source's size does not matter.
Which documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_row_number
from .tables import settle

#: Words that the dynamic programme fits; larger budgets are first brought down to this.
LAST_WORDS = 1 << 14
#: Documents of one length that are ordered at once, about.
GROUP = 1 << 12

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their sum is as near to ``budget`` as possible.

    ``counts`` holds the documents per length, from 1 on.  Of two sums equally near the lower one is taken.
    """
    smallest = min(counts, default=2 * budget)
    if smallest >= budget:
        return {smallest: 1} if smallest < 2 * budget else {}
    room = 2 * budget  # beyond that, taking nothing is nearer
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left > 0:  # counts as powers of two: few steps for many equal documents
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & mask
            left, times = left - times, 2 * times
        if reach >> budget & 1:
            break
    below = (reach & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reach >> (budget + 1)
    over = (above & -above).bit_length() if above else room + 1
    total, taken = (budget + over if over < budget - below else below), {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + times
            total -= length * times
    return taken


def choose(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of the ``counts`` documents of each of the different ``lengths`` to take for a budget below their sum."""
    whole = sum(int(x) * int(n) for x, n in zip(lengths, counts))
    taken = np.array([int(n) * budget // whole for n in counts], np.int64)
    rest = budget - sum(int(x) * int(n) for x, n in zip(lengths, taken))
    longest_first = np.argsort(-lengths)
    for most in (1, len(lengths) + rest):
        for k in longest_first:
            if rest <= LAST_WORDS:
                break
            more = min(most, int(counts[k] - taken[k]), rest // int(lengths[k]))
            taken[k] += more
            rest -= more * int(lengths[k])
    place = {int(x): k for k, x in enumerate(lengths)}
    for length, n in fit_budget({int(x): int(n) for x, n in zip(lengths, counts - taken) if n}, rest).items():
        taken[place[length]] += n
    return taken


def with_words(docs: DataFrame, name: str) -> DataFrame:
    """``doc_id``, ``source`` and the number of words of each text between blanks; null has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for text in batch.column("text"):
                space = _IS_SPACE[np.frombuffer(text.as_py() or b" ", np.uint8)]
                sizes.append(int(np.count_nonzero(space[:-1] & ~space[1:])) + int(not space[0]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64())],
                                             ["doc_id", "source", name])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("binary"))
    return rows.mapInArrow(count, f"doc_id long, source string, {name} long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each ``source`` of ``sizes`` (``source``, ``size``).

    Sources in order of code points, null last, take the ``weights`` in turn
    and share the sum of all sizes.  No target exceeds ``most_repeats`` times
    the source's size; the excess is shared by weight until none does.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_number(totals, [F.col("source").isNull(), F.col("source")], "place")
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.col("place") - 1) % len(weights)]
    weighed = settle(ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("most")))
    share, capped = 0.0, None
    while True:  # the share of weight 1 only grows, and with it the number of sources at their most
        full = F.col("most") <= F.col("weight") * share
        spent, open_weight, n_full, everything = weighed.agg(
            F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight"))), F.count_if(full), F.sum("source_size")).first()
        if n_full == capped or not open_weight:
            return weighed.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * share).alias("target"))
        share, capped = (everything - (spent or 0)) / open_weight, n_full


def mix_sources(docs: DataFrame, weights: Sequence[float], most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document a mixture takes, so that each source comes near its target.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Each row gives one row:
    ``doc_id``, ``size`` (words between blanks; null has none), ``source_size``,
    ``target`` (of its source) and ``taken``, a multiple of ``size`` of at most
    ``most_repeats`` times.  Documents without words are never taken.  A null
    source is a source like any other.  Repeated rows and equal or null ids are
    documents of their own; which of several equal ones is taken does not show.
    Other columns are not read.  The same rows and seed give the same mixture.
    """
    sizes = settle(with_words(docs, "size"))
    # A null source gets a name that no other has, so that it can be joined.
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source")
    rows = sizes.select("doc_id", name, "size")
    targets = settle(source_targets(sizes, weights, most_repeats).select(name, "source_size", "target"))
    lengths = rows.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))

    def plan(key: tuple, table: pa.Table) -> pa.Table:
        size, n = table["size"].to_numpy(), table["n"].to_numpy()
        whole, target = table["source_size"][0].as_py(), round(table["target"][0].as_py())
        repeats, rest = divmod(target, whole)
        more = choose(size, n, rest) if rest else np.zeros(len(n), np.int64)
        return pa.table({"source": table["source"], "size": size, "n": n, "repeats": np.full(len(n), repeats), "more": more})

    # One row per length: a source of any size has few.
    planned = settle(lengths.join(targets, "source").groupBy("source").applyInArrow(
        plan, "source string, size long, n long, repeats long, more long"))
    return _selected(rows, planned, seed).join(targets, "source").select("doc_id", "size", "source_size", "target", "taken")


def _selected(rows: DataFrame, planned: DataFrame, seed: int) -> DataFrame:
    """``rows`` with what is taken of each: of each source and length the first ``more`` by a seeded hash are taken once more.

    Documents of one length are dealt out by their hash into groups of about
    ``GROUP``, so that only the group in which the choice ends must be ordered.
    """
    chance, length = F.xxhash64("doc_id", F.lit(seed)), ["source", "size"]
    share = F.pmod(chance, F.lit(1 << 32)) / float(1 << 32)  # evenly spread from 0 to 1
    dealt = settle(rows.join(planned, length, "left").na.fill(0, ["n", "repeats", "more"]).select(
        *rows.columns, "repeats", "more", chance.alias("chance"), F.floor(share * F.ceil(F.col("n") / GROUP)).alias("group")))
    some, none = dealt.where("more > 0"), dealt.where("more = 0")
    earlier = Window.partitionBy(*length).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    quotas = some.groupBy(*length, "group", "more").agg(F.count(F.lit(1)).alias("n")).select(
        *length, "group", (F.col("more") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("quota"))
    within = Window.partitionBy(*length, "group").orderBy("chance", "doc_id")
    placed = some.withColumn("place", F.row_number().over(within)).join(quotas, [*length, "group"])
    times = F.col("repeats") + (F.col("place") <= F.col("quota")).cast("long")
    return placed.select("source", "doc_id", "size", (F.col("size") * times).alias("taken")).unionAll(
        none.select("source", "doc_id", "size", (F.col("size") * F.col("repeats")).alias("taken")))
