"""Document fingerprints as threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.
Which hashes stay does not depend on the document's length, so sketches of
very unequal documents can be compared, and the sketch of a union is the
union of the sketches.  Short documents would keep too few hashes, so a
sketch goes on to its ``least`` smallest hashes where the fraction gives
fewer, and records the bound below which it is complete.  Two sketches are
compared below the smaller bound, where both know everything.

All steps are column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .expressions import let

#: Hashes are non-negative and below this.
RANGE = (1 << 63) - 1
#: Fraction of all hashes that is kept, and the number kept at least.
FRACTION, LEAST = 1 / 8, 64


def shingle_hashes(text: Column, size: int = 5) -> Column:
    """Distinct hashes of all runs of ``size`` words, in ascending order.

    Words are split at white space and lower-cased.  A text of fewer words is
    one shingle; a null text or one without words has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def runs(hashed: Column) -> Column:
        """Each run's hash is made of its words' hashes."""
        few = F.when(F.size(hashed) > 0, F.array(_positive(F.xxhash64(hashed)))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(hashed) < size, few).otherwise(F.array_sort(F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.size(hashed) - size), lambda k: _positive(F.xxhash64(*[F.get(hashed, k + j) for j in range(size)]))))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _positive(value: Column) -> Column:
    return F.shiftrightunsigned(value, 1)


def sketch(hashes: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """Struct of ``bound`` and the sorted ``hashes`` up to it, from all hashes of a document in ascending order."""
    limit = int(fraction * RANGE)

    def smallest(every: Column) -> Column:
        return F.struct(F.when(F.size(every) > least, F.element_at(every, least)).otherwise(F.lit(RANGE)).alias("bound"),
                        F.slice(every, 1, least).alias("hashes"))

    def choose(every: Column) -> Column:
        return let(F.filter(every, lambda h: h <= limit), lambda below: F.when(
            F.size(below) >= least, F.struct(F.lit(limit).alias("bound"), below.alias("hashes"))).otherwise(smallest(every)))

    return let(hashes, choose)


def _compared(a: Column, b: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of the hashes of ``a`` and ``b`` below the bounds of both."""
    def below(pair: Column) -> Column:
        bound = F.least(pair["a"]["bound"], pair["b"]["bound"])
        return let(bound, lambda most: F.struct(F.filter(pair["a"]["hashes"], lambda h: h <= most).alias("a"),
                                                F.filter(pair["b"]["hashes"], lambda h: h <= most).alias("b")))

    return let(let(F.struct(a.alias("a"), b.alias("b")), below), lambda known: use(known["a"], known["b"]))


def merged(a: Column, b: Column) -> Column:
    """Sketch of the union of two documents."""
    return F.struct(F.least(a["bound"], b["bound"]).alias("bound"),
                    _compared(a, b, lambda x, y: F.array_sort(F.array_union(x, y))).alias("hashes"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two documents (Jaccard), 0 to 1.

    Two documents without words are alike; one without words is unlike any other.
    """
    def share(x: Column, y: Column) -> Column:
        return let(F.size(F.array_intersect(x, y)), lambda common: F.when(
            F.size(x) + F.size(y) > 0, common / (F.size(x) + F.size(y) - common)).otherwise(F.lit(1.0)))

    return _compared(a, b, share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 1 if ``a`` has none."""
    return _compared(a, b, lambda x, y: F.when(
        F.size(x) > 0, F.size(F.array_intersect(x, y)) / F.size(x)).otherwise(F.lit(1.0)))


def fingerprint(one: Column) -> Column:
    """A sketch as text: its bound and hashes in hexadecimal.  Equal documents have equal fingerprints."""
    return F.concat_ws(":", F.hex(one["bound"]), F.array_join(F.transform(one["hashes"], lambda h: F.hex(h)), ","))
