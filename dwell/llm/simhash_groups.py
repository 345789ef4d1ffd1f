"""Groups of near-duplicate documents by SimHash and covering locality-sensitive hashing.

Two fingerprints belong together when they differ in at most ``radius``
bits.  Instead of random bit samples, which miss some pairs, the tables
use structured masks: every bit position gets a label of ``radius + 1``
bits, and each non-zero vector *v* of that length gives a mask of the
positions whose label has an odd overlap with *v*.  The labels of
``radius`` differing positions cannot span all vectors, so some *v* is
orthogonal to them all, and under its mask the two fingerprints are equal.
Every pair within the radius therefore meets in at least one of the
``2 ** (radius + 1) - 1`` tables.

Only distinct fingerprints are compared.  Large buckets are cut into
blocks that many tasks compare two at a time, and each comparison returns
a star per group it finds rather than all pairs.

Tables that grow with the documents are merged in joins, not broadcast:
Spark's estimates of their sizes are far too low, and a broadcast passes
through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import smallest_reachable
from .tables import free_name, quoted, settle

BITS = 64
#: Most fingerprints of a bucket in one block; two blocks are compared at a time.
BLOCK = 1024


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space.  A text of
    fewer words is one shingle; without words the fingerprint is 0.  A bit is
    set when it is set in more than half of the shingles' hashes (XXH64, seed 42).
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ones, total = np.zeros(BITS, np.int64), len(words) - size + 1
    hashed = xxhash.xxh64_intdigest
    for at in range(0, total, 1 << 16):  # long texts in stretches
        some = words[at:at + (1 << 16) + size - 1]
        shingles = map(b" ".join, zip(*(some[k:] for k in range(size))))
        hashes = np.array([hashed(s, 42) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame, name: str = "fingerprint", shingle_words: int = 4) -> DataFrame:
    """``docs`` and a column ``name`` with the SimHash of ``text`` as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, fingerprints("text"))


def covering_masks(radius: int) -> list[int]:
    """Masks such that any two 64-bit values at most ``radius`` bits apart agree under one of them."""
    vectors = (1 << (radius + 1)) - 1
    labels = [position % vectors + 1 for position in range(BITS)]
    return [sum(1 << p for p, label in enumerate(labels) if (label & v).bit_count() & 1) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _stars(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links from the smallest to each other member of the groups among ``values``."""
    values = np.sort(values)
    free = np.ones(len(values), bool)
    links = []
    for k in range(len(values)):
        if not free[k]:
            continue
        free[k], edge = False, [k]
        while edge and free.any():
            near = free & (np.bitwise_count((values ^ values[edge.pop()]).view(np.uint64)) <= radius)
            found = np.flatnonzero(near)
            free[found] = False
            edge.extend(found)
            links += [(int(values[k]), int(values[j])) for j in found]
    return links


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct values in ``fingerprint``.  Not every close pair
    has a link of its own, but its two values are always connected.
    """
    masks = F.array(*[F.lit(_signed(mask)) for mask in covering_masks(radius)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"))
    sizes = keyed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = keyed.join(sizes.hint("merge"), ["table", "bucket"]).select(
        "fingerprint", "table", "bucket", blocks.alias("blocks"),
        F.pmod(F.xxhash64("fingerprint"), blocks).cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = placed.select("*", other).groupBy(
        "table", "bucket", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
    ).agg(F.collect_list("fingerprint").alias("values"))  # two blocks at most

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def stars(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _stars(np.asarray(g, np.int64), radius)] for g in groups])

    return met.select(F.inline(stars("values"))).distinct()


def near_groups(docs: DataFrame, radius: int = 4, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Null and empty texts have fingerprint 0 and are
    linked like any other.  Repeated rows stay repeated.  A null ``doc_id``
    never names a group unless all its members have none.  Other columns are
    not read; an empty table gives no rows.
    """
    prints = with_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words=shingle_words)
    return group_fingerprints(prints.select("doc_id", "fingerprint"), radius)


def group_fingerprints(rows: DataFrame, radius: int) -> DataFrame:
    """``rows`` (``doc_id``, ``fingerprint``) with the ``component_id`` of each row."""
    rows = settle(rows)
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = smallest_reachable(near_links(firsts.select("fingerprint"), radius))
    merged = firsts.join(roots.hint("merge"), firsts["fingerprint"] == roots["node"], "left").select(
        firsts["fingerprint"], "first", F.coalesce("root", firsts["fingerprint"]).alias("root"))
    names = merged.groupBy("root").agg(F.min("first").alias("component_id"))
    named = merged.join(names.hint("merge"), "root").select("fingerprint", "component_id")
    return rows.join(named.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def _without_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` without repeated ones; those with maps or variants, which Spark cannot compare, are compared as JSON."""
    if not any(kind in rows.schema.simpleString() for kind in ("map<", "variant")):
        return rows.dropDuplicates()
    seal = free_name(rows, "seal")
    whole = F.to_json(F.struct(*[F.col(quoted(c)) for c in rows.columns]), {"ignoreNullFields": "false"})
    return rows.withColumn(seal, F.sha2(whole, 256)).dropDuplicates([seal]).drop(seal)


def one_of_each(docs: DataFrame, radius: int = 4, shingle_words: int = 4) -> DataFrame:
    """``docs`` without near copies: of each group, the document with the smallest ``doc_id`` stays.

    All columns are kept.  Repeated rows collapse into one; different rows
    that share a staying ``doc_id`` stay together.  Rows without ``doc_id``
    cannot be named as a copy of another and stay.
    """
    groups = near_groups(docs, radius, shingle_words)
    staying = groups.where("doc_id = component_id").select(F.col("doc_id").alias("staying")).distinct()
    named = docs.join(staying.hint("merge"), docs["doc_id"].cast("long") == staying["staying"], "left_semi")
    return _without_repeats(named).unionByName(docs.where(docs["doc_id"].isNull()))
