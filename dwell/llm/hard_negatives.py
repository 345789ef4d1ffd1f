"""Hard negatives for contrastive training, by exact integer inner products.

A hard negative of an anchor and one of its positives is a row of another
label whose score lies just below the positive's.  Scores are inner products
of integer vectors and must be exact, so that thresholds and ties are decided
alike everywhere.  Fast matrix products are floating-point, though.  Hence the
components are taken modulo several small primes: each product of residues is
exact in float32, and Chinese remaindering puts the signed scores together.

Anchors are a query set that is held against all rows in blocks.  Each block
is broadcast (its size is fixed) and every task keeps the best rows it has met
per anchor, so neither rows nor scores are shuffled.  The first pass over a
block finds the positives and with them the windows of scores in which the
second pass looks for negatives.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_folder
from .tables import settle

#: Moduli, in the order in which they are used; together they tell apart scores of up to 2 ** 54.
PRIMES = (251, 241, 239, 233, 229, 227, 223)
#: So many products of two residues of at most 125 add up exactly in float32.
EXACT_TERMS = (1 << 24) // 125**2
#: Anchors of one block, and anchors and rows whose scores are computed at once.
BLOCK, ANCHORS_AT_ONCE, ROWS_AT_ONCE = 1 << 13, 256, 1 << 12
#: Beyond every score.
HIGHEST = 1 << 62

FOUND = "query int, vec_id long, score long"
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers modulo ``prime`` between -prime/2 and prime/2."""
    return values - np.rint(values / values.dtype.type(prime)) * values.dtype.type(prime)


def residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Integer vectors, held as float64, modulo ``prime`` as float32."""
    left = np.fmod(vectors, prime)  # exact at any size
    return _centred(left.astype(np.float32), prime)


def moduli(bound: float) -> tuple[int, ...]:
    """As many primes as scores of at most ``bound`` in size need."""
    product = 1
    for n, prime in enumerate(PRIMES, 1):
        product *= prime
        if product > 2.001 * bound + 1:
            return PRIMES[:n]
    raise ValueError("scores are too large to be exact: scale the vectors down")


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of ``a`` and ``b`` (whole numbers as float64), exact as int64."""
    bound = max(np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0), 1)
    primes, digits = moduli(bound), []
    for prime in primes:
        left, right = residues(a, prime), residues(b, prime)
        rest = np.zeros((len(a), len(b)), np.float32)
        for k in range(0, a.shape[1], EXACT_TERMS):
            rest = _centred(rest + _centred(left[:, k:k + EXACT_TERMS] @ right[:, k:k + EXACT_TERMS].T, prime), prime)
        # The score is digit 0 + prime 0 * (digit 1 + prime 1 * (digit 2 + ...)).
        weight = 1
        for digit, earlier in zip(digits, primes):
            rest = _centred(rest - digit * np.float32(weight), prime)
            weight = weight * earlier % prime
        digits.append(_centred(rest * np.float32(pow(weight, -1, prime)), prime))
    scores = digits[-1].astype(np.int64)
    for digit, prime in zip(digits[-2::-1], primes[-2::-1]):
        scores = scores * prime + digit.astype(np.int64)
    return scores


@dataclass
class Queries:
    """Windows of scores per anchor: the best ``wanted`` rows of the same or of another label in each are looked for."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray  # of each window, ascending
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    wanted: int

    def search(self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and ids of the best rows per window, over batches of ids, labels and vectors."""
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self.anchor)
        starts = np.searchsorted(self.anchor, np.arange(len(self.ids) + 1))
        for ids, labels, vectors in batches:
            order = np.argsort(ids, kind="stable")
            ids, labels, vectors = ids[order], labels[order], vectors[order]
            for first in range(0, len(self.ids), ANCHORS_AT_ONCE):
                part = slice(first, first + ANCHORS_AT_ONCE)
                scores = exact_products(*_same_width(self.vectors[part], vectors))
                fit = (labels == self.labels[part, None]) == self.same_label
                fit &= ids != self.ids[part, None]
                for row, row_scores, row_fit in zip(count(first), scores, fit):
                    self._keep(best, range(starts[row], starts[row + 1]), ids, row_scores, row_fit)
        return best

    def _keep(self, best: list, windows: range, ids: np.ndarray, scores: np.ndarray, fit: np.ndarray) -> None:
        """Takes the rows of one anchor's windows that belong to the best so far."""
        if not len(windows):
            return
        enough = [best[w][0][-1] if len(best[w][0]) == self.wanted else self.least[w] for w in windows]
        near = np.flatnonzero(fit & (scores >= min(enough)) & (scores <= self.most[windows.start:windows.stop].max()))
        near = near[np.argsort(-scores[near], kind="stable")]  # ids ascend among equal scores
        falling = -scores[near]
        for w in windows:
            start = np.searchsorted(falling, -self.most[w])
            new = near[start:start + self.wanted]
            new = new[scores[new] >= self.least[w]]
            if len(new):
                all_scores, all_ids = np.concatenate([best[w][0], scores[new]]), np.concatenate([best[w][1], ids[new]])
                first = np.lexsort((all_ids, -all_scores))[:self.wanted]
                best[w] = all_scores[first], all_ids[first]


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with zeros added to the narrower one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x for x in (a, b))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Lists of numbers as rows of whole numbers, floor(256 * x); shorter lists are filled up with zeros."""
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    values = np.floor(256.0 * np.asarray(vectors.flatten(), np.float64))
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), sizes[0])
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            ids, labels, vectors = batch.slice(at, ROWS_AT_ONCE).columns
            yield ids.to_numpy(), labels.to_numpy(), _matrix(vectors)


def _best_rows(rows: DataFrame, queries: Queries) -> DataFrame:
    """For each window its best rows of the whole table with their ``rank``, ties by the smaller id."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)  # BLOCK anchors at most

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value.search(_parts(batches))
        sizes = [len(ids) for _, ids in found]
        scores, ids = (np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in (0, 1))
        yield pa.RecordBatch.from_pydict({"query": np.repeat(np.arange(len(found), dtype=np.int32), sizes), "vec_id": ids, "score": scores})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= queries.wanted)


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows that have all three, with finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """The best ``negatives`` rows for each anchor and each of its best ``positives`` rows.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; components count as
    ``floor(256 * x)``.  Positives are the highest-scoring other rows of the
    anchor's label.  Negatives have another label and a score between
    ``least_percent`` and ``most_percent`` of the positive's.  Ties go to the
    smaller id.

    Rows with a null or a component that is not finite take no part.  Shorter
    vectors are filled up with zeros.  Repeated rows count one by one as
    positives and negatives; anchors that share an id count once, by the
    smallest label and vector.  Other columns are not read.  Without anchors
    or rows there are no results.
    """
    spark, rows = rows.sparkSession, usable(rows)
    first_of_id = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = settle(first_of_id.select("vec_id", "row.*"))
    folder, parts = scratch_folder(spark, "hard-negatives"), max(1, -(-anchors.count() // BLOCK))
    for k in range(parts):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == k).toArrow().combine_chunks()  # about BLOCK rows
        ids, labels = (block[c].to_numpy() for c in ("vec_id", "label"))
        vectors = _matrix(pa.concat_arrays(block["embedding"].chunks or [pa.array([], pa.list_(pa.float64()))]))
        every = np.full(len(ids), HIGHEST)
        first = Queries(vectors, ids, labels, np.arange(len(ids)), -every, every, True, positives)
        found = _best_rows(rows, first).orderBy("query", "rank").toArrow()  # ``positives`` rows per anchor of the block
        anchor, near, score = (found[c].to_numpy() for c in ("query", "vec_id", "score"))
        second = Queries(vectors, ids, labels, anchor, -(-least_percent * score // 100), most_percent * score // 100, False, negatives)
        pairs = spark.createDataFrame(pa.table({
            "query": np.arange(len(anchor), dtype=np.int32), "anchor_id": ids[anchor], "positive_id": near, "positive_score": score}))
        _best_rows(rows, second).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(pairs, "query").select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.parquet(
            posixpath.join(folder, f"block={k}"))
    return spark.read.schema(NEGATIVES).parquet(posixpath.join(folder, "block=*"))
