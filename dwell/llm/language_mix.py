"""Languages of a text as a mixture, inferred by expectation-maximisation.

A model holds, for every language, the likelihood of each character
trigram, counted over all labelled documents.  A text is a bag of words,
each written in one language: expectation gives every word's share in each
language from its trigrams' likelihoods, maximisation sets the text's
proportions to the mean of these shares.  Proportions are fitted for the
best language alone, the best two and so on, and the set with the highest
likelihood less a penalty per language (Bayesian information criterion) is
kept.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trigrams are counted in this many hashed cells.
CELLS = 1 << 16
#: Characters of text that are scored at once.
CHUNK = 1 << 18
#: EM steps per set of languages.
STEPS = 6
#: A word counts against a language by this log-likelihood at most, so that names and slips weigh little.
LOWEST = -12.0
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass
class Grams:
    """Trigram cells of several texts, in order, and where words and texts begin."""

    cells: np.ndarray       # one per trigram
    word_starts: np.ndarray  # index into cells
    text_of_word: np.ndarray


def trigrams(texts: list[str]) -> Grams:
    """Trigrams of the lower-cased words of ``texts``, with one blank around each word."""
    lowered = [t.lower() + " " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    char = np.where(letter, points, 0)
    before = np.concatenate([[0], char[:-1]]).astype(np.uint32)
    earlier = np.where(before == 0, 0, np.concatenate([[0], before[:-1]])).astype(np.uint32)
    used = letter | (before != 0)
    mixed = char.astype(np.uint32) * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA77) ^ earlier * np.uint32(0xC2B2AE3D)
    cells = (mixed ^ (mixed >> np.uint32(15))) & np.uint32(CELLS - 1)
    first = letter & (before == 0)
    ends = np.cumsum([len(t) for t in lowered])
    return Grams(cells[used], np.flatnonzero(first[used]), np.searchsorted(ends, np.flatnonzero(first), "right"))


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``CHUNK`` characters, one text at least."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield start, k
            start, size = k, 0
        size += len(text)
    if texts:
        yield start, len(texts)


@dataclass
class LanguageModel:
    """Log-likelihood of every trigram cell in every language."""

    languages: list[str]
    weights: np.ndarray  # languages x CELLS

    def mixtures(self, texts: list[str | None]) -> list[list[tuple[str, float]]]:
        """Languages of each text with their shares, the largest first; none for texts without letters."""
        texts = [t or "" for t in texts]
        out: list[list[tuple[str, float]]] = []
        for start, end in _chunks(texts):
            out += self._mixtures(texts[start:end])
        return out

    def _mixtures(self, texts: list[str]) -> list[list[tuple[str, float]]]:
        grams = trigrams(texts)
        if not len(grams.word_starts):
            return [[] for _ in texts]
        fit = np.stack([np.add.reduceat(w[grams.cells], grams.word_starts) for w in self.weights])
        fit -= fit.max(axis=0)
        np.exp(np.maximum(fit, LOWEST, out=fit), out=fit)  # likelihood of each word against its best language
        filled, starts, n_words = np.unique(grams.text_of_word, return_index=True, return_counts=True)
        alone = np.add.reduceat(np.log(fit), starts, axis=1)
        shares = self._fit(fit, np.full(alone.shape, 1 / len(fit), np.float32), starts, n_words)
        rank = np.argsort(np.argsort(-(shares + 1e-6 * np.exp((alone - alone.max(axis=0)) / n_words)), axis=0), axis=0)
        best_value = np.full(len(filled), -np.inf)
        best = np.zeros_like(shares)
        for size in range(1, len(fit) + 1):
            some = np.where(rank < size, np.maximum(shares, 1e-3), 0).astype(np.float32)
            some /= some.sum(axis=0)
            if size > 1:
                some = self._fit(fit, some, starts, n_words)
            likelihood = np.add.reduceat(np.log(self._mix(fit, some, n_words) + 1e-30), starts)
            value = likelihood - (size - 1) * np.log(n_words + 1)
            better = value > best_value
            best_value = np.where(better, value, best_value)
            best[:, better] = some[:, better]
        out: list[list[tuple[str, float]]] = [[] for _ in texts]
        for k, text in enumerate(filled):
            order = np.argsort(-best[:, k], kind="stable")
            out[text] = [(self.languages[j], float(best[j, k])) for j in order if best[j, k] > 0]
        return out

    @staticmethod
    def _mix(fit: np.ndarray, shares: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        total = np.zeros(fit.shape[1], np.float32)
        for likelihood, share in zip(fit, shares):
            total += likelihood * np.repeat(share, n_words)
        return total

    def _fit(self, fit: np.ndarray, shares: np.ndarray, starts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        for _ in range(STEPS):
            inverse = 1 / (self._mix(fit, shares, n_words) + 1e-30)
            shares = np.stack([s * np.add.reduceat(f * inverse, starts) for f, s in zip(fit, shares)]) / n_words
        return shares.astype(np.float32)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from the ``text`` and ``lang`` of all rows; rows without either are passed over, and so is a table without ``lang``.

    What reaches the driver is one count per language and cell, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(language, []).append(text)
            for language, texts in by_language.items():
                total = totals.setdefault(language, np.zeros(CELLS, np.int64))
                for start, end in _chunks(texts):
                    total += np.bincount(trigrams(texts[start:end]).cells, minlength=CELLS)
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(seen), "cell": seen, "n": total[seen]})

    if "lang" not in labelled.columns:
        return LanguageModel([], np.zeros((0, CELLS), np.float32))
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInArrow(count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((len(languages), CELLS), 0.5)
    np.add.at(table, (np.searchsorted(languages, found["lang"].to_numpy(str)) if languages else [], found["cell"]), found["n"])
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


MIXTURE = "struct<lang: string, score: double, languages: array<string>, shares: array<double>>"


def with_languages(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """``docs`` and a column ``name``: main language, its share as ``score``, and all languages with their shares.

    Only ``text`` is looked at.  A text that is null or has no letter gets
    ``und`` with score 0, and so does every text if the model knows no
    language.  All rows and columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # CELLS numbers per language

    @F.pandas_udf(MIXTURE)
    def infer(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        found = known.mixtures(list(texts)) if known.languages else [[] for _ in texts]
        return pd.DataFrame({
            "lang": [m[0][0] if m else UNKNOWN for m in found],
            "score": [min(1.0, m[0][1]) if m else 0.0 for m in found],
            "languages": [[x for x, _ in m] for m in found],
            "shares": [[s for _, s in m] for m in found],
        })

    return docs.withColumn(name, infer("text"))
