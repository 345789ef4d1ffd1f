"""Toxic spans and document scores by a linear-chain conditional random field.

Labels exist per document only, so tokens are labelled first: in a toxic
document, a word is toxic when it or one of its prefixes occurs in a much
larger share of toxic than of clean documents.  The field has two states;
a token's features are its word and prefixes, hashed, so forms never seen
are tagged by what they share with known ones.  Forward and backward passes give the probability of each token being toxic.  A
document's score is calibrated on how many toxic tokens are expected in
it, in total, per word and at the worst place.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from math import exp
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .letters import WORD, letter_words, lowered

#: Cells for hashed features, and features per word.
CELLS, FEATURES = 1 << 18, 6
#: The chain starts anew after so many words.
CHAIN = 64
#: Words whose weight a task remembers.
MOST_WORDS = 1_000_000


def features(word: bytes) -> list[int]:
    """Cells of a lower-cased word: itself and its first 4 to 8 bytes."""
    return [crc32(word, 1) % CELLS, crc32(word[:4]) % CELLS, crc32(word[:5]) % CELLS, crc32(word[:6]) % CELLS,
            crc32(word[:7]) % CELLS, crc32(word[:8]) % CELLS]


def passes(weight: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state at each token, for all rows at once.

    ``weight`` (chains x places) is the exponential of each token's weight, 0
    past a chain's end; ``moves[i, j]`` that of going from state i to j.  The
    product of the two is the odds of the token being toxic.
    """
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    ratio = np.ones(len(weight)) * moves[0, 1] / moves[0, 0]
    for t in range(weight.shape[1]):
        forward[:, t] = weight[:, t] * ratio
        ratio = (moves[0, 1] + moves[1, 1] * forward[:, t]) / (moves[0, 0] + moves[1, 0] * forward[:, t])
    for t in range(weight.shape[1] - 1, 0, -1):
        onward = weight[:, t] * backward[:, t]
        backward[:, t - 1] = (moves[1, 0] + moves[1, 1] * onward) / (moves[0, 0] + moves[0, 1] * onward)
    return forward, backward


@dataclass
class ToxicityModel:
    """A fitted field and the calibration of document scores."""

    weights: list[float] = field(default_factory=lambda: [0.0] * (CELLS + 1))  # the last is the bias
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: np.ndarray = field(default_factory=lambda: np.array([-3.0, 0, 0, 0]))
    known: dict[bytes, float] = field(default_factory=dict)

    def weight(self, word: bytes) -> float:
        """Exponential of the weight of a word's features, which is at most 30 either way."""
        found = self.known.get(word)
        if found is None:
            total = self.weights[-1]
            for cell in features(word):
                total += self.weights[cell]
            found = exp(min(max(total, -30), 30))
            if len(self.known) < MOST_WORDS:
                self.known[word] = found
        return found

    def tokens(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Probability of being toxic for each word of each text."""
        chains = [-(-len(words) // CHAIN) for words in texts]
        grid = np.zeros((sum(chains), CHAIN))
        row = 0
        for words, n in zip(texts, chains):
            grid[row:row + n].reshape(-1)[:len(words)] = [self.weight(w) for w in words]
            row += n
        forward, backward = passes(grid, np.exp(self.moves))
        odds = forward * backward
        found, row = odds / (1 + odds), 0
        out = []
        for words, n in zip(texts, chains):
            out.append(found[row:row + n].reshape(-1)[:len(words)])
            row += n
        return out

    def scores(self, tokens: list[np.ndarray]) -> np.ndarray:
        """Document scores between 0 and 1."""
        return 1 / (1 + np.exp(-np.clip(_summary(tokens) @ self.scale, -30, 30)))


def _summary(tokens: list[np.ndarray]) -> np.ndarray:
    total = np.array([p.sum() for p in tokens])
    length = np.array([len(p) for p in tokens])
    worst = np.array([p.max(initial=0) for p in tokens])
    return np.stack([np.ones(len(tokens)), np.log(total + 0.01), np.log(total / np.maximum(length, 1) + 1e-4), worst], axis=1)


def _token_labels(texts: list[list[bytes]], toxic: np.ndarray, least: int = 3, lift: float = 8.0) -> list[np.ndarray]:
    """1 for the words of toxic documents that are far more common in toxic than in clean ones."""
    def parts(word: bytes) -> tuple:
        text = word.decode()
        return (text, text[:4] + "*", text[:5] + "*", text[:6] + "*") if len(text) > 4 else (text,)

    seen = {1: Counter(), 0: Counter()}
    for words, label in zip(texts, toxic):
        seen[int(label)].update({p for w in set(words) for p in parts(w)})
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    telling = {p for p, n in seen[1].items() if n >= least and n / n_toxic >= lift * (seen[0][p] + 0.5) / n_clean}
    marked = {w for words, label in zip(texts, toxic) if label for w in set(words) if not telling.isdisjoint(parts(w))}
    return [np.array([w in marked for w in words], float) if label else np.zeros(len(words))
            for words, label in zip(texts, toxic)]


def fit_toxicity(texts: list[str], toxic: list[int], rounds: int = 12, rate: float = 0.3,
                 clean_every: int = 4) -> ToxicityModel:
    """Fits the field to documents and their labels by gradient steps on the likelihood of the token labels.

    Stretches of CHAIN words without a toxic one abound: the field learns from one in
    ``clean_every`` of them, and from all others.  Document scores are calibrated on all.
    Without both labels among the documents every score is low.
    """
    toxic = np.array(toxic, int)
    model = ToxicityModel()
    if len(set(toxic)) < 2:
        return model
    words = [letter_words(lowered(t)) for t in texts]
    labels = _token_labels(words, toxic)
    cells: dict[bytes, list[int]] = {}
    chains, marks = [], []
    for k, (some, label) in enumerate(zip(words, labels)):
        for start in range(0, len(some), CHAIN):
            part = label[start:start + CHAIN]
            if part.any() or (start // CHAIN + k) % clean_every == 0:
                found = np.full((CHAIN, FEATURES), CELLS)
                found[:len(part)] = [cells.get(w) or cells.setdefault(w, features(w)) for w in some[start:start + CHAIN]]
                chains.append(found.astype(np.int32))
                marks.append(np.pad(part, (0, CHAIN - len(part)), constant_values=-1))
    chains, marks = np.stack(chains), np.stack(marks)
    order = np.random.default_rng(0).permutation(len(chains))
    squares, move_squares = np.full(CELLS + 1, 1e-2), np.full((2, 2), 1e-2)
    weights = np.zeros(CELLS + 1)
    weights[-1] = -4.0
    for _ in range(rounds):
        for at in range(0, len(order), 1024):
            x, y = chains[order[at:at + 1024]], marks[order[at:at + 1024]]
            real = y >= 0
            extra = weights[-1]
            sums = np.where(x == CELLS, 0.0, weights[x]).sum(axis=2) + extra
            weight = np.where(real, np.exp(np.clip(sums, -30, 30)), 0)
            forward, backward = passes(weight, np.exp(model.moves))
            found = forward * backward / (1 + forward * backward)
            error = np.where(real, y - found, 0)
            step = np.bincount(x.ravel(), np.repeat(error.ravel(), FEATURES), CELLS + 1)
            step[-1] = error.sum()
            step = step / len(x) - 1e-5 * weights
            squares += step ** 2
            weights += rate * step / np.sqrt(squares)
            both = real[:, 1:] & real[:, :-1]
            pairs = np.empty((2, 2, *both.shape))
            for i, left in enumerate((1, forward[:, :-1])):
                for j, right in enumerate((1, (weight * backward)[:, 1:])):
                    pairs[i, j] = left * right * np.exp(model.moves[i, j])
            pairs /= pairs.sum(axis=(0, 1))
            for i in (0, 1):
                for j in (0, 1):
                    was = (y[:, :-1] == i) & (y[:, 1:] == j)
                    move = ((was - pairs[i, j]) * both).sum() / len(x)
                    move_squares[i, j] += move ** 2
                    model.moves[i, j] += 0.1 * rate * move / np.sqrt(move_squares[i, j])
    model.weights = weights.tolist()  # single look-ups are faster in a list
    _calibrate(model, [model.tokens([w])[0] for w in words], toxic)
    model.known.clear()
    return model


def _calibrate(model: ToxicityModel, tokens: list[np.ndarray], toxic: np.ndarray) -> None:
    """Logistic regression of the labels on the documents' summaries, by Newton's method."""
    x, scale = _summary(tokens), np.zeros(4)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 0.1, 0.1, 0.1])
        scale += np.linalg.solve(curve, x.T @ (toxic - p) - np.array([1e-3, 0.1, 0.1, 0.1]) * scale)
    model.scale = scale


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 6000, longest: int = 20_000,
                   clean_every: int = 4) -> ToxicityModel:
    """A model from at most ``most`` labelled documents (``doc_id``, ``toxic``), none longer than ``longest`` characters.

    The sample is fixed by a hash of ``doc_id`` and keeps the ratio of the two labels.
    ``clean_every`` is that of ``fit_toxicity``.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(most))
    sample = docs.where(F.length("text") <= longest).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("text", "toxic").orderBy("doc_id", "text").toPandas()  # at most ``most`` rows
    return fit_toxicity(rows["text"].tolist(), rows["toxic"].tolist(), clean_every=clean_every)


FOUND = "struct<score: double, spans: array<struct<start: int, end: int, score: double>>>"


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity", mark: float = 0.5) -> DataFrame:
    """``docs`` and a column ``name`` with a ``score`` from 0 to 1 and the toxic words' ``spans``.

    Spans count characters, ``end`` is exclusive; a word is listed from
    probability ``mark`` on.  Only ``text`` is looked at; null and empty texts
    get the score of a text without words.  All rows and columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # CELLS weights

    @F.pandas_udf(FOUND)
    def tag(texts: pd.Series) -> pd.DataFrame:
        known, scores, spans = shared.value, [], []
        for at in range(0, len(texts), 256):
            low = [lowered(t) for t in texts.iloc[at:at + 256]]
            tokens = known.tokens([letter_words(t) for t in low])
            scores.extend(known.scores(tokens))
            for text, found in zip(low, tokens):
                marked = [] if found.max(initial=0) < mark else [
                    {"start": m.start(), "end": m.end(), "score": float(p)} for m, p in zip(WORD.finditer(text), found) if p >= mark]
                spans.append(marked)
        return pd.DataFrame({"score": scores, "spans": spans})

    return docs.withColumn(name, tag("text"))
