"""Which tokens of two tokenizers cover the same stretches of text.

Tokenizer A is a byte-level BPE file, tokenizer B a SentencePiece model.  Both
cut the same bytes into tokens.  Where an A token and a B token end at the same
byte, a group of tokens ends; in between, overlapping tokens chain together.
Groups are the connected components of that overlap, found by pointer jumping:
every token points to the farthest-right token that it overlaps, and doubling
all pointers at once leads each token to the last one of its component, which
labels the group.

``link_counts`` adds up over a corpus how often two tokens overlap, which says
what a token of one vocabulary is worth in the other, and ``with_link_weights``
holds the links of each document against these counts.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from .tables import free_name, settle
from .tokens import LETTER, SPACE, Encoder

#: White space but the carriage return, which some vocabularies join to the character before it.
GAP = SPACE.replace("\\t-\\r", "\\t-\\x0c")
#: Both tokenizers cut behind the last character of such a unit, so its tokens are the same in every text.
UNITS = re.compile(f"[{SPACE}]*[{LETTER}]+(?=[!-/:-@[-`{{-~{GAP}]|\\Z)|[{SPACE}]*[^{SPACE}]+(?:\r[{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
#: What no piece of model B may hold if units are to be encoded one by one: a cut between two units.
ACROSS = re.compile(f"[^{SPACE}▁][{GAP}▁]|[{LETTER}][!-/:-@[-`{{-~]")
#: Where a long text may be parted.
BETWEEN = re.compile(f"[^{SPACE}](?=[{GAP}])")
#: Characters that are aligned at once, and units that a worker remembers (some 250 bytes each).
AT_ONCE, REMEMBERED = 1 << 20, 350_000
#: Marks the ids of tokenizer B.
OF_B = 1 << 31
#: Pairs of token ids whose counts are broadcast at once (16 bytes each).
PAIRS = 1 << 22

#: Appended to a SentencePiece model, it sets ``normalizer_spec.add_dummy_prefix`` to false: texts come with their blank.
NO_BLANK_ADDED = b"\x1a\x02\x18\x00"

TOKENS = pa.struct([
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
    ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])
WEIGHTS = pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    hexadecimal = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(hexadecimal[1]) if hexadecimal else piece.replace("▁", " ").encode()


@dataclass
class Vocabulary:
    """The bytes of each token, and how many they are."""

    tokens: pa.BinaryArray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(pa.array(tokens, pa.binary()), np.array([len(t) for t in tokens], np.int64))

    def spell(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether a run of tokens stands for exactly these bytes."""
        return _joined(self.tokens.take(pa.array(ids))).equals(pa.py_buffer(text))


def _joined(values: pa.Array) -> pa.Buffer:
    """The values of a fresh string or binary array, one after the other."""
    return values.buffers()[2] or pa.py_buffer(b"")


class TokenPairs:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encode_a = Encoder(byte_tokenizer, max_bytes=0).known
        self.pieces = SentencePieceProcessor(model_proto=piece_model + NO_BLANK_ADDED)
        bytes_of, ids = _byte_of_character(), json.loads(byte_tokenizer)["model"]["vocab"]
        a: list[bytes] = [b""] * (max(ids.values()) + 1)
        for token, k in ids.items():
            if all(c in bytes_of for c in token):
                a[k] = bytes(bytes_of[c] for c in token)
        names = [self.pieces.id_to_piece(k) for k in range(self.pieces.vocab_size())]
        self.a, self.b = Vocabulary.of(a), Vocabulary.of([_piece_bytes(p) for p in names])
        # Each id as text, followed by the mark that its place in a group asks for.
        self.marked = pa.array([f"{k}{mark}" for size, last in ((len(a), "|"), (len(names), ";")) for mark in (",", last) for k in range(size)])
        self.by_unit = not any(ACROSS.search(p) for k, p in enumerate(names) if not (
            self.pieces.is_byte(k) or self.pieces.is_control(k) or self.pieces.is_unknown(k)))
        self.known: dict[str, bytes] = {}

    def _learn(self, units: list[str]) -> dict[str, bytes]:
        """Ids of units that are not known yet, A's before B's, which have the highest bit set."""
        pieces = self.pieces.encode(units, num_threads=1)
        return {u: self.encode_a[u] + array("I", [OF_B | k for k in ids]).tobytes() for u, ids in zip(units, pieces)}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a text."""
        units, known = UNITS.findall(text) if self.by_unit else [text], self.known
        new = self._learn(list({u for u in units if u not in known}))
        if len(known) < REMEMBERED:
            known.update(new)
        ids = np.frombuffer(b"".join([known.get(u) or new[u] for u in units]), np.uint32)
        is_b = ids >= OF_B
        return ids[~is_b], ids[is_b] - np.uint32(OF_B)

    def written(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> str:
        """Groups as text: ids of A, a bar, ids of B; groups are parted by semicolons."""
        if not len(a):
            return ""
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (found.group_a, found.group_b))
        n = found.group_b[-1] + 1
        in_a, in_b = np.bincount(found.group_a, minlength=n), np.bincount(found.group_b, minlength=n)
        place_a = np.arange(len(a)) + (np.cumsum(in_b) - in_b)[found.group_a]
        place_b = np.arange(len(b)) + np.cumsum(in_a)[found.group_b]
        order = np.empty(len(a) + len(b), np.int64)
        order[place_a] = a + last_a * len(self.a.sizes)
        order[place_b] = b + last_b * len(self.b.sizes) + 2 * len(self.a.sizes)
        return _joined(self.marked.take(pa.array(order))).to_pybytes()[:-1].decode()


@dataclass
class Alignment:
    """The group of each token, numbered from 0, and the A and B token of each overlap."""

    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    @classmethod
    def of(cls, sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
        """Aligns two runs of tokens that cover the same bytes, given the bytes of each token."""
        end_a, end_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        # The token of the other side that holds a token's last byte is the farthest to the right that it overlaps.
        reach_a, reach_b = np.searchsorted(end_b, end_a), np.searchsorted(end_a, end_b)
        ends_group = end_a[reach_b] == end_b  # such a B token has nothing to its right and points to itself
        n = len(end_a)
        pointer = np.concatenate([n + reach_a, np.where(ends_group, n + np.arange(len(end_b)), reach_b)])
        while not np.array_equal(further := pointer[pointer], pointer):
            pointer = further
        group = np.cumsum(ends_group) - 1
        first = np.searchsorted(end_b, end_a - sizes_a, "right")
        links = reach_a - first + 1
        link_b = np.arange(links.sum()) + np.repeat(first - (np.cumsum(links) - links), links)
        return cls(group[pointer[:n] - n], group[pointer[n:] - n], np.repeat(np.arange(n), links), link_b)


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``AT_ONCE`` characters, each of which ends where both tokenizers cut."""
    start = 0
    while len(text) - start > AT_ONCE and (found := BETWEEN.search(text, start + AT_ONCE)):
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]


def _aligned(text: str | None, tokens: TokenPairs) -> tuple | None:
    """A value of ``TOKENS`` for one text; None if the tokens of a side do not spell it."""
    if not text:
        return None
    sizes, groups, pairs = np.zeros(4, np.int64), [], []
    for part in _parts(" " + text):
        a, b = tokens.encode(part)
        whole = part.encode()
        if not (tokens.a.spell(a, whole) and tokens.b.spell(b, whole)):
            return None
        found = Alignment.of(tokens.a.sizes[a], tokens.b.sizes[b])
        sizes += len(a), len(b), found.group_b[-1] + 1, len(found.link_a)
        groups.append(tokens.written(a, b, found))
        pairs.append(np.unique(a[found.link_a].astype(np.int64) << 32 | b[found.link_b], return_counts=True))
    if len(pairs) > 1:
        every, place = np.unique(np.concatenate([k for k, _ in pairs]), return_inverse=True)
        pairs = [(every, np.bincount(place, np.concatenate([n for _, n in pairs])).astype(np.int64))]
    return *sizes.tolist(), ";".join(groups), *pairs[0]


_tokens: dict[tuple[str, bytes], TokenPairs] = {}


def _token_pairs(byte_tokenizer: str, piece_model: bytes) -> TokenPairs:
    """The tokenizers of this Python worker, with the units that its earlier tasks have met."""
    key = byte_tokenizer, piece_model
    if key not in _tokens:
        _tokens.clear()
        _tokens[key] = TokenPairs(*key)
    return _tokens[key]


def _batches(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and number of rows of parts of about ``AT_ONCE`` bytes, one text at least."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start = 0
    while start < len(texts):
        held = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, held + AT_ONCE)))
        yield start, stop - start
        start = stop


def with_aligned_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, name: str = "tokens") -> DataFrame:
    """``docs`` and a column ``name`` with the aligned tokens of each ``text``.

    It has the numbers of A and B tokens, groups and links (overlapping pairs
    of tokens), the ``groups`` as text (``a1,a2|b1;a3|b2,b3``), and the
    different ``pairs`` of linked ids, A's in the upper 32 bits, with how many
    ``times`` each is linked.  A text is encoded with a blank before it.  Texts
    that are null or empty have no tokens, and neither have those that a
    tokenizer alters.  All rows and other columns stay.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_model))  # a few MB

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_pairs(*files.value)
        for batch in batches:
            for start, size in _batches(batch.column("text")):
                part = batch.slice(start, size)
                rows = [_aligned(text.as_py(), tokens) or (0, 0, 0, 0, "", (), ()) for text in part.column("text")]
                found = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), TOKENS)], fields=list(TOKENS))
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, name])

    return docs.mapInArrow(align, StructType([*docs.schema, StructField(name, from_arrow_type(TOKENS))]))


def link_counts(links: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked in all rows of ``links`` (``pairs``, ``times``)."""
    each = links.select(F.inline(F.arrays_zip("pairs", "times"))).toDF("pair", "times")
    return each.groupBy("pair").agg(F.sum("times").alias("n"))


def _weights(shared: Broadcast, part: int, parts: int) -> Callable[..., Column]:
    """A function of ``pairs`` and ``times`` that gives the part of ``n_best`` and ``count_sum`` that pairs of this part make."""
    @F.arrow_udf(from_arrow_type(WEIGHTS))
    def weigh(pairs: pa.Array, times: pa.Array) -> pa.Array:
        keys, counted, highest = shared.value
        pair, n = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        count = np.ones(len(pair), np.int64)
        if len(keys):
            place = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
            count = np.where(keys[place] == pair, counted[place], 1)
        mine = n * (pair % parts == part)
        ends = np.concatenate([[0], np.cumsum(np.asarray(pairs.value_lengths(), np.int64))])
        sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (mine * (count == highest[pair & (OF_B - 1)]), mine * count)]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in sums], fields=list(WEIGHTS))

    return weigh


def with_link_weights(links: DataFrame) -> DataFrame:
    """``links`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    ``count_sum`` adds up, over the links of a row, how often the two ids are
    linked in all rows; ``n_best`` counts the links whose number is the highest
    that their B id has with any A id.

    ``links`` is read twice and should be stored.  The counts are broadcast in
    parts of fixed size, one pass for each; pairs that occur once are left out.
    """
    counts = settle(link_counts(links))
    context, one = links.sparkSession.sparkContext, F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    best = counts.groupBy(one.alias("b")).agg(F.max("n").alias("n")).toArrow()  # one row per id of B at most
    highest = np.zeros(max(best["b"].to_pylist(), default=0) + 1, np.int64)
    highest[best["b"].to_numpy()] = best["n"].to_numpy()
    repeated = counts.where("n > 1")
    parts = max(1, -(-repeated.count() // PAIRS))
    rest = links.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(parts):
        known = repeated.where(F.col("pair") % parts == k).toArrow().sort_by("pair")
        shared = context.broadcast((known["pair"].to_numpy(), known["n"].to_numpy(), highest))
        name = free_name(rest, "weights")
        weighed = rest.withColumn(name, _weights(shared, k, parts)("pairs", "times"))
        rest = weighed.withColumns({c: F.col(c) + F.col(name)[c] for c in ("n_best", "count_sum")}).drop(name)
        rest = settle(rest) if k + 1 < parts else rest
    return rest.drop("pairs", "times")
