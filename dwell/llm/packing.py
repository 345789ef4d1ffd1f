"""Packing documents into fixed-length training sequences by minimum bin slack.

Each document becomes its token ids and an end id.  Full windows are cut
off first; what remains of each document is shorter than a window and is
kept whole where possible.  A window is then filled with the longest
remaining piece and the multiset of other remaining lengths whose sum
comes closest to the free room.  That multiset is found by a subset-sum
dynamic programme over a bitset (bit *s* is set when some multiset sums
to *s*); stepping back through the saved bitsets gives how many pieces of
each length it takes.

Every task packs its own documents in one pass with a bounded buffer: no
shuffle, and no rows to gather again when an executor is lost.  Windows
that cannot be filled exactly wait for further documents; pieces are cut to
fill them only when the buffer is full or the task ends, so at most one
sequence per task is short.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder

#: Tokens that a task gathers before it fills windows (8 MB of ids).
BUFFER_TOKENS = 1 << 21

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as close to ``room`` as possible.

    ``counts`` holds the available pieces per length.  Long pieces are tried
    first and the search ends as soon as the room can be filled exactly.
    """
    full, mask = 1 << room, (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted((x for x in counts if 0 < x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left > 0:  # counts as powers of two: few steps for many equal pieces
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & mask
            left -= times
            times *= 2
        if reach & full:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += times
            total -= length * times
    return dict(taken)


class Packer:
    """Fills windows of ``capacity`` tokens from the pieces of one task."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)  # length: (doc_id, start, ids, doc_tokens)
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Takes a document; yields its full windows."""
        total = len(ids) // 4
        for start in range(0, total, self.capacity):
            part = ids[4 * start:4 * (start + self.capacity)]
            if len(part) == 4 * self.capacity:
                yield from self._sequence([(doc_id, start, part, total)])
            else:
                self._wait((doc_id, start, part, total))

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.waiting[length].append(piece)
        self.tokens += length

    def _take(self, length: int) -> tuple:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids) // 4, ids, total, self.next_sequence, offset
            offset += len(ids) // 4
        self.next_sequence += 1

    def fill(self, keep: int = 0) -> Iterator[tuple]:
        """Yields the windows that can be filled exactly, and while more than ``keep`` tokens wait also those that need a piece cut."""
        while self.waiting:
            longest = max(self.waiting)
            counts = {length: len(pieces) for length, pieces in self.waiting.items()}
            counts[longest] -= 1
            taken = closest_fill(counts, self.capacity - longest)
            slack = self.capacity - longest - sum(length * n for length, n in taken.items())
            if slack and self.tokens <= keep:
                return
            pieces = [self._take(longest)] + [self._take(length) for length, n in taken.items() for _ in range(n)]
            if slack and self.waiting:  # no whole piece fits: cut one
                doc_id, start, ids, total = self._take(max(self.waiting))
                pieces.append((doc_id, start, ids[:4 * slack], total))
                self._wait((doc_id, start + slack, ids[4 * slack:], total))
            yield from self._sequence(pieces)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(PIECES)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the contents of a tokenizer file.  Each row is one piece:
    ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` within that sequence, gapless from 0.

    A null or empty text is a document of the end id alone.  Repeated rows,
    equal or null ``doc_id`` are packed like any other row.  Other columns
    are not read.  An empty table gives no rows.
    """
    contents = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary file, a few MB
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(contents.value).encode
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                for row in packer.add(doc_id.as_py(), encode(text.as_py()) + end):
                    rows.append(row)
                    held += row[2]
                if packer.tokens >= BUFFER_TOKENS:
                    for row in packer.fill(keep=BUFFER_TOKENS // 2):
                        rows.append(row)
                        held += row[2]
                if held >= BUFFER_TOKENS:
                    yield _batch(rows)
                    rows, held = [], 0
        rows.extend(packer.fill())
        yield _batch(rows)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
