"""Removing repeated lines, exact or edited in up to a fifth of their words.

Edits are counted in words: one word replaced, added or left out.  Two lines
are close if they are at most a fifth of the longer one's words apart, rounded
down.  Lines of fewer than ``least_words`` = 5 words say too little for that and
go only if an earlier line is equal; blank lines always stay.

1. Equal lines meet by the hash of their words; the earliest stays.
2. Close lines of up to 9 words are one edit apart.  They meet by their
   deletion neighbourhood: the line itself and every variant with one word left
   out.  Lines with the same variant at the same place differ in one word; a
   line that equals another's variant is that line with a word left out.
3. An edit changes at most three of a line's runs of three words, so longer
   close lines have two fifths of these runs in common.  Runs that occur more than
   once go into a bit set of fixed size, and only lines with enough of them
   can have a partner.  A false hit costs some work and changes no result.
4. One edit changes only one of several runs side by side, and a line has more
   of those than edits are allowed: an earlier close line has one of them too.
   Each line is first held against the earliest line with most of its runs,
   which settles groups of any size with one pair per member; then against the
   earliest of about its own length, which settles lines that are mostly a
   common passage.  Lines that are close to neither are held against all earlier
   ones with one of their rarest runs, but for those whose sketch of all words
   differs in more bits than the edits allowed can change.

Pairs are verified word by word.  A line goes if an earlier line is equal or
close.  "Earlier" follows ``doc_id`` (nulls first), then a hash of the text,
then the place in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from struct import unpack
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from ..session import brief_shuffles
from .tables import free_name, quoted, stored

#: Place of a line in the corpus, for "earlier".
PLACE = ["doc", "print", "line"]
#: Size of a bit set of hashes: 2 ** 27 bits are 16 MB, enough for some ten million.
SET_BITS = 27
#: Words of the shortest line that may be two edits from another, and of a run.
LONG, RUN = 10, 3
#: Lines are sketched in so many 64-bit numbers.
SKETCH = 4
#: Runs are counted in so many ranges of their hashes, and so many runs at once.
RANGES, AT_ONCE = 256, 1 << 22
#: Names the folders of intermediate tables.
PURPOSE = "repeated-lines"


def variants(words: list[bytes]) -> tuple[np.ndarray, list[int]]:
    """The deletion neighbourhood as keys and their sides.

    Side 0 is the line itself and side 1 a variant that may equal another line;
    side 2 is a variant tied to the place of the missing word.
    """
    line = b" ".join(words) + b" "
    keys, start = [xxh3_64_digest(line)], 0
    for k, word in enumerate(words):
        end = start + len(word) + 1
        rest = line[:start] + line[end:]
        keys += (xxh3_64_digest(rest), xxh3_64_digest(rest, k + 1))
        start = end
    return np.frombuffer(b"".join(keys), "<i8"), [0, *(1, 2) * len(words)]


def edits(a: list[bytes], b: list[bytes]) -> int:
    """The least number of words to replace, add or leave out to turn ``a`` into ``b``.

    A column of the usual table is held as two numbers with one bit per word of
    ``a``: where the count rises and where it falls from one word to the next.
    """
    if not a or not b:
        return len(a) + len(b)
    places: dict[bytes, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full, last, count = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    rises, falls = full, 0
    for word in b:
        same = places.get(word, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | (full & ~(level | rises)), rises & level
        count += bool(up & last) - bool(down & last)
        up, down = (up << 1 | 1) & full, (down << 1) & full
        vertical = same | falls
        rises, falls = down | (full & ~(vertical | up)), up & vertical
    return count


def close(a: list[bytes], b: list[bytes]) -> bool:
    """Whether two runs of words are at most a fifth of the longer one's words apart."""
    most = max(len(a), len(b)) // 5
    if abs(len(a) - len(b)) > most:
        return False
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    end = next((k for k, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    return edits(a[:len(a) - end], b[:len(b) - end]) <= most


def runs(lines: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of RUN words, the line of each and its first word's place in the line."""
    sizes = np.array([len(words) for words in lines], np.int64)
    word = np.fromiter(map(crc32, chain.from_iterable(lines)), np.uint64, sizes.sum())
    line, place = np.repeat(np.arange(len(lines)), sizes), np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(place + RUN <= np.repeat(sizes, sizes))
    mixed = np.zeros(len(whole), np.uint64)
    for k in range(RUN):
        mixed = (mixed ^ word[whole + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64), line[whole], place[whole]


def sketches(lines: list[list[bytes]]) -> np.ndarray:
    """A row of SKETCH 64-bit numbers per line, of which one edit changes at most two bits.

    Each word flips one bit, chosen by its hash and by how often the line had it before: a replaced word
    takes one such flip away and adds one.
    """
    sizes = np.array([len(words) for words in lines], np.int64)
    word = np.fromiter(map(crc32, chain.from_iterable(lines)), np.uint64, sizes.sum())
    line, at = np.repeat(np.arange(len(lines)), sizes), np.arange(len(word))
    order = np.lexsort((word, line))
    word, line = word[order], line[order]
    begins = np.ones(len(word), bool)
    begins[1:] = (word[1:] != word[:-1]) | (line[1:] != line[:-1])
    before = at - np.maximum.accumulate(np.where(begins, at, 0))
    mixed = (word + (before.astype(np.uint64) << np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    bits = 64 * SKETCH
    flips = np.bincount(line * bits + (mixed >> np.uint64(32)).astype(np.int64) % bits, minlength=len(lines) * bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(-1, SKETCH)


def least_shared(size: np.ndarray) -> np.ndarray:
    """How many runs a line of ``size`` words has at least in common with any close line of LONG words or more, or
    with any close line if it is that long itself."""
    return size - (RUN - 1) - RUN * (size // 5) - np.maximum(size % 5 - 2, 0)


def _lines(batch: pa.RecordBatch, least_words: int) -> Iterator[tuple[int | None, int, int, list[bytes]]]:
    """Place and lower-cased words of each line of a batch of texts that is long enough."""
    for doc, seal, text in zip(*(column.to_pylist() for column in batch.columns)):
        for number, line in enumerate(text.encode().lower().split(b"\n")):
            words = line.split()
            if len(words) >= least_words:
                yield doc, seal, number, words


def _batch(names: list[str], types: list[pa.DataType], columns: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _facts(texts: DataFrame) -> DataFrame:
    """Place and 128-bit hash of every line that is not blank."""
    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, seals, numbers, ones, twos = columns = [], [], [], [], []
            for doc, seal, number, words in _lines(batch, 1):
                one, two = unpack("<qq", xxh3_128_digest(b" ".join(words)))
                docs.append(doc), seals.append(seal), numbers.append(number)
                ones.append(one), twos.append(two)
            yield _batch([*PLACE, "h1", "h2"], [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()], columns)

    return texts.mapInArrow(facts, "doc long, print long, line int, h1 long, h2 long")


def _bit_set(keys: DataFrame, name: str) -> np.ndarray:
    """Fixed-size bit set of the hashes in column ``name``; at most 2 ** SET_BITS bits reach the driver."""
    cell = F.shiftright(F.col(name).bitwiseAND(F.lit((1 << SET_BITS) - 1)), 6)
    with brief_shuffles(keys.sparkSession):
        words = keys.select(cell.alias("word"), F.expr(f"shiftleft(1L, cast({name} & 63 as int))").alias("bit")).groupBy(
            "word").agg(F.bit_or("bit").alias("bits")).toArrow()
    found = np.zeros(1 << (SET_BITS - 6), np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found


def _hits(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is in a bit set; some that are not count too."""
    return (bits[(keys & ((1 << SET_BITS) - 1)) >> 6] >> (keys & 63)) & 1 == 1


def _likely(rows: DataFrame, name: str, bits: np.ndarray) -> DataFrame:
    """``rows`` whose hash in column ``name`` is in a bit set, so that the others need not be shuffled."""
    shared = rows.sparkSession.sparkContext.broadcast(bits)  # 2 ** SET_BITS bits

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_hits(shared.value, batch.column(name).to_numpy())))

    return rows.mapInArrow(keep, rows.schema)


def _packed(values: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as differences, all lowest bytes first: the others are mostly zero, which a shuffle compresses."""
    return np.diff(values, prepend=values[:1] * 0).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    differences = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(differences, dtype=np.uint32)


def _shared_runs(texts: DataFrame, least_words: int) -> np.ndarray:
    """Bit set of the runs of words that occur more than once, by the highest SET_BITS bits of their hashes."""
    def ranges(found: list[np.ndarray]) -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(found), return_counts=True)
        values = np.repeat(values, np.minimum(n, 2))
        cuts = np.searchsorted(values, np.arange(1, RANGES, dtype=np.uint64) * np.uint64((1 << 32) // RANGES))
        return pa.RecordBatch.from_pydict({"part": pa.array(range(RANGES), pa.int32()),
                                           "runs": [_packed(x) for x in np.split(values, cuts)]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 200):
                lines = [words for *_, words in _lines(batch.slice(at, 200), max(least_words, LONG - 2))]
                found.append((runs(lines)[0].view(np.uint64) >> np.uint64(32)).astype(np.uint32))
                size += len(found[-1])
                if size >= AT_ONCE:
                    yield ranges(found)
                    found, size = [], 0
        if size:
            yield ranges(found)

    def repeated(key: tuple, table: pa.Table) -> pa.Table:
        values = np.sort(np.concatenate([_unpacked(x) for x in table["runs"].to_pylist()]))
        bits = np.zeros((1 << SET_BITS) // RANGES, bool)
        bits[(values[1:][values[1:] == values[:-1]] >> (32 - SET_BITS)) & (len(bits) - 1)] = True
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    with brief_shuffles(texts.sparkSession):
        counted = texts.mapInArrow(count, "part int, runs binary").groupBy("part").applyInArrow(
            repeated, "part int, bits binary").toArrow()
    out = np.zeros((RANGES, (1 << SET_BITS) // RANGES // 8), np.uint8)
    for row in counted.to_pylist():  # 2 ** SET_BITS bits
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _is_shared(shared: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys.view(np.uint64) >> np.uint64(64 - SET_BITS)
    return (shared[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _candidates(texts: DataFrame, shared: Broadcast, least_words: int) -> DataFrame:
    """Different lines that may have a close one: first place, words, their number ``size`` and an ``id`` that grows with the place."""
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = list(_lines(batch.slice(at, 200), least_words))
                keys, line, _ = runs([words for *_, words in rows])
                hits = np.bincount(line[_is_shared(shared.value, keys)], minlength=len(rows))
                size = np.array([len(words) for *_, words in rows], np.int64)
                kept = np.flatnonzero((size < LONG) | (hits >= least_shared(size)))
                columns = [[rows[k][j] for k in kept] for j in range(3)]
                yield _batch([*PLACE, "words", "size"], [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32()],
                             [*columns, [b" ".join(rows[k][3]) for k in kept], size[kept]])

    found = texts.mapInArrow(likely, "doc long, print long, line int, words binary, size int")
    first = found.groupBy("words", "size").agg(F.min(F.struct(*PLACE)).alias("place")).select("place.*", "words", "size")
    # Settled before it is sorted: dealing out ranges reads its input twice.
    ordered = stored(first, PURPOSE).repartitionByRange(*PLACE).sortWithinPartitions(*PLACE)
    return stored(ordered.withColumn("id", F.monotonically_increasing_id()), PURPOSE)


def _verified(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``id`` of lines that are close to their ``partner`` in one of the pairs."""
    @F.pandas_udf("boolean")
    def is_close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([close(x.split(), y.split()) for x, y in zip(a, b)], dtype=bool)

    partners = lines.select(F.col("id").alias("partner"), F.col("words").alias("partner_words"))
    return stored(lines.select("id", "words").join(pairs, "id").join(partners, "partner").where(
        is_close("words", "partner_words")).select("id").distinct(), PURPOSE)


def _edited_short(lines: DataFrame) -> DataFrame:
    """The ``id`` of lines of fewer than LONG words that are one edit away from an earlier one."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                made = [variants(w.split()) for w in batch.column(1).to_pylist()]
                keys, sides = (np.concatenate(x) for x in zip(*made))
                yield pa.RecordBatch.from_pydict({"id": np.repeat(batch.column(0).to_numpy(), [len(k) for k, _ in made]),
                                                  "key": keys, "side": sides.astype(np.int8)})

    short = lines.where(F.col("size") < LONG)
    near = stored(short.select("id", "words").mapInArrow(emit, "id long, key long, side byte"), PURPOSE)
    of_side = [F.min(F.when(F.col("side") == side, F.col("id"))).alias(f"side{side}") for side in (0, 1, 2)]
    earliest = near.groupBy("key").agg(*of_side, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    partner = F.when(F.col("side") == 0, F.col("side1")).when(F.col("side") == 1, F.col("side0")).otherwise(F.col("side2"))
    return _verified(short, near.join(earliest, "key").select("id", partner.alias("partner")).where("partner < id").distinct())


def _runs_of(lines: DataFrame, shared: Broadcast, apart: bool, wanted: Broadcast | None = None) -> DataFrame:
    """Shared runs of the lines with their places: all, or with ``apart`` those side by side.

    Of a bit set ``wanted``, only runs whose hash is in it.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                ids, words, size = batch.slice(at, 1000).columns
                keys, line, place = runs([w.split() for w in words.to_pylist()])
                size = size.to_numpy()[line]
                kept = _is_shared(shared.value, keys)
                if apart:  # lines of 8 words have too few side by side
                    kept &= (place % RUN == 0) | (size < RUN * RUN)
                if wanted is not None:
                    kept &= _hits(wanted.value, keys)
                yield pa.RecordBatch.from_pydict({"id": ids.to_numpy()[line[kept]], "key": keys[kept],
                                                  "place": place[kept].astype(np.int32), "size": size[kept]})

    return lines.where(F.col("size") >= LONG - 2).select("id", "words", "size").mapInArrow(
        emit, "id long, key long, place int, size int")


def _sketched(lines: DataFrame) -> DataFrame:
    """``id`` and the sketch of every line that may be close to one of LONG words or more."""
    names = [f"sketch{k}" for k in range(SKETCH)]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                ids, words = batch.slice(at, 1000).columns
                made = sketches([w.split() for w in words.to_pylist()])
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(column) for column in made.T.copy())], ["id", *names])

    return lines.where(F.col("size") >= LONG - 2).select("id", "words").mapInArrow(
        emit, ", ".join(["id long", *(f"{n} long" for n in names)]))


def _earliest_of_like_size(wanted: DataFrame, others: DataFrame) -> DataFrame:
    """For each line of ``wanted`` one ``partner``: of the earliest lines of about its size with one of its runs, the one
    with most of them, or else the shortest, which has the least text of its own."""
    def band(size: str) -> F.Column:
        return F.floor(F.log(size) * 10).cast("int")  # a tenth longer

    earliest = others.groupBy("key", band("partner_size").alias("band")).agg(F.min("partner").alias("partner"))
    near = F.explode(F.sequence(band("size") - 2, band("size") + 2)).alias("band")
    votes = wanted.select("id", "key", near).join(earliest, ["key", "band"]).where("partner < id").groupBy("id", "partner").agg(
        F.count(F.lit(1)).alias("votes"), F.min("band").alias("band"))
    best = votes.groupBy("id").agg(F.max(F.struct("votes", (-F.col("band")).alias("band"), "partner")).alias("best"))
    return best.select("id", "best.partner")


def _edited_long(lines: DataFrame, shared: Broadcast) -> DataFrame:
    """The ``id`` of lines that are close to an earlier one, where one of the two has LONG words or more."""
    every = _runs_of(lines, shared, apart=False)
    earliest = every.groupBy("key").agg(F.min("id").alias("partner"), F.count(F.lit(1)).alias("n")).where("n > 1")
    own = stored(_runs_of(lines, shared, apart=True).join(earliest, "key"), PURPOSE)
    votes = own.where("partner < id").groupBy("id", "partner").agg(F.count(F.lit(1)).alias("votes"))
    likeliest = votes.groupBy("id").agg(F.max(F.struct("votes", (-F.col("partner")).alias("partner"))).alias("best"))
    found = _verified(lines, likeliest.select("id", (-F.col("best.partner")).alias("partner")))

    # One run more than there can be edits is enough, so the most frequent ones of a line are spared.
    open_runs = own.where("partner < id").join(found, "id", "left_anti").groupBy("id", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "key", "place"))).alias("rare"))  # runs of one line
    spared = F.when(F.col("size") < RUN * RUN, 0).otherwise(F.expr(f"size div {RUN} - size div 4 - 1"))
    enough = F.greatest(F.size("rare") - spared, F.lit(0)).cast("int")
    wanted = stored(open_runs.select("id", "size", F.inline(F.slice("rare", F.lit(1), enough))), PURPOSE)
    met = lines.sparkSession.sparkContext.broadcast(_bit_set(wanted.select("key"), "key"))  # 2 ** SET_BITS bits
    # Filtered where the runs are made: a second Python step would need more workers at the same time.
    others = stored(_runs_of(lines, shared, apart=False, wanted=met).select(
        "key", F.col("id").alias("partner"), F.col("place").alias("partner_place"), F.col("size").alias("partner_size")), PURPOSE)
    alike = _verified(lines, _earliest_of_like_size(wanted, others))

    sketched = stored(_sketched(lines), PURPOSE)
    longer = F.greatest("size", "partner_size")
    changed = sum((F.bit_count(F.col(f"sketch{k}").bitwiseXOR(F.col(f"partner_sketch{k}"))) for k in range(SKETCH)), F.lit(0))
    apart = F.abs(F.col("size") - F.col("partner_size"))
    left = wanted.join(alike, "id", "left_anti").join(sketched, "id")
    partners = others.join(sketched.toDF("partner", *(f"partner_{c}" for c in sketched.columns[1:])), "partner")
    pairs = left.join(partners, "key").where(
        (F.col("partner") < F.col("id")) & (longer >= LONG) & (apart * 5 <= longer)
        & (F.abs(F.col("place") - F.col("partner_place")) * 5 <= longer)
        & (changed + apart <= 2 * F.floor(longer / 5))).select("id", "partner").distinct()
    return found.unionAll(alike).unionAll(_verified(lines, pairs))


def repeated_lines(texts: DataFrame, least_words: int = 5) -> DataFrame:
    """``doc``, ``print`` and ``lines``: the numbers of the lines to remove from each text.

    ``texts`` has ``doc`` (long), ``print`` (a hash of the text) and ``text``.
    """
    lines, place = stored(_facts(texts), PURPOSE), F.struct(*PLACE)
    repeated = stored(lines.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), PURPOSE)
    copies = _likely(lines, "h1", _bit_set(repeated, "h1")).join(repeated, ["h1", "h2"]).where(
        place > F.col("first")).select(*PLACE)
    shared = texts.sparkSession.sparkContext.broadcast(_shared_runs(texts, least_words))  # 2 ** SET_BITS bits
    candidates = _candidates(texts, shared, least_words)
    edited = candidates.join(_edited_short(candidates).unionAll(_edited_long(candidates, shared)), "id", "left_semi").select(*PLACE)
    # Stored, so that its shuffles are gone before the texts themselves are joined.
    return stored(copies.unionAll(edited).groupBy("doc", "print").agg(F.collect_set("line").alias("lines")), PURPOSE)  # lines of one text


def without_repeated_lines(docs: DataFrame, least_words: int = 5, removed: str | None = None) -> DataFrame:
    """``docs`` with the repeated lines cut out of ``text``; every row and column stays.

    ``removed`` names a column to add with the numbers (from 0) of the lines cut.
    Null and empty texts stay as they are.  Rows that repeat a ``doc_id`` and text
    count as one document, so a line that occurs in them only stays in each.
    """
    doc, seal, lines, gone_doc, gone_seal = (free_name(docs, n) for n in ("doc", "print", "lines", "gone_doc", "gone_print"))
    keyed = docs.withColumns({doc: F.col("doc_id").cast("long"), seal: F.xxhash64("text")})
    texts = keyed.where(F.col("text").isNotNull()).select(F.col(doc).alias("doc"), F.col(seal).alias("print"), "text")
    gone = repeated_lines(texts, least_words).select(
        F.col("doc").alias(gone_doc), F.col("print").alias(gone_seal), F.array_sort("lines").alias(lines))
    joined = keyed.join(gone, keyed[doc].eqNullSafe(gone[gone_doc]) & (keyed[seal] == gone[gone_seal]), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains(F.col(lines), k))
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(quoted(c)) for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.col(lines), F.array().cast("array<int>")).alias(removed))
    return joined.select(*columns)
