"""Token ids in files of independent zstandard frames with a trailing seek table.

A shard file holds one frame per document, in ascending order of
``doc_id``; each frame is the document's ids as little-endian unsigned
32-bit integers.  Two skippable frames follow, so any zstandard tool can
still unpack the whole file:

- the document index: ``doc_id`` of each frame (signed 64-bit) and a byte
  that is 1 where it is null;
- the seek table in the public "seekable format": compressed size,
  unpacked size and checksum (low 32 bits of XXH64) per frame, then the
  number of frames, a descriptor byte and the closing magic number.

A reader takes the two tables from the end of the file and unpacks only the
frames of the documents it wants.  A dataset is a folder of shards with a
manifest table, written last, that names each shard and the number of ids
before it.  A task that runs twice leaves a second file that no manifest
names, so readers never see it.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import encoder

#: Magic numbers of the seekable format: a skippable frame, and the end of a seek table.
SEEK_FRAME, INDEX_FRAME, SEEKABLE = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])
KEY = np.dtype([("doc_id", "<i8"), ("null", "u1")])
#: Ids, in bytes, that a reader hands over at once.
BATCH_BYTES = 1 << 24


class DamagedFrame(ValueError):
    """A frame does not have the contents that were written."""


class FrameWriter:
    """Writes documents to an open binary file, one frame each."""

    def __init__(self, file, level: int = 3):
        self.file, self.pack = file, zstandard.ZstdCompressor(level=level).compress
        self.entries, self.keys = [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        if len(ids) >= 1 << 32:
            raise ValueError("a document of 2^30 ids or more does not fit a frame")
        frame = self.pack(ids)
        self.file.write(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.keys.append((doc_id or 0, doc_id is None))

    def finish(self) -> None:
        keys = np.array(self.keys, KEY).tobytes()
        self.file.write(struct.pack("<II", INDEX_FRAME, len(keys)) + keys)
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        self.file.write(struct.pack("<II", SEEK_FRAME, len(table)) + table)


class FrameReader:
    """Reads single documents of a shard, given as an open seekable file."""

    def __init__(self, file):
        self.file, self.unpack = file, zstandard.ZstdDecompressor().decompress
        size = file.seek(0, 2)
        file.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise DamagedFrame("the file has no seek table")
        table = size - 9 - frames * ENTRY.itemsize
        file.seek(table)
        self.entries = np.frombuffer(file.read(frames * ENTRY.itemsize), ENTRY)
        file.seek(table - 8 - frames * KEY.itemsize)
        self.keys = np.frombuffer(file.read(frames * KEY.itemsize), KEY)
        self.at = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])

    def __len__(self) -> int:
        return len(self.entries)

    def doc_id(self, k: int) -> int | None:
        return None if self.keys[k]["null"] else int(self.keys[k]["doc_id"])

    def ids(self, k: int) -> bytes:
        """The ids of the k-th document; only its frame is read and unpacked."""
        packed, unpacked, checksum = (int(x) for x in self.entries[k])
        self.file.seek(int(self.at[k]))
        try:
            ids = self.unpack(self.file.read(packed), max_output_size=unpacked) if unpacked else b""
        except zstandard.ZstdError as error:
            raise DamagedFrame(f"frame {k} cannot be unpacked") from error
        if len(ids) != unpacked or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise DamagedFrame(f"frame {k} fails its checksum")
        return ids


def write_frames(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encodes all documents and writes them to the new dataset ``folder``, in order of ``doc_id``.

    ``folder`` must be visible to every executor.  Null texts count as empty;
    null ids come first; rows with equal ids keep the order of their texts'
    hashes.  Other columns are not read.  An empty table gives a dataset
    without shards.
    """
    spark = docs.sparkSession
    contents = spark.sparkContext.broadcast(tokenizer)  # one vocabulary file, a few MB
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode, writer = TaskContext.get().partitionId(), encoder(contents.value).encode, None
        path, ids_written = posixpath.join(folder, f"shard-{part:06d}-{uuid.uuid4().hex}.ids.zst"), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if writer is None:
                    store, local = pyarrow.fs.FileSystem.from_uri(path)
                    store.create_dir(posixpath.dirname(local), recursive=True)
                    writer = FrameWriter(store.open_output_stream(local, compression=None))
                ids = encode(text.as_py()) + end
                writer.add(doc_id.as_py(), ids)
                ids_written += len(ids) // 4
        if writer is not None:
            writer.finish()
            writer.file.close()
            yield pa.RecordBatch.from_pydict(
                {"shard": [part], "path": [path], "documents": [len(writer.entries)], "ids": [ids_written]})

    order = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    shards = texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "shard long, path string, documents long, ids long")
    shards.write.parquet(posixpath.join(folder, "manifest"))


def read_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a dataset: ``doc_id``, ``start`` (ids of all documents before it)
    and ``ids``, checked against the checksum of its frame."""
    # One row per shard file meets here, not the documents.
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = spark.read.parquet(posixpath.join(folder, "manifest")).select(
        "path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, local = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(local) as file:
                    yield from _documents(FrameReader(file), start)

    return shards.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read, "doc_id long, start long, ids binary")


def _documents(shard: FrameReader, start: int) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for k in range(len(shard)):
        ids = shard.ids(k)
        rows.append((shard.doc_id(k), start, ids))
        start += len(ids) // 4
        held += len(ids)
        if held >= BATCH_BYTES or k == len(shard) - 1:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])
            rows, held = [], 0
