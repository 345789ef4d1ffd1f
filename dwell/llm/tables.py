"""Inputs shared by the text jobs, and a safe way to fix intermediate rows."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import brief_shuffles, checkpoint_root, scratch_folder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(posixpath.join(root, f"{name}.parquet"))


def settle(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps
    read the same rows even after executors are lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared checkpoint folder: like ``settle``, but compressed."""
    path = scratch_folder(df.sparkSession, purpose)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def quoted(name: str) -> str:
    """A column's name as ``F.col`` takes it, whatever dots or quotes it has."""
    return f"`{name.replace('`', '``')}`"


def fold(name: str, parts: int) -> F.Column:
    """Remainder of the CRC-32 of a key's text, for splitting rows into learning and held-out folds."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % parts


def blocks(rows: DataFrame, size: int) -> Iterator[list]:
    """All ``rows`` in lists of about ``size``, for query sets that are held against a whole table block by block.

    ``rows`` should be settled or cheap to compute again: each block reads them once.
    """
    parts = max(1, -(-rows.count() // size))
    for k in range(parts):
        yield rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == k).collect()
