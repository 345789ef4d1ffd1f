"""Session helpers: a configured SparkSession and a shared working folder."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "dwell", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder
    is created and registered; on a cluster the setting is required,
    since a machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="dwell-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of queries that run within it when they end.

    Otherwise they stay until the driver next collects garbage, so that a job
    of many steps holds the files of all of them.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def fixed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in a new folder under the shared checkpoint folder.

    Every later step reads the same rows, even when the tables behind them
    change or an executor is lost.  They are kept as Parquet, which takes a
    fraction of the space of Spark's own checkpoints.
    """
    path = scratch_folder(df.sparkSession, "fixed")
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
