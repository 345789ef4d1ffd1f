"""Continuous ingest of upload envelopes arriving as Parquet files.

Each micro-batch runs the batch write path (``operators.ingest.ingest``)
through ``foreachBatch``.  There is no watermark, so no late event is
ever dropped.  The ingest is idempotent (events are keyed by id, users
by id, quarantine rows by batch id), so a micro-batch that is replayed
after a failure, a redelivered envelope, or a batch already in the
event log adds nothing.  Progress lives in the checkpoint folder; a
restarted query continues with the files it has not committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..functions.identity import DEFAULT_ANONYMOUS_SALT
from ..operators.ingest import ingest
from ..sources import tables


def read_envelope_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(tables.SCHEMAS[tables.BATCHES])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def start_ingest_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                        salt: str = DEFAULT_ANONYMOUS_SALT, available_now: bool = True,
                        processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest query; ``available_now`` processes what exists and stops."""

    def ingest_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        ingest(batch, store, salt)

    writer = read_envelope_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(
        ingest_micro_batch
    ).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
