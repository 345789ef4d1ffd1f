"""Jobs over the upload envelopes ``event_batches``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import utc_date
from ..functions.identity import DEFAULT_ANONYMOUS_SALT
from ..operators import ingest as ingest_ops
from ..operators import uploads as ops
from ..session import fixed
from ..sources import tables
from . import common


def parse_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each envelope with its decoded events (member texts and JSON kinds) and whether the body parsed."""
    return ops.parse_batches(common.batches(spark, root))


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: whether every element has its members with the right JSON types."""
    return ops.check_required_fields(common.batches(spark, root))


def check_batch_size(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: the number of events and whether it is between 1 and 100."""
    return ops.check_batch_size(common.batches(spark, root))


def check_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded event: whether its type is exactly active or inactive."""
    return ops.check_event_type(common.batches(spark, root))


def check_domain_length(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded event: the raw domain length and whether it is 1 to 255 characters."""
    return ops.check_domain_length(common.batches(spark, root))


def check_domain_format(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded event: the normalised domain and whether the value is a valid domain."""
    return ops.check_domain_format(common.batches(spark, root))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded event: its time as a UTC instant, NULL when unreadable."""
    return ops.parse_timestamps(common.batches(spark, root))


def check_not_future(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per uploaded event: whether its time is at or before ``as_of`` (default: receipt)."""
    return ops.check_not_future(common.batches(spark, root), as_of)


def resolve_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per batch with a header: whether it names a UUID4, and its canonical form."""
    return ops.resolve_user_ids(common.batches(spark, root))


def assign_anonymous_ids(spark: SparkSession, root: str, salt: str = DEFAULT_ANONYMOUS_SALT) -> DataFrame:
    """Per batch without a header: its deterministic anonymous user id."""
    return ops.assign_anonymous_ids(common.batches(spark, root), salt)


def validated(spark: SparkSession, root: str, salt: str = DEFAULT_ANONYMOUS_SALT) -> DataFrame:
    """Distinct batches with their checked events, rejections and user."""
    return ops.validated_batches(common.batches(spark, root), salt)


def rejected_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantine table of ``root``'s envelopes and return it.

    The table goes to ``out/rejected_batches.parquet``, partitioned by UTC
    receipt date.
    """
    store = common.output_folder(spark, out, "quarantine")
    path = tables.table_path(store, tables.REJECTIONS)
    rows = ops.rejected_batches(validated(spark, root)).select(
        "batch_id", "pos", "field", "code", "message",
        utc_date(F.col("received_at")).alias("received_date"),
    )
    tables.write_dated(rows, path, "overwrite", "received_date", "batch_id")
    return tables.read_stored(spark, store, tables.REJECTIONS).select("batch_id", "pos", "field", "code", "message")


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event of an accepted batch: id, user, domain and UTC time."""
    return ops.flatten_events(validated(spark, root))


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted batch: the user it was stored for and the number of events."""
    return ops.ingest_receipts(validated(spark, root))


def rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected batches per receipt day, failed field and error code."""
    return ops.rejection_counts(ops.rejected_batches(validated(spark, root)))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded events per receipt day and lateness band, with the largest lateness."""
    return ops.late_arrivals(common.batches(spark, root))


def replayed_events(spark: SparkSession, root: str) -> DataFrame:
    """Incoming event ids that the stored log already holds, with a content check."""
    incoming = ops.flatten_events(validated(spark, root))
    return ingest_ops.replayed_events(incoming, common.events(spark, root))


def ensure_users(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the users of accepted batches that ``store`` lacks to its users; returns the new rows.

    Without ``store``, a new store is made from ``root``'s tables.
    """
    accepted = fixed(ops.accepted_batches(validated(spark, root)))
    return ingest_ops.append_users(accepted, store or seeded_store(spark, root))


def append_events(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append accepted events whose id ``store`` lacks to its event log; returns the new rows.

    Without ``store``, a new store is made from ``root``'s tables.
    """
    incoming = ops.flatten_events(validated(spark, root)).drop("batch_id", "pos")
    return ingest_ops.append_events(incoming, store or seeded_store(spark, root))


def seed_store(spark: SparkSession, root: str, store: str) -> None:
    """Copy ``root``'s users and event log into a new store folder.

    The event log is written partitioned by UTC ``event_date``; the
    quarantine table starts empty.
    """
    common.users(spark, root).write.mode("errorifexists").parquet(tables.table_path(store, tables.USERS))
    tables.write_dated(ingest_ops.with_event_date(common.events(spark, root)),
                       tables.table_path(store, tables.EVENTS), "errorifexists", "event_date", "id")


def seeded_store(spark: SparkSession, root: str) -> str:
    """A new store under ``spark.checkpoint.dir`` with ``root``'s users and event log."""
    store = common.output_folder(spark, None, "store")
    seed_store(spark, root, store)
    return store


def ingest_batches(spark: SparkSession, root: str, store: str | None = None,
                   salt: str = DEFAULT_ANONYMOUS_SALT) -> DataFrame:
    """Ingest ``root``'s envelopes into a store; returns the appended events.

    Without ``store``, a new store is made under ``spark.checkpoint.dir``
    and seeded with ``root``'s users and event log.
    """
    return ingest_ops.ingest(common.batches(spark, root), store or seeded_store(spark, root), salt)
