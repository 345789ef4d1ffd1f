"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.summary import daily_domain_summary
from ..session import scratch_folder
from ..sources import tables


def events(spark: SparkSession, root: str) -> DataFrame:
    """The stored event log of ``root``."""
    return tables.read_table(spark, root, tables.EVENTS)


def batches(spark: SparkSession, root: str) -> DataFrame:
    """The upload envelopes of ``root``."""
    return tables.read_table(spark, root, tables.BATCHES)


def users(spark: SparkSession, root: str) -> DataFrame:
    """The user accounts of ``root``."""
    return tables.read_table(spark, root, tables.USERS)


def mapping(spark: SparkSession, root: str) -> DataFrame:
    """The domain to category lookup of ``root``."""
    return tables.read_table(spark, root, tables.CATEGORY_MAPPING)


def categories(spark: SparkSession, root: str) -> DataFrame:
    """The category names of ``root``."""
    return tables.read_table(spark, root, tables.CATEGORIES)


def summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily domain summary of the stored event log of ``root``."""
    return daily_domain_summary(events(spark, root))


def output_folder(spark: SparkSession, out: str | None, purpose: str) -> str:
    """``out`` when given, else a new folder under ``spark.checkpoint.dir``."""
    return out if out else scratch_folder(spark, purpose)
