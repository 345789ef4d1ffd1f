"""Audit jobs over the stored tables of a folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import audits as ops
from ..sources import tables


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, root, name) for name in names}


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a NOT NULL, length or allowed-value rule."""
    frames = _tables(spark, root, {r.table for r in ops.TABLE_RULES})
    return ops.audit_all_columns(frames)


def audit_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated primary keys and unique values."""
    frames = _tables(spark, root, {t for t, _ in ops.UNIQUE_KEYS})
    return ops.audit_all_unique_keys(frames)


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Events whose user is missing and mapping rows whose category is missing."""
    t = _tables(spark, root, [tables.EVENTS, tables.USERS, tables.CATEGORY_MAPPING, tables.CATEGORIES])
    checks = [
        ops.audit_foreign_key("events_to_users", t[tables.EVENTS], "user_id", t[tables.USERS], "id"),
        ops.audit_foreign_key("mapping_to_categories", t[tables.CATEGORY_MAPPING], "category_id",
                              t[tables.CATEGORIES], "id"),
    ]
    return reduce(DataFrame.unionByName, checks)
