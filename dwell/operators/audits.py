"""Audits of the stored tables against their declared constraints.

Parquet enforces no NOT NULL, length, CHECK, primary key, unique or
foreign key constraint, so these jobs list the rows that break them.
Each audit reads a table once; foreign keys are checked after the child
side is aggregated to one row per key, so skewed keys cost nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


@dataclass(frozen=True)
class ColumnRules:
    """Declared constraints of one table."""

    table: str
    not_null: tuple[str, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    allowed_values: tuple[tuple[str, tuple[str, ...]], ...] = ()


# Declared constraints of the stored tables.
TABLE_RULES = (
    ColumnRules("users", not_null=("id", "created_at"),
                max_length=(("email", 255), ("password", 255))),
    ColumnRules("domain_categories", not_null=("id", "name"), max_length=(("name", 50),)),
    ColumnRules("domain_category_mapping", not_null=("domain", "category_id"),
                max_length=(("domain", 255),)),
    ColumnRules("attention_events", not_null=("id", "user_id", "domain", "event_type", "timestamp"),
                max_length=(("domain", 255),),
                allowed_values=(("event_type", ("active", "inactive")),)),
)

# Primary keys and unique columns of the stored tables.
UNIQUE_KEYS = (
    ("users", "id"),
    ("users", "email"),
    ("domain_categories", "id"),
    ("domain_categories", "name"),
    ("domain_category_mapping", "domain"),
    ("attention_events", "id"),
)


def audit_columns(table: DataFrame, rules: ColumnRules) -> DataFrame:
    """One row per input row and broken rule: ``table_name, row_key, column_name, rule``."""
    def broken(column: str, rule: str, condition):
        return F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))

    checks = [broken(c, "not_null", F.col(c).isNull()) for c in rules.not_null]
    checks += [broken(c, "max_length", F.length(F.col(c)) > n) for c, n in rules.max_length]
    checks += [broken(c, "allowed_values", ~F.col(c).isin(*values)) for c, values in rules.allowed_values]
    key = table.columns[0]
    return table.select(
        F.lit(rules.table).alias("table_name"),
        F.col(key).cast("string").alias("row_key"),
        F.explode(F.array_compact(F.array(*checks))).alias("broken"),
    ).select("table_name", "row_key", "broken.column_name", "broken.rule")


def audit_all_columns(tables: dict[str, DataFrame], rules=TABLE_RULES) -> DataFrame:
    return reduce(DataFrame.unionByName, [audit_columns(tables[r.table], r) for r in rules])


def audit_foreign_key(relation: str, child: DataFrame, child_key: str,
                      parent: DataFrame, parent_key: str) -> DataFrame:
    """Child key values with no equal parent value, compared as text."""
    counts = (
        child.select(F.col(child_key).cast("string").alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_key).cast("string").alias("value")).where(F.col("value").isNotNull())
    return counts.join(parents, "value", "left_anti").select(
        F.lit(relation).alias("relation"), "value", "child_rows"
    )


def audit_unique_key(table_name: str, table: DataFrame, column: str) -> DataFrame:
    """Values held by two or more rows; NULLs never collide.

    Nearly all values are unique.  They are sorted out first, so that a count
    per value need not be held in memory, and only the others become text.
    """
    return (
        table.select(F.col(column).alias("value"))
        .where(F.col("value").isNotNull())
        .withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("value")))
        .where("held > 1")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                F.col("value").cast("string").alias("value"), "rows")
    )


def audit_all_unique_keys(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    return reduce(DataFrame.unionByName, [audit_unique_key(t, tables[t], c) for t, c in keys])


# SQL cross-checks (DuckDB).
def _audit_columns_sql(rules=TABLE_RULES) -> str:
    parts = []
    for r in rules:
        key = {"users": "id", "domain_categories": "id", "domain_category_mapping": "domain",
               "attention_events": "id"}[r.table]
        checks = [(c, "not_null", f"{c} IS NULL") for c in r.not_null]
        checks += [(c, "max_length", f"length({c}) > {n}") for c, n in r.max_length]
        checks += [
            (c, "allowed_values", f"{c} NOT IN ({', '.join(repr(v) for v in values)})")
            for c, values in r.allowed_values
        ]
        for column, rule, cond in checks:
            parts.append(
                f"SELECT '{r.table}' AS table_name, CAST({key} AS VARCHAR) AS row_key, "
                f"'{column}' AS column_name, '{rule}' AS rule FROM {r.table} WHERE {cond}"
            )
    return "\nUNION ALL\n".join(parts)


AUDIT_COLUMNS_SQL = _audit_columns_sql()

AUDIT_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_KEYS
)

AUDIT_FOREIGN_KEYS_SQL = """
SELECT 'events_to_users' AS relation, user_id AS value, count(*) AS child_rows
FROM attention_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'mapping_to_categories', CAST(category_id AS VARCHAR), count(*)
FROM domain_category_mapping
WHERE category_id IS NOT NULL
  AND CAST(category_id AS VARCHAR) NOT IN (SELECT CAST(id AS VARCHAR) FROM domain_categories WHERE id IS NOT NULL)
GROUP BY category_id
"""
