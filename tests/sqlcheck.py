"""Compare a Spark query with its DuckDB statement over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, float_tolerance: float = 1e-9):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for a, b in zip(s, d):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tolerance * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
