"""Store layout and the JDBC split predicates (no database is started)."""

import tempfile

from dwell.sources import jdbc, tables


def test_init_tables_creates_missing_tables_once(spark):
    root = tempfile.mkdtemp(prefix="dwell-init-")
    created = tables.init_tables(spark, root)
    assert set(created) == set(tables.SCHEMAS)
    assert tables.init_tables(spark, root) == []
    for name, schema in tables.SCHEMAS.items():
        frame = spark.read.schema(schema).parquet(tables.table_path(root, name))
        assert frame.count() == 0
        assert [f.name for f in schema.fields] == frame.columns[: len(schema.fields)]


def test_uuid_split_predicates_cover_each_value_once(spark):
    values = ["0a", "F1", "9z", None, "-x", "", "e0"]
    df = spark.createDataFrame([(v,) for v in values], "id string")
    df.createOrReplaceTempView("split_check")
    hits = {v: 0 for v in values}
    for predicate in jdbc.uuid_split_predicates("id"):
        for row in spark.sql(f"SELECT id FROM split_check WHERE {predicate}").collect():
            hits[row.id] += 1
    assert all(n == 1 for n in hits.values()), hits
