import pytest
from pyspark.sql import functions as F

from eventide.plans import storage as plans
from eventide.streaming.upserts import KeyedTable
from tests.compare import assert_same

CASES = [
    (plans.load_table, plans.LOAD_TABLE_SQL),
    (plans.copy_table, plans.COPY_TABLE_SQL),
    (plans.upsert_sink, plans.UPSERT_SINK_SQL),
    (plans.write_topic, plans.WRITE_TOPIC_SQL),
    (plans.to_index_documents, plans.TO_INDEX_DOCUMENTS_SQL),
    (plans.rows_to_cells, plans.ROWS_TO_CELLS_SQL),
    (plans.missing_partitions, plans.MISSING_PARTITIONS_SQL),
    (plans.export_csv, plans.EXPORT_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sql, sf)


def test_keyed_table_replay_changes_nothing(spark, tmp_path):
    t = KeyedTable(str(tmp_path / "t"), ["k"], ["ts"])
    a = spark.createDataFrame([("x", 1, "a"), ("y", 1, "b")], "k string, ts long, v string")
    b = spark.createDataFrame([("x", 2, "c"), ("z", 1, "d")], "k string, ts long, v string")
    assert t.merge(a, 0) and t.merge(b, 1)
    assert not t.merge(a, 0)  # replay of an older batch is skipped
    got = sorted(tuple(r) for r in t.read(spark).collect())
    assert got == [("x", 2, "c"), ("y", 1, "b"), ("z", 1, "d")]


def test_upsert_stream_resumes_from_checkpoint(spark, tmp_path):
    src = tmp_path / "src"
    schema = "k string, ts long, v string"
    spark.createDataFrame([("x", 1, "a")], schema).write.parquet(str(src / "f1"))
    t = KeyedTable(str(tmp_path / "t"), ["k"], ["ts"])
    from eventide.streaming.upserts import upsert_stream
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(src))
    upsert_stream(stream, t, str(tmp_path / "ck")).awaitTermination()
    spark.createDataFrame([("x", 2, "b")], schema).write.parquet(str(src / "f2"))
    upsert_stream(stream, t, str(tmp_path / "ck")).awaitTermination()
    assert [tuple(r) for r in t.read(spark).collect()] == [("x", 2, "b")]
    assert t.latest_version(spark) == 2
