"""Streams of topic records over an archive that grows between runs; all records are made up."""

import datetime as dt
import re

import pytest

from eventide.plans import ingest
from eventide.streaming import topics
from tests.compare import assert_same


def _land(spark, folder, name, first, last):
    rows = [(t, p, o, dt.datetime(2024, 3, 1), None if o % 2 else "k", f"{t}/{p}/{o}")
            for t in ("user_log", "named_log", "user_log2", "User_log", "other") for p in (0, 1) for o in range(first, last)]
    spark.createDataFrame(rows, topics.RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _read(spark, tmp_path, **how):
    records = topics.read_topic(spark, str(tmp_path / "archive"), files_per_batch=1, **how)
    topics.keep_records(records, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    return sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect())


def _values(names, offsets):
    return sorted(f"{t}/{p}/{o}" for t in names for p in (0, 1) for o in offsets)


@pytest.mark.parametrize("chosen,names", [
    ("user_log", ["user_log"]), (["named_log", "other"], ["named_log", "other"]),
    (re.compile("(user|named)_[a-z]+"), ["user_log", "named_log"]), (re.compile("user_log|x"), ["user_log"])])
def test_resumed_stream_has_every_record_once(spark, tmp_path, chosen, names):
    _land(spark, tmp_path / "archive", "a", 0, 3)
    _land(spark, tmp_path / "archive", "b", 3, 5)
    assert _read(spark, tmp_path, topics=chosen) == _values(names, range(5))
    _land(spark, tmp_path / "archive", "c", 5, 7)
    assert _read(spark, tmp_path, topics=chosen) == _values(names, range(7))
    assert _read(spark, tmp_path, topics=chosen) == _values(names, range(7))


def test_latest_keeps_its_first_start(spark, tmp_path):
    how = dict(topics="user_log", start="latest", position=str(tmp_path / "position"))
    _land(spark, tmp_path / "archive", "a", 0, 3)
    assert _read(spark, tmp_path, **how) == []
    _land(spark, tmp_path / "archive", "b", 3, 5)
    _land(spark, tmp_path / "archive", "c", 5, 6)
    assert _read(spark, tmp_path, **how) == _values(["user_log"], [3, 4, 5])


def test_given_offsets(spark, tmp_path):
    _land(spark, tmp_path / "archive", "a", 0, 4)
    found = _read(spark, tmp_path, topics=["user_log", "other"], start={"user_log": {0: 3, 1: 9}})
    assert found == sorted(["user_log/0/3", *_values(["other"], range(4))])
    with pytest.raises(ValueError):
        topics.read_topic(spark, str(tmp_path / "archive"), "other", start="newest")


def test_options_for_a_broker():
    assert topics.broker_options("b:1", re.compile("a.*"), {"a1": {0: 5}}) == {
        "kafka.bootstrap.servers": "b:1", "subscribePattern": "a.*", "startingOffsets": '{"a1": {"0": 5}}'}
    assert topics.broker_options("b:1", ["x", "y"], "latest")["subscribe"] == "x,y"


def test_stored_topics_against_sql(spark, sf):
    assert_same(ingest.read_topic(spark, sf), ingest.READ_TOPIC_SQL, sf)
