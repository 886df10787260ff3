"""Texts that look like numbers, JSON or encoded values but are not; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F
from eventide.sources.beacons import decode_requests
from eventide.sources.topics import json_array_valid, json_object_valid


def _column(spark, values, make):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    return [r[0] for r in df.orderBy("i").select(make(F.col("v"))).collect()]


def test_json_objects_are_strict(spark):
    given = ['{"a":1}', "{'a':1}", '{"a":"x\ny"}', '{"a":1} zz', "[1]", "", None, '{"a":{"b":[1,2]}} ']
    assert _column(spark, given, json_object_valid) == [True, False, False, False, False, False, False, True]


def test_json_objects_stand_alone(spark):
    fine = ['{"a":1}\n', '\t{"a":1}\t', '{"a":1,"a":2}', "{}", '{"x":{"x":[1]}}']
    other = ['{"a":1} {"b":2}', '{"a":1}}', '{"a":1}]', '{"a":1}] {}', '{"a":1}] ,"y":[{}', '{"a":1},{"b":2}', "null", '{"a":01}']
    assert _column(spark, fine + other, json_object_valid) == [True] * len(fine) + [False] * len(other)
    assert _column(spark, ['[{"a":1}]\n', "[]", "[1] [2]", "[1]]", '{"a":1}', "[1]}"], json_array_valid) == [True] * 2 + [False] * 4


def test_events_need_a_text_id_of_their_own(spark):
    import base64
    bodies = ['{"distinct_id":"u1","type":"track"}', '{"distinct_id":5,"x":{"distinct_id":"u2"}}', '{"distinct_id":null}',
              '{"distinct_id":"u3","a":1,"a":2}', '{"distinct_id":"u4"} {"distinct_id":"u5"}']
    rows = [(k, "p", base64.b64encode(b.encode()).decode(), None, dt.datetime(2024, 3, 1), None, None, None, None)
            for k, b in enumerate(bodies)]
    requests = spark.createDataFrame(rows, "request_id long, project string, data string, data_list string, "
                                     "received_at timestamp, remark_arg string, user_agent string, remote_addr string, "
                                     "forwarded_for string")
    events, rejects = decode_requests(requests)
    assert [r["distinct_id"] for r in events.collect()] == ["u1", "u3"]
    assert {r["request_id"] for r in rejects.collect()} == {1, 2, 4}
