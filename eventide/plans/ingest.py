"""Request-log ingest bound to a folder of input tables."""

from __future__ import annotations

import re

from eventide.session import scratch_path
from eventide.sources.beacons import decode_requests
from eventide.sources.tables import read_table
from eventide.streaming import topics

USER_TOPICS = re.compile("(user|named)_[a-z]+")


def ingest_beacons(spark, base):
    events, _rejects = decode_requests(read_table(spark, base, "beacon_requests"))
    return events


def ingest_rejects(spark, base):
    """Requests and events set aside by ``ingest_beacons``, with the reason."""
    _events, rejects = decode_requests(read_table(spark, base, "beacon_requests"))
    return rejects


def read_topic(spark, base):
    """Every record of the user topics, from the first on, read as a stream and stored."""
    records, folder = topics.read_topic(spark, f"{base}/topic_records.parquet", USER_TOPICS), scratch_path(spark, "topics")
    topics.keep_records(records, f"{folder}/records", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema(topics.RECORD_SCHEMA).parquet(f"{folder}/records")


READ_TOPIC_SQL = """
SELECT topic, kafka_partition, kafka_offset, arrival_ts, record_key, value
FROM topic_records WHERE regexp_full_match(topic, '(user|named)_[a-z]+')
"""
