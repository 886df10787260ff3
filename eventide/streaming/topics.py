"""Records of broker topics as a stream that can resume.

A stream reads either a broker or an archive of its records: Parquet files
with ``topic, kafka_partition, kafka_offset, arrival_ts, record_key, value``
that only ever gains files.  Spark's checkpoint says which files or offsets are
done, so a restarted stream neither loses nor repeats a record.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.streaming.upserts import committed_versions

RECORD_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, arrival_ts timestamp, "
                 "record_key string, value string")
RECORD_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "arrival_ts", "record_key", "value"]

Topics = str | Sequence[str] | re.Pattern
# First offset to read per topic and partition; others are read from their first record.
Offsets = dict[str, dict[int, int]]


def _chosen(topics: Topics) -> Column:
    if isinstance(topics, re.Pattern):
        return F.col("topic").rlike(rf"\A(?:{topics.pattern})\z")
    return F.col("topic").isin([topics] if isinstance(topics, str) else list(topics))


def next_offsets(records: DataFrame) -> Offsets:
    """For each topic and partition the offset after its last record."""
    found: Offsets = {}
    for topic, partition, last in records.groupBy("topic", "kafka_partition").agg(F.max("kafka_offset")).collect():
        found.setdefault(topic, {})[partition] = last + 1
    return found


def _from(start: Offsets) -> Column:
    """Whether a record lies at or after the start of its partition."""
    first = {f"{partition}:{topic}": offset for topic, parts in start.items() for partition, offset in parts.items()}
    if not first:
        return F.lit(True)
    known = F.create_map(*[F.lit(x) for pair in first.items() for x in pair])
    begins = F.try_element_at(known, F.concat_ws(":", "kafka_partition", "topic"))
    return begins.isNull() | (F.col("kafka_offset") >= begins)


def _remembered(spark: SparkSession, archive: str, topics: Topics, position: str) -> Offsets:
    """The end of the archive when the stream first began, kept in the folder ``position``."""
    if not committed_versions(spark, position):
        archived = spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(archive)
        ends = next_offsets(archived.where(_chosen(topics)))
        rows = [(t, p, o) for t, parts in ends.items() for p, o in parts.items()]
        (spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint").coalesce(1)
         .write.mode("overwrite").parquet(f"{position}/v_0"))
    found: Offsets = {}
    for topic, partition, offset in spark.read.parquet(f"{position}/v_0").collect():
        found.setdefault(topic, {})[partition] = offset
    return found


def read_topic(spark: SparkSession, archive: str, topics: Topics, start: str | Offsets = "earliest",
               position: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the archived records of some topics, unchanged.

    ``topics`` is a name, a list of names, or a compiled pattern that must
    match the whole name; topics that appear later count too.  ``start`` is
    ``earliest``, ``latest`` or the first offset per topic and partition.
    ``latest`` leaves out what the archive held when the stream first began;
    the folder ``position`` remembers where that was, so keep it as long as the
    stream's checkpoint.
    """
    if start == "latest":
        if position is None:
            raise ValueError("a stream from the latest records needs a folder that remembers its start")
        start = _remembered(spark, archive, topics, position)
    elif start == "earliest":
        start = {}
    elif isinstance(start, str):
        raise ValueError(f"unknown start {start!r}: earliest, latest or offsets")
    reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(archive).where(_chosen(topics) & _from(start)).select(RECORD_COLUMNS)


def broker_options(servers: str, topics: Topics, start: str | Offsets = "earliest") -> dict[str, str]:
    """Options of Spark's broker source for the same choice of topics and start."""
    if isinstance(topics, re.Pattern):
        chosen = {"subscribePattern": topics.pattern}
    else:
        chosen = {"subscribe": topics if isinstance(topics, str) else ",".join(topics)}
    begins = start if isinstance(start, str) else json.dumps({t: {str(p): o for p, o in v.items()} for t, v in start.items()})
    return {"kafka.bootstrap.servers": servers, "startingOffsets": begins, **chosen}


def read_broker(spark: SparkSession, servers: str, topics: Topics, start: str | Offsets = "earliest") -> DataFrame:
    """The same stream straight from a broker, by Spark's own connector, which must be on the class path.

    The connector keeps the offsets it began at in the checkpoint, ``latest``
    included.  Given offsets must name every partition of their topics.
    """
    records = spark.readStream.format("kafka").options(**broker_options(servers, topics, start)).load()
    return records.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("arrival_ts"), F.col("key").cast("string").alias("record_key"),
                          F.col("value").cast("string").alias("value"))


def keep_records(records: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Store what the stream holds by now; a later call with the same folders stores only what is new."""
    return (records.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
