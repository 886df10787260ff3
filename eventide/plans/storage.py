"""Table upkeep and export jobs bound to a folder of input tables.

These jobs write below the shared folder named by ``spark.checkpoint.dir``
(a fresh location per run) and return the stored result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventide.operators import links
from eventide.session import scratch_path, table_name
from eventide.sinks import messages, tables
from eventide.sources.tables import read_table
from eventide.streaming import upserts

LOAD_SPLIT = 1710460800
READ_KEEP_FROM = 1711065600
COPY_DAYS = (dt.date(2024, 3, 10), dt.date(2024, 3, 12))
UPSERT_SPLIT = 1710460800
UPSERT_BATCHES = 5
EXPECTED_DAYS = (dt.date(2024, 2, 25), dt.date(2024, 4, 5))
HIT_COLUMNS = ["hit_id", "kind", "short_url", "ip", "created_at", "result", "cost_time"]


def load_table(spark: SparkSession, base: str):
    """Create a table partitioned by kind, append later hits, then overwrite the ``read`` partition."""
    hits = read_table(spark, base, "link_hits")
    name, path = table_name("link_hits"), scratch_path(spark, "link_hits")
    tables.create_table(hits.where(F.col("created_at") < LOAD_SPLIT), name, path, ["kind"])
    tables.append(hits.where(F.col("created_at") >= LOAD_SPLIT), name)
    recent_reads = hits.where((F.col("kind") == "read") & (F.col("created_at") >= READ_KEEP_FROM))
    tables.overwrite_partition(recent_reads, name, {"kind": "read"})
    return spark.table(name).select(*HIT_COLUMNS)


def copy_table(spark: SparkSession, base: str):
    """Copy four columns into a day-partitioned table, then re-copy three days by dynamic overwrite."""
    ev = read_table(spark, base, "tracked_events").select(
        "project", "distinct_id", "event", "created_at", F.date_format("date", "yyyy-MM-dd").alias("ds"))
    name, path = table_name("events_by_day"), scratch_path(spark, "events_by_day")
    tables.create_table(ev, name, path, ["ds"])
    lo, hi = (d.isoformat() for d in COPY_DAYS)
    tables.overwrite_partitions_present(ev.where((F.col("ds") >= lo) & (F.col("ds") <= hi)), name)
    return spark.table(name).select("project", "distinct_id", "event", "created_at", "ds")


def upsert_sink(spark: SparkSession, base: str):
    """Keyed merge of opt-out commands: a starting table, then day batches streamed in and merged."""
    cmds = read_table(spark, base, "blacklist_commands").select(
        "project", "key", "type_id", "command_id", "status", "reason_id", "owner", "created_at")
    root = scratch_path(spark, "upsert")
    initial = cmds.where(F.col("created_at") < UPSERT_SPLIT)
    later = cmds.where(F.col("created_at") >= UPSERT_SPLIT)
    # Updates arrive as one folder of files per batch of days.
    day = F.floor((F.col("created_at") - UPSERT_SPLIT) / 86_400)
    span = later.agg(F.max(day).alias("m")).collect()[0][0]
    per_batch = max(1, -(-((span or 0) + 1) // UPSERT_BATCHES))
    staged = later.withColumn("batch", F.floor(day / per_batch).cast("int"))
    staged.write.partitionBy("batch").parquet(root + "/incoming")
    keyed = upserts.KeyedTable(root + "/table", ["project", "key", "type_id"], ["created_at", "command_id"])
    keyed.merge(initial, batch_id=-1)
    for b in range(UPSERT_BATCHES):
        batch = spark.read.parquet(root + "/incoming").where(F.col("batch") == b).drop("batch")
        keyed.merge(batch, batch_id=b)
    return keyed.read(spark)


def _link_counts(spark, base):
    return links.link_stats(read_table(spark, base, "short_links"), read_table(spark, base, "link_hits"))


def write_topic(spark: SparkSession, base: str):
    """Per-link visit and read counts published as JSON messages keyed by the short link, then read back."""
    path = scratch_path(spark, "topic")
    msgs = messages.to_messages(_link_counts(spark, base), "short_url", ["short_url", "visits", "reads"])
    messages.write_topic(msgs, path)
    back = messages.read_topic_files(spark, path)
    return back.select("key", F.from_json("value", "short_url string, visits bigint, reads bigint").alias("v")) \
        .select("key", "v.*")


def to_index_documents(spark: SparkSession, base: str):
    """One bulk-load document per short link, without ids, read back from the files."""
    fields = ["link_id", "project", "short_url", "long_url", "expired_at", "created_at"]
    path = scratch_path(spark, "index")
    messages.write_index_bulk(read_table(spark, base, "short_links"), path, "short_links", fields)
    return messages.read_index_bulk(spark, path, "link_id bigint, project string, short_url string, "
                                                 "long_url string, expired_at bigint, created_at bigint")


def rows_to_cells(spark: SparkSession, base: str):
    return messages.rows_to_cells(_link_counts(spark, base), "short_url", "stats", ["visits", "reads"])


def missing_partitions(spark: SparkSession, base: str):
    return tables.missing_partitions(read_table(spark, base, "tracked_events"), "date", *EXPECTED_DAYS)


def export_csv(spark: SparkSession, base: str):
    """Outbound messages exported as delimited text with a null token, then read back as text."""
    msgs = read_table(spark, base, "outbound_messages")
    path = scratch_path(spark, "export")
    tables.export_csv(msgs, path)
    return tables.read_exported_csv(spark, path, msgs.columns)


MISSING_PARTITIONS_SQL = """
SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-02-25', DATE '2024-04-06', INTERVAL 1 DAY) r(d)
WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT date FROM tracked_events WHERE date IS NOT NULL)
"""

LOAD_TABLE_SQL = """
SELECT hit_id, kind, short_url, ip, created_at, result, cost_time FROM link_hits
WHERE kind <> 'read' OR created_at >= 1711065600
"""

COPY_TABLE_SQL = """
SELECT project, distinct_id, event, created_at, strftime(date, '%Y-%m-%d') AS ds FROM tracked_events
"""

UPSERT_SINK_SQL = """
SELECT project, key, type_id, arg_max(command_id, (created_at, command_id)) AS command_id,
       arg_max(status, (created_at, command_id)) AS status, arg_max(reason_id, (created_at, command_id)) AS reason_id,
       arg_max_null(owner, (created_at, command_id)) AS owner, max(created_at) AS created_at
FROM blacklist_commands GROUP BY ALL
"""

ROWS_TO_CELLS_SQL = """
WITH c AS (
  SELECT s.short_url, count(h.hit_id) FILTER (h.kind = 'visit') AS visits, count(h.hit_id) FILTER (h.kind = 'read') AS reads
  FROM (SELECT DISTINCT short_url FROM short_links) s LEFT JOIN link_hits h USING (short_url) GROUP BY ALL
)
SELECT short_url AS row_key, 'stats' AS family, 'visits' AS qualifier, CAST(visits AS VARCHAR) AS value FROM c
UNION ALL
SELECT short_url, 'stats', 'reads', CAST(reads AS VARCHAR) FROM c
"""

WRITE_TOPIC_SQL = """
SELECT s.short_url AS key, s.short_url, count(h.hit_id) FILTER (h.kind = 'visit') AS visits,
       count(h.hit_id) FILTER (h.kind = 'read') AS reads
FROM (SELECT DISTINCT short_url FROM short_links) s LEFT JOIN link_hits h USING (short_url) GROUP BY ALL
"""

TO_INDEX_DOCUMENTS_SQL = """
SELECT link_id, project, short_url, long_url, expired_at, created_at FROM short_links
"""

EXPORT_CSV_SQL = """
SELECT CAST(message_id AS VARCHAR) AS message_id, coalesce(regexp_replace(project, '[\\t\\r\\n]', ' ', 'g'), 'NULL') AS project,
       coalesce(CAST(noti_group_id AS VARCHAR), 'NULL') AS noti_group_id, coalesce(regexp_replace(distinct_id, '[\\t\\r\\n]', ' ', 'g'), 'NULL') AS distinct_id,
       coalesce(regexp_replace(key, '[\\t\\r\\n]', ' ', 'g'), 'NULL') AS key, coalesce(CAST(type AS VARCHAR), 'NULL') AS type,
       coalesce(CAST(level AS VARCHAR), 'NULL') AS level, coalesce(CAST(status AS VARCHAR), 'NULL') AS status,
       coalesce(regexp_replace(content, '[\\t\\r\\n]', ' ', 'g'), 'NULL') AS content,
       coalesce(CAST(send_at AS VARCHAR), 'NULL') AS send_at, coalesce(CAST(created_at AS VARCHAR), 'NULL') AS created_at
FROM outbound_messages
"""


def export_workbooks(spark: SparkSession, base: str):
    """One typed workbook of outbound messages per project; the manifest of files written."""
    from eventide.sinks.workbooks import export_workbooks as write_workbooks
    msgs = read_table(spark, base, "outbound_messages")
    return write_workbooks(msgs, "project", scratch_path(spark, "workbooks"), order=["message_id"])
