from pyspark.sql import functions as F

from eventide.operators import messaging
from eventide.plans import messaging as mplans
from eventide.plans import storage
from eventide.sinks import tables
from eventide.sources.tables import read_table
from eventide.sources.topics import app_starts


def test_audit_and_outbox_split_every_message(spark, sf, tmp_path):
    msgs = read_table(spark, sf, "outbound_messages")
    checked = mplans.suppress_messages(spark, sf)
    tables.route_messages(checked, msgs, str(tmp_path / "audit"), str(tmp_path / "outbox"))
    audit, outbox = spark.read.parquet(str(tmp_path / "audit")), spark.read.parquet(str(tmp_path / "outbox"))
    assert audit.count() + outbox.count() == msgs.count()
    assert audit.where(~F.col("blocked")).count() == 0


def test_snapshot_history_is_partitioned(spark, sf, tmp_path):
    snap = messaging.snapshot_cohort(read_table(spark, sf, "cohort_members"))
    tables.append_snapshot(snap, str(tmp_path / "history"))
    parts = list((tmp_path / "history").glob("group_id=*/group_list_id=*"))
    assert parts and spark.read.parquet(str(tmp_path / "history")).count() == snap.count()


def test_readiness_follows_missing_partitions(spark, sf):
    assert not tables.partitions_ready(storage.missing_partitions(spark, sf))


def test_read_partition_reads_only_that_partition(spark, sf, tmp_path):
    path = str(tmp_path / "events")
    tables.store_partitioned(read_table(spark, sf, "tracked_events"), path, ["date"])
    df = tables.read_partition(spark, path, {"date": "2024-03-15"}, ["distinct_id"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2024-03-15" in plan
    assert df.count() == read_table(spark, sf, "tracked_events").where("date = '2024-03-15'").count()
