"""Customer activity maintained from a stream of changes, touching only what each batch changes.

Two stream queries follow each other.  The first knows the last change of every
source row and turns a new one into signed rows: -1 for what the row said
before, +1 for what it says now.  The second adds these up per customer, with a
count per kind and day, so that distinct days can go down again, and stores the
metrics of the customers that changed.

Both keep their state in Spark's state store, and both outputs are idempotent
per batch, so a restart counts nothing twice.  Large tables should set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which
keeps state on disk.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.operators import cdc
from eventide.session import ship_package
from eventide.sources.changelog import canal_rows

# What counts of each table's rows: a kind and a detail of it.
COUNTED = {"interactive_events": ("event_key", "record_date"), "activity_records": ("status", "attribute")}
SIGNED_SCHEMA = "cust_id string, table_name string, kind string, detail string, n long"
SIGNED_COLUMNS = ["cust_id", "table_name", "kind", "detail", "n"]
ROW_STATE = "seq long, row_index int, live boolean, cust_id string, kind string, detail string"
METRICS = cdc.ACTIVITY_COLUMNS[1:]


def counted_changes(messages: DataFrame) -> DataFrame:
    """Changes of the counted tables as ``table_name, key, seq, row_index, live, cust_id, kind, detail``."""
    changes = cdc.keyed(canal_rows(messages).where(F.col("table_name").isin(*COUNTED)))
    by_table = lambda place: F.coalesce(*[F.when(F.col("table_name") == t, F.col("after")[c[place]]) for t, c in COUNTED.items()])
    return changes.select("table_name", "key", F.coalesce("seq", F.lit(-(2 ** 63))).alias("seq"), "row_index",
                          (F.col("op") != "delete").alias("live"), F.col("after")["cust_id"].alias("cust_id"),
                          by_table(0).alias("kind"), by_table(1).alias("detail"))


def _sign(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    before = last = tuple(state.get) if state.exists else (None, None, False, None, None, None)
    for batch in batches:
        for row in batch[["seq", "row_index", "live", "cust_id", "kind", "detail"]].itertuples(index=False, name=None):
            if last[0] is None or row[:2] > last[:2]:
                last = row
    if last is before:
        return
    state.update((int(last[0]), int(last[1]), bool(last[2]), *last[3:]))
    signed = [(row[3], key[0], *row[4:], n) for row, n in ((before, -1), (last, 1)) if row[2]]
    if len(signed) == 1 or signed and signed[0][:4] != signed[1][:4]:
        yield pd.DataFrame(signed, columns=SIGNED_COLUMNS)


def metrics_of(counts: dict[tuple, int]) -> dict[str, int]:
    """The activity metrics from the number of live rows per table, kind and detail."""
    events = [(kind, day, n) for (table, kind, day), n in counts.items() if table == "interactive_events"]
    tasks = [(status, kind, n) for (table, status, kind), n in counts.items() if table == "activity_records"]
    found = {name: sum(n for kind, _, n in events if kind == k) for k, name in cdc.EVENT_COUNTS}
    found |= {name: len({day for kind, day, _ in events if kind == k and day is not None}) for k, name in cdc.EVENT_DAYS}
    found |= {name: sum(n for status, kind, n in tasks if kind == k and status in ("2", "3")) for k, name in cdc.TASK_COUNTS}
    return found | {"done_cnt": sum(n for status, _, n in tasks if status in ("1", "2")), "events": sum(n for *_, n in events)}


def _add_up(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    counts = Counter({tuple(k): n for *k, n in json.loads(state.get[0])}) if state.exists else Counter()
    for batch in batches:
        added = batch.groupby(["table_name", "kind", "detail"], dropna=False)["n"].sum()
        for row, n in added.items():
            counts[tuple(None if pd.isna(v) else v for v in row)] += int(n)
    counts = {row: n for row, n in counts.items() if n}
    state.update((json.dumps([[*row, n] for row, n in counts.items()]),))
    yield pd.DataFrame([{"cust_id": key[0], **metrics_of(counts)}])


class MaintainedActivity:
    """Activity metrics equal to ``cdc.customer_activity`` of the changes seen so far, stored below ``root``.

    The state is cut into ``partitions``, by default one per core.  Each takes a
    task in every batch, however few rows changed, and their number stays as it
    was when the queries first started.
    """

    def __init__(self, root: str, partitions: int | None = None):
        self.root = root.rstrip("/")
        self.partitions = partitions

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this table's number of state partitions; a query keeps the settings it started with."""
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(self.partitions or spark.sparkContext.defaultParallelism))
        try:
            return writer.start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)

    def sign(self, messages: DataFrame, **trigger) -> StreamingQuery:
        """Start the first query over a stream of change messages."""
        ship_package(messages.sparkSession)
        signed = counted_changes(messages).groupBy("table_name", "key").applyInPandasWithState(
            _sign, SIGNED_SCHEMA, ROW_STATE, "append", GroupStateTimeout.NoTimeout)
        return self._start(messages.sparkSession, signed.writeStream.format("parquet").option("path", f"{self.root}/signed")
                           .option("checkpointLocation", f"{self.root}/checkpoints/signed").trigger(**trigger))

    def add_up(self, spark: SparkSession, **trigger) -> StreamingQuery:
        """Start the second query over what the first has stored."""
        ship_package(spark)
        schema = "cust_id string, " + ", ".join(f"{name} long" for name in [*METRICS, "events"])
        changed = (spark.readStream.schema(SIGNED_SCHEMA).parquet(f"{self.root}/signed").groupBy("cust_id")
                   .applyInPandasWithState(_add_up, schema, "counts string", "update", GroupStateTimeout.NoTimeout))
        store = lambda rows, batch: rows.write.mode("overwrite").parquet(f"{self.root}/changed/batch={batch}")
        return self._start(spark, changed.writeStream.outputMode("update").foreachBatch(store)
                           .option("checkpointLocation", f"{self.root}/checkpoints/changed").trigger(**trigger))

    def catch_up(self, messages: DataFrame) -> None:
        """Take in all messages that the stream has by now."""
        self.sign(messages, availableNow=True).awaitTermination()
        self.add_up(messages.sparkSession, availableNow=True).awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per customer with live interactions: the metrics stored last."""
        rows = spark.read.parquet(f"{self.root}/changed")
        last = rows.groupBy("cust_id").agg(F.max_by(F.struct("events", *METRICS), "batch").alias("last"))
        return last.where("last.events > 0").select("cust_id", *[f"last.{name}" for name in METRICS])
