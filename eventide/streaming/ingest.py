"""Streaming ingest of logged tracking requests into a date-partitioned fact table.

Each micro-batch is decoded and written under its own batch folder with
overwrite, so a batch replayed after a restart rewrites the same files instead
of appending them twice; the checkpoint records which batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.beacons import decode_requests


def write_batch(requests: DataFrame, batch_id: int, fact_root: str, quarantine_root: str) -> None:
    events, rejects = decode_requests(requests)
    events.write.mode("overwrite").partitionBy("date").parquet(f"{fact_root}/batch={batch_id}")
    rejects.write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")


def ingest_stream(requests: DataFrame, fact_root: str, quarantine_root: str, checkpoint: str,
                  available_now: bool = True):
    """Start the ingest query over a stream of request rows."""
    writer = (requests.writeStream
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, fact_root, quarantine_root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_facts(spark: SparkSession, fact_root: str) -> DataFrame:
    """The fact table: all batch folders, partitioned by batch and date."""
    return spark.read.parquet(fact_root).drop("batch")
