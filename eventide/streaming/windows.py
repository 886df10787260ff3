"""Streaming forms of the windowed traffic jobs.

The watermark has no delay: a window closes once an event at or after its end
has been seen, and Spark drops a late record from windows already closed,
which is the batch rule of ``operators.traffic.hot_items``.  Spark advances
the watermark between micro-batches, so the two agree when each micro-batch
holds the records of one arrival step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import top_n
from eventide.sources.topics import behavior_records


def hot_items_counts(records: DataFrame, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Closed sliding windows with their per-item view counts (append mode)."""
    views = behavior_records(records).where(F.col("behavior") == "pv")
    return (views.withWatermark("event_time", "0 seconds")
            .groupBy(F.window("event_time", size, slide).alias("w"), "item_id")
            .agg(F.count(F.lit(1)).alias("view_count")))


def rank_closed_windows(counts: DataFrame, n: int = 5) -> DataFrame:
    ranked = top_n(counts, ["w"], [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rank",
                         "item_id", "view_count")


def hot_items_stream(records: DataFrame, out_root: str, checkpoint: str, n: int = 5, available_now: bool = True):
    """Append each micro-batch's closed windows, ranked, to ``out_root/batch=<id>`` (idempotent on replay)."""
    def sink(df: DataFrame, batch_id: int) -> None:
        rank_closed_windows(df, n).write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")

    writer = (hot_items_counts(records).writeStream.outputMode("append").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def unique_visitors_stream(records: DataFrame, out_root: str, checkpoint: str, size: str = "1 hour",
                           available_now: bool = True):
    """Hourly distinct ``pv`` users: first (window, user) pairs, then a count per closed window."""
    views = behavior_records(records).where(F.col("behavior") == "pv").withWatermark("event_time", "0 seconds")
    firsts = (views.groupBy(F.window("event_time", size).alias("w"), "user_id").agg(F.count(F.lit(1)).alias("n")))
    counts = (firsts.groupBy("w").agg(F.count(F.lit(1)).alias("visitors"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "visitors"))
    writer = (counts.writeStream.outputMode("append").format("parquet").option("path", out_root)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
