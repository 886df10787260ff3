"""Hot pages on a stream: windows updated as late lines arrive, expired lines sent aside.

Each micro-batch (lines in ``line_id`` order, batches in arrival order):

1. every parsed line gets its watermark: the greatest event time of all
   earlier lines (earlier batches' maximum, kept with the state, and earlier
   lines of this batch) minus the allowed disorder;
2. page requests whose every window has expired go to the side output;
3. the other requests add to the counts of their still-open windows, merged
   into the stored counts, and only the windows this batch touched are ranked
   again.

State and results are versioned by batch id; a replayed batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import prior_max, top_n
from eventide.operators.weblog import LINES_PER_BUCKET, page_requests, parse_access_log
from eventide.streaming.upserts import committed_versions


class HotPagesStream:
    def __init__(self, root: str, size_s: int = 600, slide_s: int = 5, n: int = 3, delay_s: int = 1,
                 lateness_s: int = 60):
        self.root = root.rstrip("/")
        self.size_s, self.slide_s, self.n = size_s, slide_s, n
        self.delay_s, self.lateness_s = delay_s, lateness_s

    def _path(self, part: str, version: int) -> str:
        return f"{self.root}/{part}/v_{version:012d}"

    def _latest(self, spark: SparkSession, part: str, below: int) -> DataFrame | None:
        done = [v for v in committed_versions(spark, f"{self.root}/{part}") if v < below]
        return spark.read.parquet(self._path(part, done[-1])) if done else None

    def apply(self, lines: DataFrame, batch_id: int) -> bool:
        spark = lines.sparkSession
        version = batch_id + 1
        done = committed_versions(spark, f"{self.root}/ranked")
        if done and version <= done[-1]:
            return False
        log = parse_access_log(lines).withColumn("_t", F.unix_seconds("event_time"))
        old_max = self._latest(spark, "max_event", version)
        prev = old_max.collect()[0][0] if old_max is not None else None
        within = prior_max(log, "_t", ["line_id"], None, "_prior", bucket=F.floor(F.col("line_id") / LINES_PER_BUCKET))
        earlier = F.greatest(F.col("_prior"), F.lit(prev).cast("bigint")) if prev is not None else F.col("_prior")
        marked = within.withColumn("wm_s", earlier - self.delay_s)
        req = page_requests(marked)
        last_end = F.floor(F.col("_t") / self.slide_s) * self.slide_s + self.size_s
        late = req.where(F.col("wm_s") >= last_end + self.lateness_s)
        late.select("line_id", "ip", "url", "event_time", F.timestamp_seconds("wm_s").alias("watermark")) \
            .write.mode("overwrite").parquet(f"{self.root}/late/batch={batch_id}")
        panes = self.size_s // self.slide_s
        pane_end = (F.floor(F.col("_t") / self.slide_s) + 1) * self.slide_s
        ends = F.transform(F.sequence(F.lit(0), F.lit(panes - 1)), lambda k: pane_end + k * self.slide_s)
        counts = (req.select("url", "wm_s", F.explode(ends).alias("window_end"))
                  .where(F.col("wm_s").isNull() | (F.col("wm_s") < F.col("window_end") + self.lateness_s))
                  .groupBy("window_end", "url").agg(F.count(F.lit(1)).alias("request_count")))
        touched = counts.select("window_end").distinct()
        batch_max = log.agg(F.max("_t")).collect()[0][0]
        known = [x for x in (prev, batch_max) if x is not None]
        new_max = max(known) if known else None
        old_counts = self._latest(spark, "counts", version)
        merged = counts if old_counts is None else (
            old_counts.unionByName(counts).groupBy("window_end", "url")
            .agg(F.sum("request_count").alias("request_count")))
        merged.write.mode("overwrite").parquet(self._path("merged", version))
        merged = spark.read.parquet(self._path("merged", version))
        # Windows no later line can reach are final: ranked already, dropped from the state.
        still_open = merged if new_max is None else merged.where(
            F.col("window_end") + self.lateness_s > new_max - self.delay_s)
        still_open.write.mode("overwrite").parquet(self._path("counts", version))
        ranked_new = top_n(merged.join(touched, "window_end", "left_semi"), ["window_end"],
                           [F.col("request_count").desc(), F.col("url").asc()], self.n)
        ranked_new = ranked_new.select(F.timestamp_seconds(F.col("window_end") - self.size_s).alias("window_start"),
                                       F.timestamp_seconds("window_end").alias("window_end"), "rank", "url",
                                       "request_count")
        old_ranked = self._latest(spark, "ranked", version)
        if old_ranked is not None:
            keep = old_ranked.join(touched.select(F.timestamp_seconds("window_end").alias("window_end")),
                                   "window_end", "left_anti").select(*ranked_new.columns)
            ranked_new = keep.unionByName(ranked_new)
        spark.createDataFrame([(new_max,)], "max_event long").write.mode("overwrite") \
            .parquet(self._path("max_event", version))
        ranked_new.write.mode("overwrite").parquet(self._path("ranked", version))
        return True

    def ranked(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self._path("ranked", committed_versions(spark, f"{self.root}/ranked")[-1]))

    def late(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/late").drop("batch")


def hot_pages_stream(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    state = HotPagesStream(root)
    writer = (lines.writeStream.foreachBatch(lambda df, b: state.apply(df, b))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
