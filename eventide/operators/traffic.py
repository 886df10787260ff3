"""Traffic metrics over behavior records and web access logs.

Window rules follow event time.  Sliding windows are built from panes (slide
sized buckets): rows are counted per pane first, and only the per-pane partial
counts fan out to the ``size / slide`` windows that contain the pane, so the
fan-out costs grow with the number of distinct (pane, key) pairs rather than
with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.keyed import carry_before, in_bucket, with_bucket
from eventide.operators.ordering import prior_max, top_n


def _ts(seconds_col):
    return F.timestamp_seconds(seconds_col)


def sliding_top_with_lateness(rows: DataFrame, key: str, time_s: str, size_s: int, slide_s: int, n: int,
                              closed_before: str | None, grace_s: int = 0,
                              count_col: str = "count", key_out: str | None = None) -> DataFrame:
    """Top ``n`` keys by row count per sliding window.

    ``rows`` carries the event time in whole seconds (``time_s``) and, when
    ``closed_before`` is given, a per-row threshold in seconds: the row does
    not count in windows whose end plus ``grace_s`` is at or below it (windows
    already closed when the row arrived).  Windows are half-open and start at
    multiples of ``slide_s``.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    panes_per_window = size_s // slide_s
    pane_end = (F.floor(F.col(time_s) / slide_s) + 1) * slide_s
    if closed_before is None:
        skipped = F.lit(0)
    else:
        # Windows containing the row end at pane_end + k*slide, k = 0..panes-1.
        # Those with end + grace <= threshold are closed: the first k0 of them.
        over = F.col(closed_before) - F.lit(grace_s) - pane_end
        skipped = F.when(F.col(closed_before).isNull() | (over < 0), F.lit(0)) \
            .otherwise(F.least(F.floor(over / slide_s) + 1, F.lit(panes_per_window)))
    panes = (rows
             .select(F.col(key).alias("_key"), pane_end.alias("_pane_end"), skipped.alias("_k0"))
             .where(F.col("_k0") < panes_per_window)
             .groupBy("_pane_end", "_key", "_k0")
             .agg(F.count(F.lit(1)).alias("_n")))
    windows = (panes
               .select("_key", "_n",
                       F.explode(F.sequence(F.col("_k0").cast("int"), F.lit(panes_per_window - 1)))
                       .alias("_k"), "_pane_end")
               .select("_key", "_n", (F.col("_pane_end") + F.col("_k") * slide_s).alias("_end"))
               .groupBy("_end", "_key")
               .agg(F.sum("_n").alias(count_col)))
    ranked = top_n(windows, ["_end"], [F.col(count_col).desc(), F.col("_key").asc()], n)
    return ranked.select(
        _ts(F.col("_end") - size_s).alias("window_start"),
        _ts(F.col("_end")).alias("window_end"),
        "rank",
        F.col("_key").alias(key_out or key),
        F.col(count_col))


def hot_items(behavior: DataFrame, size_s: int = 3600, slide_s: int = 300, n: int = 5) -> DataFrame:
    """Most viewed items per sliding window, counting ``pv`` records.

    A window closes once a record with event time at or after its end has
    arrived (arrival order ``(arrival_ts, record_id)``); a record does not
    count in windows already closed when it arrives.  Ties go to the smaller
    item id.
    """
    with_close = prior_max(behavior, "epoch_s", ["arrival_ts", "record_id"], "arrival_ts", "_closed")
    views = with_close.where(F.col("behavior") == "pv")
    return sliding_top_with_lateness(views, "item_id", "epoch_s", size_s, slide_s, n,
                                     closed_before="_closed", count_col="view_count")


def tumbling_counts(rows: DataFrame, time_col: str, size: str = "1 hour") -> DataFrame:
    """Rows per tumbling window; windows without rows are absent."""
    return (rows.groupBy(F.window(time_col, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def page_views(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """``pv`` records per tumbling window, repeats included."""
    return (tumbling_counts(behavior.where(F.col("behavior") == "pv"), "event_time", size)
            .withColumnRenamed("n", "pv_count"))


def unique_visitors(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct users with a ``pv`` per tumbling window."""
    return (behavior.where(F.col("behavior") == "pv")
            .groupBy(F.window("event_time", size).alias("w"))
            .agg(F.countDistinct("user_id").alias("visitors"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "visitors"))


def user_hash29(user_id_col) -> F.Column:
    """``h = (h * 61 + char) mod 2^29`` over the decimal digits of the user id."""
    digits = F.split(F.col(user_id_col).cast("string"), "")
    return F.aggregate(digits, F.lit(0).cast("bigint"),
                       lambda h, ch: F.pmod(h * 61 + F.ascii(ch).cast("bigint"), F.lit(1 << 29)))


def unique_visitors_bitmap(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Distinct 29-bit user hashes per window, the bitmap visitor count.

    Hash values are set in fixed-size bitmaps (one per bucket of the hash
    range), so each window's state is bounded by 2^29 bits however many
    visitors it has; partial bitmaps built per task are OR-merged in the final
    aggregation, and the bits set are counted per bucket and summed.
    """
    pv = behavior.where(F.col("behavior") == "pv").select(
        F.window("event_time", size).alias("w"), user_hash29("user_id").alias("h"))
    per_bucket = (pv.groupBy("w", F.expr("bitmap_bucket_number(h)").alias("b"))
                  .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(h))").alias("bm")))
    return (per_bucket.groupBy("w")
            .agg(F.sum(F.expr("bitmap_count(bm)")).alias("hashed_visitors"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("hashed_visitors").cast("bigint")))


def approx_unique_visitors(behavior: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct ``pv`` users per hour and per day (bounded memory per window)."""
    pv = behavior.where(F.col("behavior") == "pv")
    out = None
    for name, size in (("hour", "1 hour"), ("day", "1 day")):
        part = (pv.groupBy(F.window("event_time", size).alias("w"))
                .agg(F.approx_count_distinct("user_id", rsd).alias("visitors"))
                .select(F.lit(name).alias("granularity"), F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "visitors"))
        out = part if out is None else out.unionByName(part)
    return out


def running_unique_visitors(behavior: DataFrame, size: str = "1 hour", bucket_s: int = 60) -> DataFrame:
    """Early-firing visitor count: one row per window and user at the user's first ``pv``.

    ``visitors_so_far`` counts users whose first view in the window comes at or
    before that row in ``(event_time, record_id)`` order.  First sightings are
    numbered per (window, minute) with the counts of earlier minutes carried
    forward, so a busy hour is not numbered by one task.
    """
    pv = behavior.where(F.col("behavior") == "pv").withColumn("w", F.window("event_time", size).start)
    first = (pv.groupBy("w", "user_id")
             .agg(F.min(F.struct("event_time", "record_id")).alias("f"))
             .select("w", "user_id", F.col("f.event_time").alias("first_seen"),
                     F.col("f.record_id").alias("record_id")))
    b = carry_before(with_bucket(first, F.unix_seconds("first_seen"), bucket_s), ["w"],
                     {"_before": (F.count(F.lit(1)), "sum")})
    so_far = F.coalesce("_before", F.lit(0)) + F.row_number().over(in_bucket(["w"], ["first_seen", "record_id"]))
    return b.select(F.col("w").alias("window_start"), "user_id", "first_seen", "record_id",
                    so_far.cast("bigint").alias("visitors_so_far"))


def category_totals(behavior: DataFrame) -> DataFrame:
    """Record counts per category plus one grand-total row (``rollup``)."""
    return (behavior.rollup("category_id")
            .agg(F.count(F.lit(1)).alias("record_count"), F.grouping("category_id").alias("g"))
            .select("category_id", (F.col("g") == 1).alias("is_total"), "record_count"))


def tumbling_stats(readings: DataFrame, key: str = "sensor_id", size: str = "10 seconds") -> DataFrame:
    """Count and average value per key and tumbling window."""
    return (readings.groupBy(key, F.window("event_time", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "avg_temperature"))
