"""General table operations the jobs are built from: projection, filtering, unions, joins and windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import top_n


def project_filter(df: DataFrame, exprs: Sequence[Column | str], predicate: Column | None = None) -> DataFrame:
    """Filter first, then project, so the predicate and the column list reach the scan."""
    out = df.where(predicate) if predicate is not None else df
    return out.select(*exprs)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name (streams or tables)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def left_join(a: DataFrame, b: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left outer equi-join; the planner picks broadcast or sort-merge from measured sizes."""
    return a.join(b, on, "left")


def group_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, sum and mean of ``value`` per key (nulls ignored by sum and mean)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), F.sum(value).alias("sum"),
                                 F.avg(value).alias("avg"))


def rank_within(df: DataFrame, key: str, by: str) -> DataFrame:
    """Descending rank with gaps after ties, per key."""
    from pyspark.sql import Window
    return df.withColumn("rank", F.rank().over(Window.partitionBy(key).orderBy(F.col(by).desc())).cast("int"))


def with_event_time(df: DataFrame, epoch_col: str, unit: str = "s", delay: str | None = None) -> DataFrame:
    """Event time from an epoch column (seconds or milliseconds), with a watermark on streams."""
    ts = F.timestamp_seconds(epoch_col) if unit == "s" else F.timestamp_millis(epoch_col)
    out = df.withColumn("event_time", ts)
    if delay is not None and df.isStreaming:
        out = out.withWatermark("event_time", delay)
    return out


def sliding_counts(df: DataFrame, key: str, size: str, slide: str) -> DataFrame:
    """Rows per key and hopping window."""
    return (df.groupBy(F.window("event_time", size, slide).alias("w"), key)
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "count"))


def page(df: DataFrame, order: Sequence[Column], offset: int, limit: int) -> DataFrame:
    """A sorted slice: rows ``offset + 1`` to ``offset + limit`` (a top-k, merged per task)."""
    return df.orderBy(*order).offset(offset).limit(limit)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    return top_n(df, group, order, n)


def write_files(df: DataFrame, path: str, fmt: str = "csv", mode: str = "append", **options) -> None:
    """Append rows as CSV, text or JSON files, written in parallel."""
    w = df.write.mode(mode).format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(path)
