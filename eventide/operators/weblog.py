"""Web access logs: parsing, page requests, hot pages and late requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import prior_max
from eventide.operators.traffic import sliding_top_with_lateness

# Static resources are not page requests (case-sensitive suffixes of the URL).
STATIC_SUFFIX = r"\.(css|js|png|ico)\z"
# Lines per arrival bucket of the watermark scan.
LINES_PER_BUCKET = 100_000


def parse_access_log(lines: DataFrame) -> DataFrame:
    """``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url`` lines split on single spaces.

    Lines with fewer than seven fields or an unreadable time are dropped.
    """
    f = F.split(F.col("line"), " ", -1)
    # The time field is UTC; the offset is fixed so the session time zone does not apply.
    t = F.try_to_timestamp(F.concat(F.try_element_at(f, F.lit(4)), F.lit(" +0000")),
                           F.lit("dd/MM/yyyy:HH:mm:ss Z"))
    return (lines.select("line_id", F.size(f).alias("_n"), F.try_element_at(f, F.lit(1)).alias("ip"),
                         F.try_element_at(f, F.lit(2)).alias("user_id"), t.alias("event_time"),
                         F.try_element_at(f, F.lit(6)).alias("method"), F.try_element_at(f, F.lit(7)).alias("url"))
            .where((F.col("_n") >= 7) & F.col("event_time").isNotNull())
            .drop("_n"))


def page_requests(log: DataFrame) -> DataFrame:
    """GET requests whose URL does not end in a static-resource suffix ('/a.css?v=1' is kept)."""
    return log.where((F.col("method") == "GET") & ~F.col("url").rlike(STATIC_SUFFIX))


def with_watermark(log: DataFrame, delay_s: int = 1) -> DataFrame:
    """Add ``wm_s``: greatest event time (s) of earlier lines in ``line_id`` order, minus ``delay_s``."""
    s = log.withColumn("_t", F.unix_seconds("event_time"))
    s = prior_max(s, "_t", ["line_id"], None, "_prior", bucket=F.floor(F.col("line_id") / LINES_PER_BUCKET))
    return s.withColumn("wm_s", F.col("_prior") - delay_s).drop("_prior")


def hot_pages(log: DataFrame, size_s: int = 600, slide_s: int = 5, n: int = 3, delay_s: int = 1,
              lateness_s: int = 60) -> DataFrame:
    """Most requested pages per sliding window; a request counts in a window unless the
    watermark at its arrival is at least the window end plus the allowed lateness."""
    req = page_requests(with_watermark(log, delay_s))
    return sliding_top_with_lateness(req, "url", "_t", size_s, slide_s, n, closed_before="wm_s",
                                     grace_s=lateness_s, count_col="request_count")


def late_page_requests(log: DataFrame, size_s: int = 600, slide_s: int = 5, delay_s: int = 1,
                       lateness_s: int = 60) -> DataFrame:
    """Page requests arriving after every window they belong to has expired (the side output)."""
    req = page_requests(with_watermark(log, delay_s))
    last_end = F.floor(F.col("_t") / slide_s) * slide_s + size_s
    return (req.where(F.col("wm_s") >= last_end + lateness_s)
            .select("line_id", "ip", "url", "event_time", F.timestamp_seconds("wm_s").alias("watermark")))


def url_section(url) -> F.Column:
    """First path segment of a URL with its leading '/': '/p/12?x=1' gives '/p', '/' gives '/'."""
    return F.regexp_extract(url, r"^(/[^/?#]*)", 1)


def enrich_urls(log: DataFrame, rules: DataFrame) -> DataFrame:
    """Each parsed request with the content label of its URL section from the rule table.

    The rule table is small configuration held in memory, so it is broadcast;
    a request whose section has no rule keeps a null label.
    """
    req = log.withColumn("section", url_section(F.col("url")))
    return (req.join(F.broadcast(rules), "section", "left")
            .select("line_id", "ip", "event_time", "method", "url", "section", "content"))


def latest_snapshot(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows of the greatest partition value (text order); nothing is deleted."""
    latest = df.groupBy().agg(F.max(partition_col).alias(partition_col))
    return df.join(F.broadcast(latest), partition_col, "left_semi").select(*df.columns)
