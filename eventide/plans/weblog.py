"""Access-log jobs bound to a folder of input tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from eventide.operators import weblog
from eventide.sources.tables import read_table

# Content labels of URL sections, held in memory by the enrichment job.
URL_RULES = [
    ("/", "home"), ("/index.html", "home"), ("/p", "product"), ("/list", "listing"), ("/search", "search"),
    ("/cart", "cart"), ("/promo", "promotion"), ("/news", "news"), ("/api", "api"), ("/static", "static"),
    ("/img", "static"), ("/favicon.ico", "static"),
]


def _log(spark: SparkSession, base: str):
    return weblog.parse_access_log(read_table(spark, base, "access_log_lines"))


def hot_pages(spark, base):
    return weblog.hot_pages(_log(spark, base))


def late_page_requests(spark, base):
    return weblog.late_page_requests(_log(spark, base))


def enrich_urls(spark, base):
    rules = spark.createDataFrame(URL_RULES, "section string, content string")
    return weblog.enrich_urls(_log(spark, base), rules)


def latest_snapshot(spark, base):
    return weblog.latest_snapshot(read_table(spark, base, "access_log_lines"), "file_name")


# Parsed access-log lines with the watermark of each, in SQL.
ACCESS_LOG_SQL = """
f AS (SELECT line_id, string_split(line, ' ') AS p FROM access_log_lines),
parsed AS (
  SELECT line_id, p[1] AS ip, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS event_time, p[6] AS method, p[7] AS url
  FROM f WHERE len(p) >= 7 AND try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
),
wm AS (
  SELECT *, epoch(event_time)::BIGINT AS t,
         max(epoch(event_time)::BIGINT) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm_s
  FROM parsed
),
req AS (SELECT * FROM wm WHERE method = 'GET' AND NOT regexp_matches(url, '\\.(css|js|png|ico)$'))"""

HOT_PAGES_SQL = "WITH " + ACCESS_LOG_SQL + """,
c AS (
  SELECT (t // 5) * 5 + 5 * k AS wend, url FROM req, range(1, 121) r(k)
  WHERE wm_s IS NULL OR wm_s < (t // 5) * 5 + 5 * k + 60
),
a AS (SELECT wend, url, count(*) AS request_count FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY wend ORDER BY request_count DESC, url) AS rank FROM a)
SELECT to_timestamp(wend - 600) AS window_start, to_timestamp(wend) AS window_end, CAST(rank AS INTEGER) AS rank,
       url, request_count
FROM r WHERE rank <= 3
"""

LATE_PAGE_REQUESTS_SQL = "WITH " + ACCESS_LOG_SQL + """
SELECT line_id, ip, url, event_time, to_timestamp(wm_s) AS watermark FROM req
WHERE wm_s >= (t // 5) * 5 + 600 + 60
"""

LATEST_SNAPSHOT_SQL = """
SELECT * FROM access_log_lines WHERE file_name = (SELECT max(file_name) FROM access_log_lines)
"""
