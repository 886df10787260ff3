"""Traffic jobs bound to a folder of input tables.

Each job takes ``(spark, base)``, where ``base`` is the folder holding the
``<table>.parquet`` inputs, and returns the result DataFrame.  The SQL
constants state the same results in plain SQL over the input tables and serve
as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import traffic
from eventide.sources.tables import read_table
from eventide.sources.topics import behavior_records, sensor_readings


def _behavior(spark: SparkSession, base: str) -> DataFrame:
    return behavior_records(read_table(spark, base, "topic_records"))


def _sensor(spark: SparkSession, base: str) -> DataFrame:
    return sensor_readings(read_table(spark, base, "topic_records"))


def hot_items(spark: SparkSession, base: str) -> DataFrame:
    """Five most viewed items per 1-hour window sliding by 5 minutes."""
    return traffic.hot_items(_behavior(spark, base))


def page_views(spark: SparkSession, base: str) -> DataFrame:
    return traffic.page_views(_behavior(spark, base))


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return traffic.unique_visitors(_behavior(spark, base))


def unique_visitors_bitmap(spark: SparkSession, base: str) -> DataFrame:
    return traffic.unique_visitors_bitmap(_behavior(spark, base))


def approx_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return traffic.approx_unique_visitors(_behavior(spark, base))


def running_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return traffic.running_unique_visitors(_behavior(spark, base))


def category_totals(spark: SparkSession, base: str) -> DataFrame:
    return traffic.category_totals(_behavior(spark, base))


def tumbling_stats(spark: SparkSession, base: str) -> DataFrame:
    return traffic.tumbling_stats(_sensor(spark, base))


# Valid behavior records of the topic archive, in SQL.
BEHAVIOR_RECORDS_SQL = """
behavior_raw AS (
  SELECT record_id, arrival_ts, string_split(value, ',') AS p
  FROM topic_records WHERE topic = 'user_behavior'
),
behavior AS (
  SELECT record_id, arrival_ts,
         TRY_CAST(p[1] AS BIGINT) AS user_id, TRY_CAST(p[2] AS BIGINT) AS item_id,
         TRY_CAST(p[3] AS BIGINT) AS category_id, p[4] AS behavior, TRY_CAST(p[5] AS BIGINT) AS epoch_s
  FROM behavior_raw
  WHERE len(p) = 5 AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL
)"""

# Valid sensor readings of the topic archive, in SQL.
SENSOR_READINGS_SQL = """
sensor_raw AS (
  SELECT record_id, arrival_ts, string_split(value, ',') AS p
  FROM topic_records WHERE topic = 'sensor'
),
sensor AS (
  SELECT record_id, p[1] AS sensor_id, TRY_CAST(p[2] AS BIGINT) AS epoch_s, TRY_CAST(p[3] AS DOUBLE) AS temperature
  FROM sensor_raw
  WHERE len(p) = 3 AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS DOUBLE) IS NOT NULL
)"""

HOT_ITEMS_SQL = "WITH " + BEHAVIOR_RECORDS_SQL + """,
closed AS (
  SELECT *, max(epoch_s) OVER (ORDER BY arrival_ts, record_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed_before
  FROM behavior
),
counted AS (
  SELECT (epoch_s // 300) * 300 + 300 * k AS wend, item_id
  FROM closed, range(1, 13) r(k)
  WHERE behavior = 'pv' AND (closed_before IS NULL OR (epoch_s // 300) * 300 + 300 * k > closed_before)
),
agg AS (SELECT wend, item_id, count(*) AS view_count FROM counted GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY wend ORDER BY view_count DESC, item_id) AS rank FROM agg
)
SELECT to_timestamp(wend - 3600) AS window_start, to_timestamp(wend) AS window_end,
       CAST(rank AS INTEGER) AS rank, item_id, view_count
FROM ranked WHERE rank <= 5
"""

PAGE_VIEWS_SQL = "WITH " + BEHAVIOR_RECORDS_SQL + """
SELECT to_timestamp((epoch_s // 3600) * 3600) AS window_start, to_timestamp((epoch_s // 3600) * 3600 + 3600) AS window_end,
       count(*) AS pv_count
FROM behavior WHERE behavior = 'pv' GROUP BY ALL
"""

UNIQUE_VISITORS_SQL = "WITH " + BEHAVIOR_RECORDS_SQL + """
SELECT to_timestamp((epoch_s // 3600) * 3600) AS window_start, to_timestamp((epoch_s // 3600) * 3600 + 3600) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM behavior WHERE behavior = 'pv' GROUP BY ALL
"""

RUNNING_UNIQUE_VISITORS_SQL = "WITH " + BEHAVIOR_RECORDS_SQL + """,
firsts AS (
  SELECT (epoch_s // 3600) * 3600 AS w, user_id, arg_min(epoch_s, (epoch_s, record_id)) AS e,
         arg_min(record_id, (epoch_s, record_id)) AS record_id
  FROM behavior WHERE behavior = 'pv' GROUP BY ALL
)
SELECT to_timestamp(w) AS window_start, user_id, to_timestamp(e) AS first_seen, record_id,
       row_number() OVER (PARTITION BY w ORDER BY e, record_id) AS visitors_so_far
FROM firsts
"""

CATEGORY_TOTALS_SQL = "WITH " + BEHAVIOR_RECORDS_SQL + """
SELECT category_id, false AS is_total, count(*) AS record_count FROM behavior GROUP BY category_id
UNION ALL
SELECT NULL, true, count(*) FROM behavior
"""

TUMBLING_STATS_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT sensor_id, to_timestamp((epoch_s // 10) * 10) AS window_start, to_timestamp((epoch_s // 10) * 10 + 10) AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM sensor GROUP BY ALL
"""

