"""Sensor, pattern and app-start jobs bound to a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import routing, sequences
from eventide.plans.traffic import SENSOR_READINGS_SQL
from eventide.sources.tables import read_table
from eventide.sources.topics import app_starts, app_starts_timed, named_events, sensor_readings

# Threshold of the side-output job: 2024-03-15 00:00:00 UTC in epoch milliseconds.
SIDE_OUTPUT_THRESHOLD_MS = 1710460800000


def _topics(spark, base):
    return read_table(spark, base, "topic_records")


def _sensor(spark: SparkSession, base: str) -> DataFrame:
    return sensor_readings(_topics(spark, base))


def running_sum(spark, base):
    return sequences.running_sum(_sensor(spark, base))


def running_max(spark, base):
    return sequences.running_max(_sensor(spark, base))


def count_window(spark, base):
    return sequences.count_window(_sensor(spark, base))


def moving_stats(spark, base):
    return sequences.moving_stats(_sensor(spark, base))


def sensor_jump_alerts(spark, base):
    return sequences.jump_alerts(_sensor(spark, base))


def rising_alerts(spark, base):
    return sequences.rising_alerts(_sensor(spark, base))


def hottest_days(spark, base):
    return sequences.hottest_days(_sensor(spark, base))


def top2(spark, base):
    return sequences.top2(_sensor(spark, base))


def followed_by(spark, base):
    return sequences.followed_by(named_events(_topics(spark, base)))


def repeated_within(spark, base):
    return sequences.repeated_within(named_events(_topics(spark, base)))


def potential_customers(spark, base):
    return sequences.potential_customers(named_events(_topics(spark, base)))


def running_count(spark, base):
    return sequences.running_count(app_starts_timed(_topics(spark, base)))


def latest_with_first_seen(spark, base):
    return sequences.latest_with_first_seen(app_starts_timed(_topics(spark, base)))


def window_max_by(spark, base):
    return sequences.window_max_by(app_starts_timed(_topics(spark, base)))


def window_max_by_late(spark, base):
    """Side output of ``window_max_by``: records later than one minute past their window."""
    return sequences.late_for_window(app_starts_timed(_topics(spark, base)))


def split_stream(spark, base):
    return routing.split_stream(app_starts(_topics(spark, base)))


def side_output(spark, base):
    return routing.side_output(app_starts_timed(_topics(spark, base)), SIDE_OUTPUT_THRESHOLD_MS)


def parse_json_events(spark, base):
    return app_starts(_topics(spark, base), with_rejects=True).drop("arrival_ts")


def co_map(spark, base):
    return routing.co_map(app_starts(_topics(spark, base)))


RUNNING_SUM_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT record_id, sensor_id, epoch_s,
       sum(temperature) OVER (PARTITION BY sensor_id ORDER BY epoch_s, record_id ROWS UNBOUNDED PRECEDING) AS running_sum
FROM sensor
"""

RUNNING_MAX_SQL = "WITH " + SENSOR_READINGS_SQL + """,
m AS (
  SELECT record_id, sensor_id,
         max((temperature, -epoch_s, -record_id)) OVER (PARTITION BY sensor_id ORDER BY epoch_s, record_id
                                                      ROWS UNBOUNDED PRECEDING) AS b
  FROM sensor
)
SELECT record_id, sensor_id, b[1] AS running_max, -b[3] AS max_record_id, -b[2] AS max_epoch_s FROM m
"""

COUNT_WINDOW_SQL = "WITH " + SENSOR_READINGS_SQL + """,
n AS (
  SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY epoch_s, record_id) - 1) // 5 AS group_no FROM sensor
),
g AS (
  SELECT sensor_id, group_no, count(*) AS c,
         arg_max(record_id, (temperature, -epoch_s, -record_id)) AS record_id,
         arg_max(epoch_s, (temperature, -epoch_s, -record_id)) AS epoch_s,
         max(temperature) AS temperature
  FROM n GROUP BY ALL
)
SELECT sensor_id, CAST(group_no AS BIGINT) AS group_no, record_id, epoch_s, temperature FROM g WHERE c = 5
"""

MOVING_STATS_SQL = "WITH " + SENSOR_READINGS_SQL + """
SELECT record_id, sensor_id, epoch_s, temperature,
       count(*) OVER w AS window_count, avg(temperature) OVER w AS window_avg
FROM sensor WINDOW w AS (PARTITION BY sensor_id ORDER BY epoch_s, record_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

SENSOR_JUMP_ALERTS_SQL = "WITH " + SENSOR_READINGS_SQL + """,
l AS (
  SELECT sensor_id, record_id, epoch_s,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY epoch_s, record_id) AS previous, temperature AS current
  FROM sensor
)
SELECT * FROM l WHERE previous IS NOT NULL AND abs(current - previous) > 10
"""

HOTTEST_DAYS_SQL = "WITH " + SENSOR_READINGS_SQL + """,
d AS (
  SELECT sensor_id, CAST(to_timestamp(epoch_s) AS DATE) AS day, max(temperature) AS max_temperature
  FROM sensor GROUP BY ALL
),
r AS (
  SELECT sensor_id, strftime(day, '%Y-%m') AS month, day, max_temperature,
         row_number() OVER (PARTITION BY sensor_id, strftime(day, '%Y-%m') ORDER BY max_temperature DESC, day) AS rank
  FROM d
)
SELECT sensor_id, month, CAST(rank AS INTEGER) AS rank, day, max_temperature FROM r WHERE rank <= 2
"""

TOP2_SQL = "WITH " + SENSOR_READINGS_SQL + """,
r AS (SELECT sensor_id, temperature, row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC) AS rank FROM sensor)
SELECT sensor_id, CAST(rank AS INTEGER) AS rank, temperature FROM r WHERE rank <= 2
"""

# Valid named events of the topic archive, in SQL.
NAMED_EVENTS_SQL = """
named AS (
  SELECT record_id, json_extract_string(value, '$.name') AS name,
         TRY_CAST(json_extract(value, '$.type') AS VARCHAR) AS type_text,
         TRY_CAST(json_extract(value, '$.ts') AS VARCHAR) AS ts_text
  FROM topic_records WHERE topic = 'named_event' AND json_valid(value) AND json_type(value) = 'OBJECT'
),
ev AS (
  SELECT record_id, name, CAST(type_text AS INTEGER) AS type, CAST(ts_text AS BIGINT) AS ts FROM named
  WHERE name IS NOT NULL AND name <> '' AND type_text IN ('0', '1') AND regexp_full_match(ts_text, '-?[0-9]+')
)"""

FOLLOWED_BY_SQL = "WITH " + NAMED_EVENTS_SQL + """,
f AS (
  SELECT *, min(CASE WHEN type = 1 THEN (ts, record_id) END) OVER (
              PARTITION BY name ORDER BY ts, record_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nf
  FROM ev
)
SELECT name, record_id AS view_record_id, ts AS view_ts, nf[2] AS favourite_record_id, nf[1] AS favourite_ts
FROM f WHERE type = 0 AND nf IS NOT NULL
"""

REPEATED_WITHIN_SQL = "WITH " + NAMED_EVENTS_SQL + """,
v AS (SELECT * FROM ev WHERE type = 0),
c AS (
  SELECT a.name, a.record_id, a.ts, count(*) AS views_in_span
  FROM v a JOIN v b ON a.name = b.name AND b.ts > a.ts - 60000 AND (b.ts, b.record_id) <= (a.ts, a.record_id)
  GROUP BY ALL
)
SELECT name, record_id, ts, views_in_span, views_in_span - 2 AS match_count FROM c WHERE views_in_span >= 3
"""

# Valid app starts of the topic archive, in SQL.
APP_STARTS_SQL = """
starts AS (
  SELECT record_id, arrival_ts,
         json_extract_string(value, '$.area') AS area, json_extract_string(value, '$.uid') AS uid,
         json_extract_string(value, '$.os') AS os, json_extract_string(value, '$.ch') AS ch,
         json_extract_string(value, '$.appid') AS appid, json_extract_string(value, '$.mid') AS mid,
         json_extract_string(value, '$.type') AS type, json_extract_string(value, '$.vs') AS vs,
         json_extract_string(value, '$.ts') AS ts
  FROM topic_records WHERE topic = 'app_start' AND json_valid(value) AND json_type(value) = 'OBJECT'
),
timed AS (SELECT *, TRY_CAST(ts AS BIGINT) AS ts_ms FROM starts WHERE TRY_CAST(ts AS BIGINT) IS NOT NULL)"""

RUNNING_COUNT_SQL = "WITH " + APP_STARTS_SQL + """
SELECT record_id, mid, ts_ms AS ts, row_number() OVER (PARTITION BY mid ORDER BY arrival_ts, record_id) AS ordinal
FROM timed WHERE mid IS NOT NULL
"""

LATEST_WITH_FIRST_SEEN_SQL = "WITH " + APP_STARTS_SQL + """
SELECT record_id, uid, ts_ms AS ts,
       min(ts_ms) OVER (PARTITION BY uid ORDER BY arrival_ts, record_id ROWS UNBOUNDED PRECEDING) AS first_ts,
       area, os, ch, appid, mid, vs
FROM timed WHERE uid IS NOT NULL
"""

WINDOW_MAX_BY_SQL = "WITH " + APP_STARTS_SQL + """,
b AS (
  SELECT uid, (ts_ms // 5000) * 5000 AS ws, arg_max((record_id, ts_ms, area, os, ch, appid, mid, vs), (ts_ms, -record_id)) AS r
  FROM timed GROUP BY ALL
)
SELECT uid, make_timestamp(ws * 1000) AS window_start, r[1] AS record_id, r[2] AS ts, r[3] AS area, r[4] AS os,
       r[5] AS ch, r[6] AS appid, r[7] AS mid, r[8] AS vs
FROM b
"""

SPLIT_STREAM_SQL = "WITH " + APP_STARTS_SQL + """
SELECT record_id, uid, appid, vs,
       CASE WHEN regexp_full_match(split_part(vs, '.', 1), '[0-9]+') AND TRY_CAST(split_part(vs, '.', 1) AS BIGINT) > 2
            THEN 'high' ELSE 'low' END AS route
FROM starts
"""

SIDE_OUTPUT_SQL = "WITH " + APP_STARTS_SQL + """
SELECT 'main' AS output, record_id, uid, ts_ms AS ts FROM timed
UNION ALL
SELECT 'side', record_id, uid, ts_ms FROM timed WHERE ts_ms > 1710460800000
"""

CO_MAP_SQL = "WITH " + APP_STARTS_SQL + """
SELECT record_id, appid,
       CASE WHEN high THEN area END AS area, CASE WHEN high THEN 'warning' ELSE 'healthy' END AS status
FROM (SELECT *, coalesce(regexp_full_match(split_part(vs, '.', 1), '[0-9]+')
                         AND TRY_CAST(split_part(vs, '.', 1) AS BIGINT) > 2, false) AS high FROM starts)
"""
