"""Visitor reports bound to a folder of input tables."""

from __future__ import annotations

from eventide.operators import visitors
from eventide.sources.tables import read_table


def visitor_sessions(spark, base):
    return visitors.visits(read_table(spark, base, "tracked_events"))


def conversion_funnel(spark, base):
    return visitors.funnel(read_table(spark, base, "tracked_events"))


def visitor_retention(spark, base):
    return visitors.retention(read_table(spark, base, "tracked_events"))


VISITOR_SESSIONS_SQL = """
WITH e AS (
  SELECT project, distinct_id, event, all_json, json_extract(all_json, '$.properties') AS p,
         coalesce(try_cast(json_extract_string(all_json, '$.properties."$time"') AS BIGINT), created_at * 1000) AS ms
  FROM (SELECT DISTINCT * FROM tracked_events)
  WHERE event IS NOT NULL AND distinct_id <> '' AND json_valid(all_json) AND json_type(all_json) = 'OBJECT'
),
g AS (
  SELECT *, row_number() OVER w AS place, coalesce(ms - lag(ms) OVER w > 1800000, true) AS starts
  FROM e WINDOW w AS (PARTITION BY project, distinct_id ORDER BY ms, all_json)
),
v AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY project, distinct_id ORDER BY place) AS visit_no,
         nullif(json_extract_string(p, '$."$url"'), '') AS url, nullif(json_extract_string(p, '$.utm_source'), '') AS src,
         try_cast(json_extract_string(p, '$.amount') AS DOUBLE) AS amount
  FROM g
)
SELECT project, distinct_id, CAST(visit_no AS BIGINT) AS visit_no, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS events,
       count(*) FILTER (event = '$pageview') AS pageviews, arg_min(url, place) AS entry_url, arg_max(url, place) AS exit_url,
       arg_min(src, place) AS source, count(*) FILTER (event = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (event = 'purchase'), 0) AS revenue
FROM v GROUP BY ALL
"""

CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT project, distinct_id, event, created_at FROM tracked_events WHERE distinct_id <> ''),
v AS (
  SELECT project, distinct_id, CAST(make_timestamp(created_at * 1000000) AS DATE) AS entry_date, min(created_at) AS entry
  FROM e WHERE event = '$pageview' GROUP BY ALL
),
c AS (
  SELECT v.*, (SELECT min(created_at) FROM e WHERE e.project = v.project AND e.distinct_id = v.distinct_id
               AND event = 'add_to_cart' AND created_at >= entry AND created_at < entry + 604800) AS cart
  FROM v
),
b AS (
  SELECT c.*, (SELECT min(created_at) FROM e WHERE e.project = c.project AND e.distinct_id = c.distinct_id
               AND event = 'purchase' AND created_at >= cart AND created_at < entry + 604800) AS bought
  FROM c
)
SELECT project, entry_date, count(*) AS viewers, count(cart) AS carts, count(bought) AS buyers, count(bought) / count(*) AS buyer_rate
FROM b GROUP BY ALL
"""

VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT project, distinct_id, date_trunc('week', date)::DATE AS week FROM tracked_events WHERE distinct_id <> ''),
f AS (SELECT project, distinct_id, min(week) AS cohort_week FROM a GROUP BY ALL),
s AS (SELECT project, cohort_week, count(*) AS cohort_size FROM f GROUP BY ALL),
w AS (
  SELECT s.*, unnest(range(0, datediff('day', cohort_week, (SELECT max(date_trunc('week', date)::DATE) FROM tracked_events)) // 7 + 1)) AS week_no
  FROM s
),
n AS (
  SELECT f.project, cohort_week, datediff('day', cohort_week, week) // 7 AS week_no, count(*) AS active
  FROM f JOIN a ON f.project = a.project AND f.distinct_id = a.distinct_id GROUP BY ALL
)
SELECT w.project, w.cohort_week, CAST(w.week_no AS INTEGER) AS week_no, cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0) / cohort_size AS rate
FROM w LEFT JOIN n USING (project, cohort_week, week_no)
"""
