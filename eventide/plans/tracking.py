"""Event-tracking jobs bound to a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import attribution, reports, tracking
from eventide.sources.tables import read_table
from eventide.sources.tracked import with_event_json

# Parameters of the fixed reports.
PERIOD_AS_OF = dt.date(2024, 3, 27)
BACKFILL_FIRST, BACKFILL_LAST = dt.date(2024, 3, 1), dt.date(2024, 4, 2)
COHORT_DATE, COHORT_DAYS, COHORT_SIZE = dt.date(2024, 3, 20), 1, 50
SEARCH = dict(project="shop_web", event="$pageview", date_from=dt.date(2024, 3, 10), date_to=dt.date(2024, 3, 16),
              text="coupon")
PAGE = dict(project="shop_web", date=dt.date(2024, 3, 15), hour=20, offset=0, limit=10)
UNION_DATES = (dt.date(2024, 3, 9), dt.date(2024, 3, 10))


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tracked_events")


def _events(spark: SparkSession, base: str) -> DataFrame:
    return with_event_json(_raw(spark, base))


def device_profiles(spark, base):
    return tracking.device_profiles(_events(spark, base))


def property_catalog(spark, base):
    return tracking.property_catalog(_events(spark, base))


def user_profiles(spark, base):
    return tracking.user_profiles(_events(spark, base))


def user_aliases(spark, base):
    return tracking.alias_pairs(_events(spark, base))


def extract_properties(spark, base):
    return tracking.extract_properties(_raw(spark, base))


def first_last_touch(spark, base):
    return tracking.first_last_touch(_events(spark, base))


def normalize_ad_clicks(spark, base):
    return attribution.normalize_ad_clicks(read_table(spark, base, "ad_click_requests"))


def known_ids(spark, base):
    clicks = attribution.click_device_ids(read_table(spark, base, "ad_click_requests"))
    return attribution.known_ids(clicks, attribution.seen_ids(_events(spark, base)))


def attribute_installs(spark, base):
    clicks = attribution.click_device_ids(read_table(spark, base, "ad_click_requests"))
    return attribution.attribute_installs(attribution.app_starts(_events(spark, base)), clicks)


def attribute_click_ids(spark, base):
    events = _events(spark, base)
    return attribution.attribute_click_ids(events, tracking.alias_pairs(events))


def conversion_callbacks(spark, base):
    """Callbacks for attributed first-day app starts, at most one per device in each three-day span."""
    events = _events(spark, base)
    clicks = attribution.click_device_ids(read_table(spark, base, "ad_click_requests"))
    attributed = attribution.attribute_installs(attribution.app_starts(events), clicks)
    return attribution.conversion_callbacks(attributed, attribution.first_day_starts(events), clicks)


def match_rules(spark, base):
    return attribution.match_rules(_raw(spark, base))


def extract_utm(spark, base):
    return reports.extract_utm(_events(spark, base))


def period_report(spark, base):
    return reports.period_report(_raw(spark, base), PERIOD_AS_OF)


def backfill_daily(spark, base):
    return reports.backfill_daily(_raw(spark, base), BACKFILL_FIRST, BACKFILL_LAST)


def recent_active_cohort(spark, base):
    return reports.recent_active_cohort(_events(spark, base), COHORT_DATE, COHORT_DAYS, COHORT_SIZE)


def search_events(spark, base):
    return reports.search_events(_raw(spark, base), **SEARCH)


def page_events(spark, base):
    return reports.page_events(_raw(spark, base), **PAGE)


def union_distinct(spark, base):
    raw = _raw(spark, base).select("date", "project", "distinct_id")
    a, b = (raw.where(F.col("date") == F.lit(d)).select("project", "distinct_id") for d in UNION_DATES)
    return reports.union_distinct(a, b)


def geo_enrich(spark, base):
    ips = reports.client_ips(_raw(spark, base))
    return reports.geo_enrich(ips, read_table(spark, base, "ip_blocks"))


# Parsed tracked events in SQL: P is the properties object.
EVENTS_SQL = """
ev AS (
  SELECT *, json_extract(all_json, '$.properties') AS P,
         TRY_CAST(json_extract_string(all_json, '$.properties."$time"') AS BIGINT) AS ptime
  FROM tracked_events WHERE json_valid(all_json) AND json_type(all_json) = 'OBJECT'
)"""

DEVICE_PROFILES_SQL = "WITH " + EVENTS_SQL + """,
a AS (
  SELECT project, distinct_id, created_at, ptime, all_json, lib, user_agent, ip, ip_city, ip_asn,
         json_extract_string(P, '$."$device_id"') AS device_id, json_extract_string(P, '$."$model"') AS model,
         json_extract_string(P, '$."$os"') AS os, json_extract_string(P, '$."$screen_width"') AS screen_width
  FROM ev
)
SELECT project, distinct_id,
  coalesce(arg_max(lib, (created_at, ptime, all_json)) FILTER (lib <> ''), arg_min_null(lib, (created_at, ptime, all_json))) AS lib,
  coalesce(arg_max(device_id, (created_at, ptime, all_json)) FILTER (device_id <> ''), arg_min_null(device_id, (created_at, ptime, all_json))) AS device_id,
  coalesce(arg_max(model, (created_at, ptime, all_json)) FILTER (model <> ''), arg_min_null(model, (created_at, ptime, all_json))) AS model,
  coalesce(arg_max(os, (created_at, ptime, all_json)) FILTER (os <> ''), arg_min_null(os, (created_at, ptime, all_json))) AS os,
  coalesce(arg_max(screen_width, (created_at, ptime, all_json)) FILTER (screen_width <> ''), arg_min_null(screen_width, (created_at, ptime, all_json))) AS screen_width,
  coalesce(arg_max(user_agent, (created_at, ptime, all_json)) FILTER (user_agent <> ''), arg_min_null(user_agent, (created_at, ptime, all_json))) AS user_agent,
  coalesce(arg_max(ip, (created_at, ptime, all_json)) FILTER (ip <> ''), arg_min_null(ip, (created_at, ptime, all_json))) AS ip,
  coalesce(arg_max(ip_city, (created_at, ptime, all_json)) FILTER (ip_city NOT IN ('', '{}')), arg_min_null(ip_city, (created_at, ptime, all_json))) AS ip_city,
  coalesce(arg_max(ip_asn, (created_at, ptime, all_json)) FILTER (ip_asn NOT IN ('', '{}')), arg_min_null(ip_asn, (created_at, ptime, all_json))) AS ip_asn,
  min(created_at) AS first_at, max(created_at) AS last_at
FROM a GROUP BY ALL
"""

USER_ALIASES_SQL = "WITH " + EVENTS_SQL + """
SELECT DISTINCT project,
       coalesce(nullif(json_extract_string(P, '$.userId'), ''), nullif(json_extract_string(P, '$.user_id'), ''),
                nullif(json_extract_string(P, '$.uid'), '')) AS user_id,
       coalesce(nullif(json_extract_string(all_json, '$.original_id'), ''), distinct_id) AS alias
FROM ev WHERE type IN ('profile_set', 'profile_set_once', 'track_signup') AND user_id IS NOT NULL
"""

FIRST_LAST_TOUCH_SQL = "WITH " + EVENTS_SQL + """
SELECT project, distinct_id,
""" + ",\n".join(
    f"  arg_min(json_extract_string(P, '$.utm_{f}'), (created_at, ptime, all_json)) "
    f"FILTER (json_extract_string(P, '$.utm_{f}') <> '') AS utm_{f}" for f in
    ["source", "medium", "campaign", "content", "term"]) + ",\n" + ",\n".join(
    f"  arg_max(json_extract_string(P, '$.\"$latest_utm_{f}\"'), (created_at, ptime, all_json)) "
    f"FILTER (json_extract_string(P, '$.\"$latest_utm_{f}\"') <> '') AS latest_utm_{f}" for f in
    ["source", "medium", "campaign", "content", "term"]) + """
FROM ev GROUP BY ALL
"""

PERIOD_REPORT_SQL = """
WITH periods(period, period_start, period_end) AS (VALUES
  ('this_week', DATE '2024-03-25', DATE '2024-03-27'), ('last_week', DATE '2024-03-18', DATE '2024-03-24'),
  ('prev_week', DATE '2024-03-11', DATE '2024-03-17'), ('this_month', DATE '2024-03-01', DATE '2024-03-27'),
  ('last_month', DATE '2024-02-01', DATE '2024-02-29'), ('prev_month', DATE '2024-01-01', DATE '2024-01-31')),
projects AS (SELECT DISTINCT project FROM tracked_events)
SELECT p.project, q.period, q.period_start, q.period_end,
       (SELECT count(*) FROM tracked_events t WHERE t.project = p.project AND t.date BETWEEN q.period_start AND q.period_end) AS events,
       (SELECT count(DISTINCT nullif(distinct_id, '')) FROM tracked_events t WHERE t.project = p.project AND t.date BETWEEN q.period_start AND q.period_end) AS visitors
FROM projects p, periods q
"""

BACKFILL_DAILY_SQL = """
WITH runs AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2024-03-01', DATE '2024-04-03', INTERVAL 1 DAY) r(d)),
projects AS (SELECT DISTINCT project FROM tracked_events)
SELECT r.run_date, p.project,
  (SELECT count(*) FROM tracked_events t WHERE t.project = p.project AND t.date BETWEEN r.run_date - 7 AND r.run_date - 1) AS events,
  (SELECT count(DISTINCT nullif(distinct_id, '')) FROM tracked_events t WHERE t.project = p.project AND t.date BETWEEN r.run_date - 7 AND r.run_date - 1) AS visitors
FROM runs r, projects p
"""

RECENT_ACTIVE_COHORT_SQL = "WITH " + EVENTS_SQL + """,
reg AS (
  SELECT DISTINCT distinct_id FROM ev WHERE type IN ('profile_set', 'profile_set_once', 'track_signup')
    AND coalesce(nullif(json_extract_string(P, '$.userId'), ''), nullif(json_extract_string(P, '$.user_id'), ''),
                 nullif(json_extract_string(P, '$.uid'), '')) IS NOT NULL
),
v AS (
  SELECT distinct_id, max(created_at) AS last_view FROM tracked_events
  WHERE event = '$pageview' AND date BETWEEN DATE '2024-03-19' AND DATE '2024-03-19' AND distinct_id IN (SELECT distinct_id FROM reg)
  GROUP BY ALL
),
top AS (SELECT *, row_number() OVER (ORDER BY last_view DESC, distinct_id) AS position FROM v QUALIFY position <= 50),
em AS (
  SELECT distinct_id, arg_max(json_extract_string(P, '$.email'), (created_at, all_json)) AS email FROM ev
  WHERE json_extract_string(P, '$.email') <> '' GROUP BY ALL
)
SELECT CAST(position AS INTEGER) AS position, top.distinct_id, email, last_view FROM top JOIN em USING (distinct_id)
"""

SEARCH_EVENTS_SQL = """
SELECT distinct_id, event, created_at, referrer, all_json FROM tracked_events
WHERE project = 'shop_web' AND event = '$pageview' AND date BETWEEN DATE '2024-03-10' AND DATE '2024-03-16'
  AND (coalesce(contains(distinct_id, 'coupon'), false) OR coalesce(contains(url, 'coupon'), false)
       OR coalesce(contains(referrer, 'coupon'), false) OR coalesce(contains(all_json, 'coupon'), false))
"""

PAGE_EVENTS_SQL = """
WITH m AS (SELECT * FROM tracked_events WHERE project = 'shop_web' AND date = DATE '2024-03-15' AND hour = 20)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, all_json DESC) AS INTEGER) AS position,
       distinct_id, event, created_at, all_json, (SELECT count(*) FROM m) AS total
FROM m QUALIFY position <= 10
"""

UNION_DISTINCT_SQL = """
SELECT project, distinct_id FROM tracked_events WHERE date = DATE '2024-03-09'
UNION
SELECT project, distinct_id FROM tracked_events WHERE date = DATE '2024-03-10'
"""

GEO_ENRICH_SQL = """
WITH a AS (SELECT DISTINCT trim(split_part(ip, ',', 1)) AS ip FROM tracked_events),
b AS (
  SELECT ip, CASE WHEN regexp_full_match(ip, '\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}')
                   AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER) <= 255))
              THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                   + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_long
  FROM a
)
SELECT b.ip, b.ip_long, k.block_id, k.city, k.province, k.asn, k.isp
FROM b LEFT JOIN ip_blocks k ON b.ip_long BETWEEN k.start_ip AND k.end_ip
"""
