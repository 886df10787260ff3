"""Link, messaging and text jobs bound to a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import links, messaging, text
from eventide.session import scratch_path
from eventide.sources.changelog import debezium_changes
from eventide.sources.tables import read_table
from eventide.sources.tracked import with_event_json

CAMPAIGN_AS_OF = 1710892800
NEW_LINKS_AS_OF = 1711929600
SLICE_BEGIN, SLICE_END = 6, 15
# Message template and its fixed inputs for the rendering job.
RENDER = dict(
    template="Hi ___nickname___, ___greeting___ Use ___coupon___ in ___city___ before ___send_date___. "
             "From ___owner___ ___signature___",
    owner="growth-team",
    args={"greeting": "your ___city___ store has news."},
    send_date="2024-03-20",
    addon={"signature": "(reply STOP to opt out)", "coupon": "no coupon"},
    tracking_base="https://t.tracker.example.test/sa.gif",
)
RECALL = dict(template="Hello ___nickname___, ___offer___", args={"offer": "___coupon___ in ___city___"})


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def resolve_links(spark, base):
    return links.resolve_links(_t(spark, base, "link_hits"), _t(spark, base, "short_links"))


def link_stats(spark, base):
    return links.link_stats(_t(spark, base, "short_links"), _t(spark, base, "link_hits"))


def group_stats(spark, base):
    return links.group_stats(_t(spark, base, "link_hits"), _t(spark, base, "short_links"))


def rank_within(spark, base):
    return links.rank_within(_t(spark, base, "short_links"), _t(spark, base, "link_hits"))


def integer_avg(spark, base):
    return links.integer_avg(_t(spark, base, "link_hits"))


def tag_urls(spark, base):
    return links.tag_urls(_t(spark, base, "short_links"))


def new_links(spark, base):
    """Every stored link's tagged URL that has no entry unexpired at the reference time."""
    sl = _t(spark, base, "short_links")
    return links.new_links(sl, sl, NEW_LINKS_AS_OF)


def blacklist_state(spark, base):
    return messaging.blacklist_state(_t(spark, base, "blacklist_commands"))


def suppress_messages(spark, base):
    state = messaging.blacklist_state(_t(spark, base, "blacklist_commands"))
    return messaging.suppress_messages(_t(spark, base, "outbound_messages"), state)


def campaign_status(spark, base):
    return messaging.campaign_status(_t(spark, base, "outbound_messages"), CAMPAIGN_AS_OF)


def snapshot_cohort(spark, base):
    return messaging.snapshot_cohort(_t(spark, base, "cohort_members"))


def decode_codes(spark, base):
    return messaging.decode_codes(_t(spark, base, "outbound_messages"), messaging.code_table(spark))


def render_messages(spark, base):
    return messaging.render_messages(_t(spark, base, "cohort_members"), **RENDER)


def launch_campaign(spark, base):
    """Every current audience member with the recall message, or why none is sent; stored as outbox and audit tables."""
    decided = messaging.launch_campaign(_t(spark, base, "cohort_members"), _t(spark, base, "blacklist_commands"), **RECALL)
    stored = messaging.store_campaign(decided, scratch_path(spark, "campaign"))
    return stored.select("group_id", "data_key", "member_id", "decision", "message")


def word_count(spark, base):
    return text.word_count(_t(spark, base, "outbound_messages"), "content")


def slice_text(spark, base):
    m = _t(spark, base, "outbound_messages")
    return m.select("message_id", text.slice_text(F.col("content"), SLICE_BEGIN, SLICE_END).alias("snippet"))


def split_words(spark, base):
    return text.split_words(_t(spark, base, "outbound_messages"), "message_id", "content")


def amount_texts(spark: SparkSession, base: str) -> DataFrame:
    """Raw amount-like texts: product prices from change messages, amounts and keywords of events."""
    prices = (debezium_changes(_t(spark, base, "changelog_messages"), ["products"])
              .select(F.col("after")["price"].alias("raw")))
    ev = with_event_json(_t(spark, base, "tracked_events"))
    props = ev.select(F.explode(F.array(F.get_json_object("all_json", "$.properties.amount"),
                                        F.get_json_object("all_json", "$.properties.keyword"))).alias("raw"))
    return prices.unionByName(props)


def normalize_amounts(spark, base):
    return text.normalize_amounts(amount_texts(spark, base))


RESOLVE_LINKS_SQL = """
WITH cur AS (
  SELECT short_url, arg_max((link_id, long_url, expired_at), (expired_at IS NOT NULL, expired_at, link_id)) AS l
  FROM short_links GROUP BY short_url
)
SELECT h.hit_id, h.short_url, l[1] AS link_id, l[2] AS long_url,
       CASE WHEN l IS NULL THEN 'fail' WHEN l[3] IS NULL OR l[3] > h.created_at THEN 'success' ELSE 'expired' END AS status
FROM link_hits h LEFT JOIN cur USING (short_url)
"""

LINK_STATS_SQL = """
SELECT s.short_url,
       (SELECT count(*) FROM link_hits h WHERE h.short_url = s.short_url AND kind = 'visit') AS visits,
       (SELECT count(*) FROM link_hits h WHERE h.short_url = s.short_url AND kind = 'read') AS reads
FROM (SELECT DISTINCT short_url FROM short_links) s
"""

GROUP_STATS_SQL = """
WITH p AS (SELECT short_url, arg_max(project, link_id) AS project FROM short_links GROUP BY ALL)
SELECT p.project, count(*) AS visits, CAST(sum(cost_time) AS BIGINT) AS total_cost, avg(cost_time) AS avg_cost
FROM link_hits h LEFT JOIN p USING (short_url) WHERE h.kind = 'visit' GROUP BY p.project
"""

RANK_WITHIN_SQL = """
WITH v AS (SELECT s.link_id, s.project, s.short_url,
                  (SELECT count(*) FROM link_hits h WHERE h.kind = 'visit' AND h.short_url = s.short_url) AS visits
           FROM short_links s)
SELECT *, CAST(rank() OVER (PARTITION BY project ORDER BY visits DESC) AS INTEGER) AS rank FROM v
"""

INTEGER_AVG_SQL = """
SELECT short_url, CAST(trunc(sum(cost_time) / count(cost_time)) AS BIGINT) AS avg_cost
FROM link_hits WHERE kind = 'visit' GROUP BY short_url
"""

BLACKLIST_STATE_SQL = """
WITH c AS (
  SELECT *, min(CASE WHEN status = 45 THEN (created_at, command_id) END) OVER (PARTITION BY project, key, type_id) AS lk
  FROM blacklist_commands
),
a AS (SELECT * FROM c WHERE lk IS NULL OR (created_at, command_id) <= lk)
SELECT project, key, type_id,
       arg_max(status, (created_at, command_id)) FILTER (status <> 0) AS status,
       arg_max(reason_id, (created_at, command_id)) FILTER (reason_id <> 0) AS reason_id,
       arg_min_null(owner, (created_at, command_id)) AS owner,
       arg_max_null(owner, (created_at, command_id)) AS latest_owner,
       count(*) AS applied, arg_max(created_at, (created_at, command_id)) AS updated_at,
       coalesce(list(reason_id ORDER BY created_at, command_id) FILTER (reason_id <> 0), []) AS reasons
FROM a GROUP BY ALL
"""

SUPPRESS_MESSAGES_SQL = """
WITH c AS (
  SELECT *, min(CASE WHEN status = 45 THEN (created_at, command_id) END) OVER (PARTITION BY project, key, type_id) AS lk
  FROM blacklist_commands
),
s AS (
  SELECT project, key, type_id, arg_max(status, (created_at, command_id)) FILTER (status <> 0) AS status
  FROM c WHERE lk IS NULL OR (created_at, command_id) <= lk GROUP BY ALL
),
j AS (
  SELECT m.message_id, m.noti_group_id, m.level, s.status,
         coalesce(list_contains(CASE WHEN m.level = 49 THEN [0] WHEN m.level IN (50, 51) THEN [40, 42, 45]
                                     WHEN m.level = 52 THEN [40, 41, 45, 54] ELSE [40, 41, 45] END, s.status), false) AS blocked
  FROM outbound_messages m LEFT JOIN s ON m.project = s.project AND m.key = s.key AND m.type = s.type_id
)
SELECT message_id, noti_group_id, level, blocked, CASE WHEN blocked THEN status END AS blocking_status FROM j
"""

CAMPAIGN_STATUS_SQL = """
SELECT noti_group_id, count(*) AS total,
       count(*) FILTER (status = 8 AND send_at IS NOT NULL AND send_at <= 1710892800) AS due,
       count(*) FILTER (status = 26) AS sent, count(*) FILTER (status = 27) AS failed
FROM outbound_messages GROUP BY ALL
"""

SNAPSHOT_COHORT_SQL = """
WITH latest AS (SELECT group_id, max(group_list_id) AS v FROM cohort_members GROUP BY ALL),
m AS (
  SELECT c.group_id, c.data_key, arg_min((c.data_index, c.data_json), c.data_index) AS r
  FROM cohort_members c JOIN latest l ON c.group_id = l.group_id AND c.group_list_id = l.v
  WHERE c.enable <> 10 GROUP BY ALL
),
n AS (
  SELECT group_id, data_key, r[2] AS data_json,
         row_number() OVER (PARTITION BY group_id ORDER BY r[1], data_key) AS data_index,
         count(*) OVER (PARTITION BY group_id) AS list_count
  FROM m
)
SELECT n.group_id, (SELECT max(group_list_id) FROM cohort_members) + dense_rank() OVER (ORDER BY n.group_id) AS group_list_id,
       CAST(data_index AS INTEGER) AS data_index, data_key, data_json, list_count
FROM n
"""

DECODE_CODES_SQL = """
SELECT message_id,
       CASE level WHEN 49 THEN 'emergency' WHEN 50 THEN 'chat' WHEN 51 THEN 'notification' WHEN 52 THEN 'operations'
                  WHEN 53 THEN 'promotion' END AS level_name,
       CASE status WHEN 8 THEN 'due' WHEN 26 THEN 'sent' WHEN 27 THEN 'failed' END AS status_name,
       CASE type WHEN 1 THEN 'email' WHEN 2 THEN 'phone' WHEN 3 THEN 'chat' END AS type_name
FROM outbound_messages
"""

SLICE_TEXT_SQL = """
SELECT message_id,
       CASE WHEN content IS NULL THEN NULL
            WHEN least(greatest(6, 0), length(content)) >= least(greatest(15, 0), length(content)) THEN ''
            ELSE substring(content, least(greatest(6, 0), length(content)) + 1,
                           least(greatest(15, 0), length(content)) - least(greatest(6, 0), length(content))) END AS snippet
FROM outbound_messages
"""

TAG_URLS_SQL = """
WITH p AS (
  SELECT link_id, long_url,
         concat_ws('&',
           CASE WHEN utm_source <> '' THEN 'utm_source=' || replace(url_encode(utm_source), '%2F', '/') END,
           CASE WHEN utm_medium <> '' THEN 'utm_medium=' || replace(url_encode(utm_medium), '%2F', '/') END,
           CASE WHEN utm_content <> '' THEN 'utm_content=' || replace(url_encode(utm_content), '%2F', '/') END,
           CASE WHEN utm_campaign <> '' THEN 'utm_campaign=' || replace(url_encode(utm_campaign), '%2F', '/') END,
           CASE WHEN utm_term <> '' THEN 'utm_term=' || replace(url_encode(utm_term), '%2F', '/') END) AS q
  FROM short_links
)
SELECT link_id, CASE WHEN q = '' THEN long_url WHEN contains(long_url, '?') THEN long_url || '&' || q
                     ELSE long_url || '?' || q END AS tagged_url
FROM p
"""

LAUNCH_CAMPAIGN_SQL = """
WITH latest AS (SELECT group_id, max(group_list_id) AS group_list_id FROM cohort_members GROUP BY ALL),
m AS (
  SELECT c.* FROM cohort_members c JOIN latest USING (group_id, group_list_id) WHERE enable <> 10
  QUALIFY row_number() OVER (PARTITION BY group_id, data_key ORDER BY data_index, member_id) = 1
),
s AS (
  SELECT project, key, CASE WHEN bool_or(status = 45) THEN 45
                            ELSE arg_max(status, (created_at, command_id)) FILTER (status <> 0) END AS status
  FROM blacklist_commands WHERE type_id = 1 GROUP BY ALL
),
j AS (
  SELECT m.*, s.status, CASE WHEN json_valid(data_json) THEN data_json END AS d
  FROM m LEFT JOIN s ON m.project = s.project AND m.data_key = s.key
),
t AS (SELECT *, 'Hello ' || (d ->> 'nickname') || ', ' || (d ->> 'coupon') || ' in ' || (d ->> 'city') AS text FROM j)
SELECT group_id, data_key, member_id,
       CASE WHEN status IN (40, 41, 45) THEN 'blocked' WHEN text IS NULL THEN 'incomplete' ELSE 'send' END AS decision,
       CASE WHEN decision = 'send' THEN text END AS message
FROM t
"""
