"""Stored tracker events with their raw JSON decoded once.

``with_event_json`` parses ``all_json`` a single time into a struct holding the
top-level identity fields and the properties the jobs read (all as text), adds
the event order used by every per-visitor job and keeps only rows whose JSON
is an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sources.topics import json_object_valid

# Properties read by the tracking jobs, as text.
PROPERTY_FIELDS = [
    "$time", "$lib", "$os", "$model", "$screen_width", "$url", "$title", "$device_id", "imei", "idfa",
    "$is_first_day", "userId", "user_id", "uid", "email", "product_id", "amount", "keyword",
    "utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term",
    "$latest_utm_source", "$latest_utm_medium", "$latest_utm_campaign", "$latest_utm_content", "$latest_utm_term",
]
TOP_FIELDS = ["distinct_id", "type", "event", "_track_id", "anonymous_id", "map_id", "original_id"]

EVENT_JSON_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in TOP_FIELDS]
    + [T.StructField("lib", T.StructType([T.StructField("$lib", T.StringType())])),
       T.StructField("properties", T.StructType([T.StructField(f, T.StringType()) for f in PROPERTY_FIELDS]))])

IDENTITY_TYPES = ("profile_set", "profile_set_once", "track_signup")
UTM_FIELDS = ["source", "medium", "campaign", "content", "term"]


def prop(name: str) -> Column:
    """A property of the decoded event as text."""
    return F.col("j.properties").getField(name)


def top(name: str) -> Column:
    return F.col("j").getField(name)


def nonempty(c: Column) -> Column:
    """The value when it is neither null nor ''; else null."""
    return F.when(c != "", c)


def with_event_json(events: DataFrame) -> DataFrame:
    """Rows whose ``all_json`` is a JSON object, with ``j`` (decoded) and ``ord`` (event order).

    Event order is ``(created_at, properties.$time, all_json)``; ``ord`` is a
    struct so that ``max_by``/``min_by`` can take the last or first row.
    """
    parsed = (events.where(json_object_valid(F.col("all_json")))
              .withColumn("j", F.from_json("all_json", EVENT_JSON_SCHEMA)))
    order = F.struct(F.col("created_at"), prop("$time").try_cast("bigint").alias("ptime"), F.col("all_json"))
    return parsed.withColumn("ord", order)


def login_user_id() -> Column:
    """``userId`` if non-empty, else ``user_id`` if non-empty, else ``uid`` (null when all are empty)."""
    return F.coalesce(nonempty(prop("userId")), nonempty(prop("user_id")), nonempty(prop("uid")))


def property_keys(all_json: Column) -> Column:
    """Keys of the properties object in document order (null when absent or not an object)."""
    return F.json_object_keys(F.get_json_object(all_json, "$.properties"))
