"""Decoding logged tracking requests into event rows.

A request carries one event in ``data`` or several in ``data_list``: text that
is percent-encoded or not, base64 of JSON or of gzipped JSON.  Percent and
base64 decoding and all JSON work are native expressions; only the gunzip and
UTF-8 step runs in Python, as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventide.functions.times import utc_date, utc_hour
from eventide.session import ship_package
from eventide.sources.topics import json_array_valid, json_object_valid

AGENT_LIMIT = 2047
EVENT_SCHEMA = ("distinct_id string, type string, event string, _track_id string, "
                "lib struct<`$lib`: string>, properties struct<`$lib`: string>")


def _gunzip_series(payload: pd.Series) -> pd.Series:
    """Bytes as UTF-8 text, gunzipped first when they carry the gzip magic; null when undecodable."""
    def one(b):
        if b is None:
            return None
        try:
            raw = gzip.decompress(b) if b[:2] == b"\x1f\x8b" else b
            return raw.decode("utf-8")
        except (OSError, EOFError, zlib.error, UnicodeDecodeError):
            return None
    return payload.map(one)


_GUNZIP = []


def gunzip_text(col: Column) -> Column:
    """Arrow-batched pandas UDF over a binary column (created on first use)."""
    ship_package()
    if not _GUNZIP:
        _GUNZIP.append(pandas_udf(_gunzip_series, "string"))
    return _GUNZIP[0](col)


def payload_text(field: Column) -> Column:
    """Percent-decode ('+' stays '+'), base64-decode, gunzip when gzipped, read as UTF-8."""
    pct = F.try_url_decode(F.replace(field, F.lit("+"), F.lit("%2B")))
    raw = F.try_to_binary(pct, F.lit("base64"))
    return F.when(raw.isNotNull(), gunzip_text(raw))


def decode_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(events, rejects)`` of logged requests.

    Requests need a project and a ``data`` or ``data_list`` field
    (``data_list`` wins).  A request failing a decoding step is rejected
    whole; an event without a text ``distinct_id`` is rejected alone.
    """
    is_list = F.col("data_list").isNotNull()
    field = F.when(is_list, F.col("data_list")).otherwise(F.col("data"))
    r = requests.select("*", is_list.alias("_list"), field.alias("_field"))
    eligible = r.where(F.col("project").isNotNull() & F.col("_field").isNotNull())
    decoded = eligible.withColumn("_text", payload_text(F.col("_field")))
    text = F.col("_text")
    items = (F.when(F.col("_list") & json_array_valid(text), F.from_json(text, "array<string>"))
             .when(~F.col("_list") & json_object_valid(text), F.array(text)))
    staged = decoded.withColumn("_items", items)
    bad_request = (staged.where(F.col("_items").isNull())
                   .select("request_id", F.lit(None).cast("int").alias("event_index"),
                           F.when(F.col("_text").isNull(), F.lit("undecodable payload"))
                           .otherwise(F.lit("not JSON of the expected shape")).alias("reason")))
    ev = staged.where(F.col("_items").isNotNull()).select(
        "request_id", "project", "received_at", "remark_arg", "user_agent", "remote_addr", "forwarded_for",
        F.posexplode("_items").alias("event_index", "all_json"))
    text_id = F.schema_of_variant(F.from_json("all_json", "distinct_id variant")["distinct_id"]) == "STRING"
    ev = ev.withColumn("_ok", F.coalesce(text_id, F.lit(False)))
    bad_event = ev.where(~F.col("_ok")).select("request_id", F.col("event_index").cast("int"),
                                               F.lit("event without a text distinct_id").alias("reason"))
    j = F.from_json("all_json", EVENT_SCHEMA)
    agent = F.substring(F.col("user_agent"), 1, AGENT_LIMIT)
    remark = (F.when(F.coalesce(F.lower(agent).contains("spider"), F.lit(False)), F.lit("spider"))
              .otherwise(F.coalesce(F.col("remark_arg"), F.lit("normal"))))
    events = (ev.where(F.col("_ok")).withColumn("j", j)
              .select("request_id", F.col("event_index").cast("int"), "project",
                      F.col("j.distinct_id").alias("distinct_id"), F.col("j.type").alias("type"),
                      F.col("j.event").alias("event"),
                      F.coalesce(F.col("j._track_id").try_cast("bigint"), F.lit(0).cast("bigint")).alias("track_id"),
                      F.coalesce(F.col("j.lib").getField("$lib"), F.col("j.properties").getField("$lib")).alias("lib"),
                      F.coalesce("forwarded_for", "remote_addr").alias("ip"), agent.alias("user_agent"),
                      remark.alias("remark"), F.unix_seconds("received_at").alias("created_at"),
                      utc_date(F.unix_seconds("received_at")).alias("date"),
                      utc_hour(F.unix_seconds("received_at")).alias("hour"), "all_json"))
    no_payload = r.where(F.col("project").isNull() | F.col("_field").isNull()).select(
        "request_id", F.lit(None).cast("int").alias("event_index"),
        F.when(F.col("project").isNull(), F.lit("no project")).otherwise(F.lit("no payload")).alias("reason"))
    return events, bad_request.unionByName(bad_event).unionByName(no_payload)
