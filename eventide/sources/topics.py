"""Typed records from a broker archive of (topic, key, value) messages.

The archive holds four topics.  Each parser keeps the archive columns that
define arrival order (``arrival_ts``, ``record_id``) and drops malformed lines
with native expressions only, so the filter on ``topic`` reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.numbers import plain_number

APP_START_FIELDS = ["area", "uid", "os", "ch", "appid", "mid", "type", "vs", "ts"]
APP_START_SCHEMA = ", ".join(f"{f} string" for f in APP_START_FIELDS)


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.where(F.col("topic") == F.lit(topic))


def _fields(value: Column, sep: str = ",") -> Column:
    # Limit -1 keeps trailing empty fields, so "a,b," has three fields.
    return F.split(value, sep, -1)


def behavior_records(records: DataFrame) -> DataFrame:
    """``user_id,item_id,category_id,behavior,epoch_s`` lines of topic ``user_behavior``.

    Lines without exactly five comma-separated fields, or with a non-integer id
    or time, are dropped.  ``event_time`` is the epoch seconds in UTC.
    """
    p = _fields(F.col("value"))
    parsed = of_topic(records, "user_behavior").select(
        "record_id", "arrival_ts", F.size(p).alias("_n"),
        p.getItem(0).try_cast("bigint").alias("user_id"),
        p.getItem(1).try_cast("bigint").alias("item_id"),
        p.getItem(2).try_cast("bigint").alias("category_id"),
        p.getItem(3).alias("behavior"),
        p.getItem(4).try_cast("bigint").alias("epoch_s"),
    )
    return (parsed
            .where((F.col("_n") == 5) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                   & F.col("category_id").isNotNull() & F.col("epoch_s").isNotNull())
            .drop("_n")
            .withColumn("event_time", F.timestamp_seconds("epoch_s")))


def sensor_readings(records: DataFrame) -> DataFrame:
    """``id,epoch_s,temperature`` lines of topic ``sensor``; malformed lines dropped."""
    p = _fields(F.col("value"))
    parsed = of_topic(records, "sensor").select(
        "record_id", "arrival_ts", F.size(p).alias("_n"),
        p.getItem(0).alias("sensor_id"),
        p.getItem(1).try_cast("bigint").alias("epoch_s"),
        plain_number(p.getItem(2)).alias("temperature"),
    )
    return (parsed
            .where((F.col("_n") == 3) & F.col("epoch_s").isNotNull() & F.col("temperature").isNotNull())
            .drop("_n")
            .withColumn("event_time", F.timestamp_seconds("epoch_s")))


STRICT_JSON = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false", "allowNonNumericNumbers": "false"}


def _sole_json(value: Column, shape: str) -> Column:
    # Inside brackets and inside braces the text must be one value: what follows it fits only one of the two.
    listed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<{shape}>", STRICT_JSON)
    named = F.json_object_keys(F.concat(F.lit('{"x":'), value, F.lit("}")))
    return F.get(listed, 0).isNotNull() & named.isNotNull()


def json_object_valid(value: Column) -> Column:
    """True when the text is one JSON object and nothing else; white space around it and repeated keys are fine."""
    return _sole_json(value, "struct<_: string>")


def json_array_valid(value: Column) -> Column:
    """True when the text is one JSON array and nothing else but white space."""
    return _sole_json(value, "array<string>")


def app_starts(records: DataFrame, with_rejects: bool = False) -> DataFrame:
    """JSON app-start messages as text fields; absent fields are null.

    Without ``with_rejects`` only messages that parse as a JSON object are kept.
    With it, every message is returned with ``valid`` and ``raw``; rejects have
    null fields and keep the message text in ``raw``.
    """
    src = of_topic(records, "app_start")
    valid = json_object_valid(F.col("value"))
    parsed = F.from_json(F.col("value"), APP_START_SCHEMA)
    cols = [F.when(F.col("_valid"), parsed.getField(f)).alias(f) for f in APP_START_FIELDS]
    out = src.select("record_id", "arrival_ts", "value", valid.alias("_valid"), *cols)
    if with_rejects:
        return out.select(
            "record_id", "arrival_ts", F.col("_valid").alias("valid"),
            F.when(~F.col("_valid"), F.col("value")).alias("raw"), *APP_START_FIELDS)
    return out.where("_valid").drop("_valid", "value")


def app_starts_timed(records: DataFrame) -> DataFrame:
    """Valid app starts whose ``ts`` (epoch milliseconds as text) is an integer."""
    return (app_starts(records)
            .withColumn("ts_ms", F.col("ts").try_cast("bigint"))
            .where(F.col("ts_ms").isNotNull()))


def app_major_version(vs: Column) -> Column:
    """Integer before the first '.' of the version text; null when not all digits."""
    head = F.substring_index(vs, ".", 1)
    return F.when(head.rlike(r"^[0-9]+$"), head.try_cast("bigint"))


def named_events(records: DataFrame) -> DataFrame:
    """Topic ``named_event``: JSON with non-empty text ``name``, ``type`` 0 or 1, integer ``ts`` (ms)."""
    src = of_topic(records, "named_event")
    raw = F.from_json(F.col("value"), "name string, type string, ts string")
    out = src.select("record_id", "arrival_ts", json_object_valid(F.col("value")).alias("_valid"),
                     raw.alias("_r"))
    return (out
            .select("record_id", "arrival_ts", "_valid",
                    F.col("_r.name").alias("name"),
                    F.col("_r.type").alias("_type"),
                    F.col("_r.ts").alias("_ts"))
            .where(F.col("_valid") & F.col("name").isNotNull() & (F.col("name") != "")
                   & F.col("_type").isin("0", "1") & F.col("_ts").rlike(r"^-?[0-9]+$"))
            .select("record_id", "arrival_ts", "name",
                    F.col("_type").cast("int").alias("type"),
                    F.col("_ts").cast("bigint").alias("ts")))
