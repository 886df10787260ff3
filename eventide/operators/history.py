"""Importing flat exports of another analytics product into the tracker's event and user shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.times import utc_date, utc_hour
from eventide.sources.topics import json_object_valid

EVENT_EXPORT_SCHEMA = "distinct_id string, event string, type string, time bigint, project string, properties string"
USER_EXPORT_SCHEMA = "first_id string, second_id string, profile string"


def lib_by_id_length(distinct_id: Column) -> Column:
    """Library guessed from the id length: 16 or 51 to 64 characters is ``js``, 39 to 46 ``MiniProgram``."""
    n = F.length(distinct_id)
    return (F.when((n == 16) | n.between(51, 64), F.lit("js"))
            .when(n.between(39, 46), F.lit("MiniProgram")))


def import_history(event_lines: DataFrame, user_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Event rows in the fact-table shape and user rows in the user-table shape.

    Lines that are not one JSON object are left out, and so are events whose
    ``properties`` are given but are no JSON object.

    For users, ``second_id`` becomes the id and ``first_id`` its alias
    (``original_id``); the login user id comes from the profile.
    """
    ev = (event_lines.where(json_object_valid(F.col("value")))
          .select(F.from_json("value", EVENT_EXPORT_SCHEMA).alias("e")).select("e.*")
          .where(F.col("properties").isNull() | json_object_valid(F.col("properties"))))
    created = F.floor(F.col("time") / 1000).cast("bigint")
    lib = lib_by_id_length(F.col("distinct_id"))
    all_json = F.to_json(F.struct(F.col("distinct_id"), F.col("type"), F.col("event"),
                                  F.struct(lib.alias("$lib")).alias("lib"),
                                  F.try_parse_json(F.coalesce(F.col("properties"), F.lit("{}"))).alias("properties")))
    events = ev.select(
        F.lit(0).cast("bigint").alias("track_id"), "distinct_id", lib.alias("lib"), "event",
        F.coalesce("type", F.lit("track")).alias("type"), all_json.alias("all_json"),
        F.lit("normal").alias("remark"), created.alias("created_at"),
        utc_date(created).alias("date"), utc_hour(created).alias("hour"),
        "project")
    us = (user_lines.where(json_object_valid(F.col("value")))
          .select(F.from_json("value", USER_EXPORT_SCHEMA).alias("u")).select("u.*"))
    uid = F.coalesce(*[F.when(F.get_json_object("profile", f"$.{k}") != "", F.get_json_object("profile", f"$.{k}"))
                       for k in ("userId", "user_id", "uid")])
    users = us.select(F.col("second_id").alias("distinct_id"), lib_by_id_length(F.col("second_id")).alias("lib"),
                      F.lit(None).cast("string").alias("map_id"), F.col("first_id").alias("original_id"),
                      uid.alias("user_id"), F.col("profile"))
    return events, users
