"""Device and user tables upserted from new days of events.

Instead of the final values, the stored table keeps, per key and attribute,
the ordered candidates that decide them: the last usable value with its event
order and the first row's value with its order.  Merging new events is then a
max/min over the stored candidates and those of the new rows, so rerunning
over new days leaves settled keys unchanged and gives the same table as one
run over all days.  Versions are numbered by batch id; replays are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.tracking import DEVICE_ATTRIBUTES, _attribute, identity_rows
from eventide.sources.tracked import login_user_id, top
from eventide.streaming.upserts import committed_versions

DEVICE_KEY = ["project", "distinct_id"]
USER_KEY = ["project", "distinct_id", "lib", "map_id", "original_id"]


def _candidate(value: Column) -> Column:
    return F.struct(F.col("ord").alias("o"), value.alias("v"))


def device_state(events: DataFrame) -> DataFrame:
    """Per device: last usable and first candidate of every attribute, and the time span."""
    aggs = []
    for name, source, placeholders in DEVICE_ATTRIBUTES:
        expr = _attribute(source)
        usable = expr.isNotNull() & (expr != "")
        for p in placeholders:
            usable = usable & (expr != p)
        aggs += [F.max(F.when(usable, _candidate(expr))).alias(f"{name}__last"),
                 F.min(_candidate(expr)).alias(f"{name}__first")]
    return events.groupBy(*DEVICE_KEY).agg(*aggs, F.min("created_at").alias("first_at"),
                                           F.max("created_at").alias("last_at"))


def merge_device_state(state: DataFrame) -> DataFrame:
    aggs = []
    for name, _source, _p in DEVICE_ATTRIBUTES:
        aggs += [F.max(f"{name}__last").alias(f"{name}__last"), F.min(f"{name}__first").alias(f"{name}__first")]
    return state.groupBy(*DEVICE_KEY).agg(*aggs, F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def device_profiles_from_state(state: DataFrame) -> DataFrame:
    return state.select(*DEVICE_KEY, *[F.coalesce(F.col(f"{n}__last.v"), F.col(f"{n}__first.v")).alias(n)
                                       for n, _s, _p in DEVICE_ATTRIBUTES], "first_at", "last_at")


def user_state(events: DataFrame) -> DataFrame:
    rows = identity_rows(events).withColumn("_uid", login_user_id()) \
        .withColumn("_profile", F.get_json_object("all_json", "$.properties"))
    return (rows.groupBy("project", "distinct_id", top("lib").getField("$lib").alias("lib"),
                         top("map_id").alias("map_id"), top("original_id").alias("original_id"))
            .agg(F.max(F.when(F.col("_uid").isNotNull(), _candidate(F.col("_uid")))).alias("user_id__last"),
                 F.max(F.when(F.col("type") == "profile_set", _candidate(F.col("_profile")))).alias("profile__last"),
                 F.min("created_at").alias("created_at"), F.max("created_at").alias("updated_at")))


def merge_user_state(state: DataFrame) -> DataFrame:
    return state.groupBy(*USER_KEY).agg(F.max("user_id__last").alias("user_id__last"),
                                        F.max("profile__last").alias("profile__last"),
                                        F.min("created_at").alias("created_at"),
                                        F.max("updated_at").alias("updated_at"))


def user_profiles_from_state(state: DataFrame) -> DataFrame:
    return state.select(*USER_KEY, F.col("user_id__last.v").alias("user_id"), F.col("profile__last.v").alias("profile"),
                        "created_at", "updated_at")


class ProfileStore:
    """A keyed profile table kept as mergeable state, one version per batch."""

    def __init__(self, root: str, kind: str = "device"):
        self.root = root.rstrip("/")
        if kind == "device":
            self.state, self.merge, self.final = device_state, merge_device_state, device_profiles_from_state
        else:
            self.state, self.merge, self.final = user_state, merge_user_state, user_profiles_from_state

    def _path(self, version: int) -> str:
        return f"{self.root}/v_{version:012d}"

    def upsert(self, events: DataFrame, batch_id: int) -> bool:
        """Merge a batch of parsed events (``with_event_json`` rows); False when already applied."""
        spark = events.sparkSession
        version = batch_id + 1
        done = committed_versions(spark, self.root)
        if done and version <= done[-1]:
            return False
        new = self.state(events)
        if done:
            new = self.merge(spark.read.parquet(self._path(done[-1])).unionByName(new))
        new.write.mode("overwrite").parquet(self._path(version))
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        return self.final(spark.read.parquet(self._path(committed_versions(spark, self.root)[-1])))
