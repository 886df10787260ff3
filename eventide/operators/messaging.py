"""Opt-out lists, message suppression, campaign status, audience snapshots and rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.keyed import carry_before, in_bucket, with_bucket
from eventide.operators.templates import filled
from eventide.sources.topics import json_object_valid

LOCKED = 45
CONTACT_KEY = ["project", "key", "type_id"]

# Opt-out statuses that block each message level; any other level uses DEFAULT_BLOCKING.
BLOCKING_BY_LEVEL = {49: [0], 50: [40, 42, 45], 51: [40, 42, 45], 52: [40, 41, 45, 54]}
DEFAULT_BLOCKING = [40, 41, 45]

# Code names per role: level, status and type.
CODE_NAMES = [
    ("level", 49, "emergency"), ("level", 50, "chat"), ("level", 51, "notification"),
    ("level", 52, "operations"), ("level", 53, "promotion"),
    ("status", 8, "due"), ("status", 26, "sent"), ("status", 27, "failed"),
    ("type", 1, "email"), ("type", 2, "phone"), ("type", 3, "chat"),
]


def applied_commands(commands: DataFrame) -> DataFrame:
    """Commands that take effect: those up to and including a contact's first locking command."""
    order = F.struct("created_at", "command_id")
    lock = F.min(F.when(F.col("status") == LOCKED, order)).over(Window.partitionBy(*CONTACT_KEY))
    return (commands.withColumn("_ord", order).withColumn("_lock", lock)
            .where(F.col("_lock").isNull() | (F.col("_ord") <= F.col("_lock"))))


def blacklist_state(commands: DataFrame) -> DataFrame:
    """Current opt-out state per contact; status 0 and reason 0 keep the previous value."""
    a = applied_commands(commands)
    ordv = F.col("_ord")
    return (a.groupBy(*CONTACT_KEY)
            .agg(F.max_by("status", F.when(F.col("status") != 0, ordv)).alias("status"),
                 F.max_by("reason_id", F.when(F.col("reason_id") != 0, ordv)).alias("reason_id"),
                 F.min_by("owner", ordv).alias("owner"),
                 F.max_by("owner", ordv).alias("latest_owner"),
                 F.count(F.lit(1)).alias("applied"),
                 F.max_by("created_at", ordv).alias("updated_at"),
                 F.array_sort(F.collect_list(F.when(F.col("reason_id") != 0, F.struct(ordv, F.col("reason_id")))))
                 .alias("_r"))
            .select(*CONTACT_KEY, "status", "reason_id", "owner", "latest_owner", "applied", "updated_at",
                    F.transform("_r", lambda x: x["reason_id"]).alias("reasons")))


def blocking_statuses(level: Column) -> Column:
    expr = None
    for lv, statuses in BLOCKING_BY_LEVEL.items():
        arr = F.array(*[F.lit(s) for s in statuses])
        expr = F.when(level == lv, arr) if expr is None else expr.when(level == lv, arr)
    return expr.otherwise(F.array(*[F.lit(s) for s in DEFAULT_BLOCKING]))


def suppress_messages(messages: DataFrame, state: DataFrame) -> DataFrame:
    """Every message with whether its recipient's opt-out status blocks its level."""
    st = state.select("project", "key", F.col("type_id").alias("type"), F.col("status").alias("_status"))
    j = messages.join(st, ["project", "key", "type"], "left")
    blocked = F.coalesce(F.array_contains(blocking_statuses(F.col("level")), F.col("_status")), F.lit(False))
    return j.select("message_id", "noti_group_id", "level", blocked.alias("blocked"),
                    F.when(blocked, F.col("_status")).alias("blocking_status"))


def campaign_status(messages: DataFrame, as_of: int) -> DataFrame:
    """Per campaign group: total, due by ``as_of``, sent and failed messages."""
    st = F.col("status")
    return messages.groupBy("noti_group_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if((st == 8) & F.col("send_at").isNotNull() & (F.col("send_at") <= as_of)).alias("due"),
        F.count_if(st == 26).alias("sent"), F.count_if(st == 27).alias("failed"))


def snapshot_cohort(members: DataFrame, index_bucket: int = 100_000) -> DataFrame:
    """Each audience's latest version stored again as a new version with members renumbered from 1.

    Members are renumbered per group in chunks of ``index_bucket`` old
    indexes, with the counts of earlier chunks carried forward, so a large
    audience is not numbered by a single task.
    """
    latest = members.groupBy("group_id").agg(F.max("group_list_id").alias("group_list_id"))
    rows = (members.join(latest, ["group_id", "group_list_id"], "left_semi").where(F.col("enable") != 10)
            .groupBy("group_id", "data_key")
            .agg(F.min_by(F.struct("data_index", "data_json"), "data_index").alias("m"))
            .select("group_id", "data_key", "m.data_index", "m.data_json"))
    groups = latest.select("group_id")
    new_ids = groups.select("group_id", F.dense_rank().over(Window.orderBy("group_id")).alias("_r"))
    top_id = members.groupBy().agg(F.max("group_list_id").alias("_max")).withColumn("_k", F.lit(1))
    new_ids = (new_ids.withColumn("_k", F.lit(1)).join(F.broadcast(top_id), "_k")
               .select("group_id", (F.col("_max") + F.col("_r")).alias("new_list_id")))
    b = carry_before(with_bucket(rows, "data_index", index_bucket), ["group_id"],
                     {"_before": (F.count(F.lit(1)), "sum")})
    pos = F.coalesce("_before", F.lit(0)) + F.row_number().over(in_bucket(["group_id"], ["data_index", "data_key"]))
    numbered = b.select("group_id", "data_key", "data_json", pos.cast("int").alias("new_index"))
    counts = rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("list_count"))
    return (numbered.join(new_ids, "group_id").join(counts, "group_id")
            .select("group_id", F.col("new_list_id").alias("group_list_id"), F.col("new_index").alias("data_index"),
                    "data_key", "data_json", "list_count"))


def code_table(spark) -> DataFrame:
    return spark.createDataFrame(CODE_NAMES, "role string, code int, name string")


def decode_codes(messages: DataFrame, codes: DataFrame) -> DataFrame:
    """Level, status and type names from one code table joined in three roles (a fixed, tiny table)."""
    out = messages.select("message_id", "level", "status", "type")
    for role, col in (("level", "level"), ("status", "status"), ("type", "type")):
        c = F.broadcast(codes.where(F.col("role") == role).select(F.col("code").alias(col),
                                                                  F.col("name").alias(f"{role}_name")))
        out = out.join(c, col, "left")
    return out.select("message_id", "level_name", "status_name", "type_name")


def member_data(data_json: Column) -> Column:
    """The member's values as text by name; null when the text is no JSON object."""
    return F.when(json_object_valid(data_json), F.from_json(data_json, "map<string,string>"))


def render_messages(members: DataFrame, template: str, owner: str, args: dict[str, str], send_date: str,
                    addon: dict[str, str], tracking_base: str) -> DataFrame:
    """Fill ``___name___`` placeholders of ``template`` for each enabled member.

    A name takes the first value among the owner (``owner``), the template
    arguments, the member's data, the send date (``send_date``) and the add-on
    data.  Values may hold further placeholders, to any depth.  A message with
    a name that has no value, or needs itself, is null, and ``unfilled`` tells
    the name.  Each message gets a tracking URL whose ``data`` parameter is
    base64 JSON of an event, in the form the beacon decoder reads.
    """
    text = filled(template, member_data(F.col("data_json")), {**args, "owner": owner}, {**addon, "send_date": send_date})
    payload = F.to_json(F.struct(F.col("data_key").alias("distinct_id"), F.lit("track").alias("type"),
                                 F.lit("message_open").alias("event"),
                                 F.struct(F.col("group_id").alias("group_id"),
                                          F.col("group_list_id").alias("group_list_id")).alias("properties")))
    url = F.concat(F.lit(tracking_base), F.lit("?project="), F.col("project"), F.lit("&data="),
                   F.url_encode(F.base64(F.encode(payload, "UTF-8"))))
    return (members.where(F.col("enable") != 10).withColumn("_filled", text)
            .select("project", "group_id", "group_list_id", "data_index", "data_key",
                    F.col("_filled.text").alias("message"), url.alias("tracking_url"), F.col("_filled.unfilled")))


def current_members(members: DataFrame) -> DataFrame:
    """Enabled members of each audience's latest version, one row per ``data_key``: the first by index."""
    latest = members.groupBy("group_id").agg(F.max("group_list_id").alias("group_list_id"))
    kept = members.join(latest, ["group_id", "group_list_id"], "left_semi").where(F.col("enable") != 10)
    row = F.struct("data_index", "member_id", "project", "data_json")
    return kept.groupBy("group_id", "data_key").agg(F.min(row).alias("m")).select("group_id", "data_key", "m.*")


def opt_out_status(commands: DataFrame) -> DataFrame:
    """``project, key, status``: the last status that is not 0; a lock stays whatever follows."""
    status = F.col("status")
    last = F.max_by(status, F.when(status != 0, F.struct("created_at", "command_id")))
    return commands.groupBy("project", "key").agg(F.when(F.bool_or(status == LOCKED), LOCKED).otherwise(last).alias("status"))


def launch_campaign(members: DataFrame, commands: DataFrame, template: str, args: dict[str, str], type_id: int = 1) -> DataFrame:
    """A decision and message for every current member of every audience.

    ``blocked``: the member opted out of promotions for this type of contact.
    ``incomplete``: the member's data is no JSON object, or some placeholder
    has no value or needs itself.  Only ``send`` has a message.
    """
    status = opt_out_status(commands.where(F.col("type_id") == type_id)).withColumnRenamed("key", "data_key")
    data = member_data(F.col("data_json"))
    found = (current_members(members).join(status, ["project", "data_key"], "left")
             .withColumn("_data", data).withColumn("_text", filled(template, F.col("_data"), args)["text"]))
    decision = (F.when(F.col("status").isin(DEFAULT_BLOCKING), "blocked")
                .when(F.col("_data").isNull() | F.col("_text").isNull(), "incomplete").otherwise("send"))
    return found.select("project", "group_id", "data_key", "member_id", "status", decision.alias("decision"),
                        F.when(decision == "send", F.col("_text")).alias("message"))


def store_campaign(decided: DataFrame, folder: str) -> DataFrame:
    """Store decisions once, and from them the messages to send (``outbox``) and the blocked members (``audit``)."""
    decided.write.parquet(f"{folder}/members")
    stored = decided.sparkSession.read.schema(decided.schema).parquet(f"{folder}/members")
    (stored.where("decision = 'send'").select("project", "group_id", "data_key", "member_id", "message")
     .write.parquet(f"{folder}/outbox"))
    (stored.where("decision = 'blocked'").select("project", "group_id", "data_key", "member_id", "status")
     .write.parquet(f"{folder}/audit"))
    return stored
