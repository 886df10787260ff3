"""What visitors do over time: their visits, the way to a purchase, and whether they come back.

A visitor is a project with a non-empty ``distinct_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.numbers import plain_number
from eventide.functions.times import utc_date
from eventide.operators.cdc import as_of_join
from eventide.operators.keyed import carry_before, in_bucket, with_bucket
from eventide.sources.tracked import nonempty, prop, with_event_json

VISITOR = ["project", "distinct_id"]


def visits(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each visitor's events cut into visits where more than ``pause_minutes`` pass between two of them.

    Events count at the client's time where it is given, so late uploads join
    the visit they belong to.  A visitor's days are scanned apart and carry the
    last event and the number of visits over to the next, so a busy visitor is
    not left to one task.
    """
    # Equal rows are retries of one event; a hash stands for the columns that are not used.
    rows = events.where("event IS NOT NULL AND distinct_id <> ''").withColumn("_row", F.xxhash64(*events.columns))
    rows = rows.select(*VISITOR, "event", "created_at", "all_json", "_row").distinct()
    at = F.coalesce(prop("$time").try_cast("bigint"), F.col("created_at") * 1000)
    timed = with_event_json(rows).select(
        *VISITOR, "event", "all_json", "_row", at.alias("at"), nonempty(prop("$url")).alias("url"),
        nonempty(prop("utm_source")).alias("source"), plain_number(prop("amount")).alias("amount"))
    days = carry_before(with_bucket(timed, "at", scale=1000), VISITOR, {"_last": (F.max("at"), "max")})
    order = in_bucket(VISITOR, ["at", "all_json", "_row"])
    before = F.coalesce(F.lag("at").over(order), "_last")
    starts = (before.isNull() | (F.col("at") - before > pause_minutes * 60_000)).cast("long")
    marked = days.select("*", starts.alias("_starts"), F.row_number().over(order).alias("_place")).drop("all_json", "_row", "_last")
    marked = carry_before(marked, VISITOR, {"_earlier": (F.sum("_starts"), "sum")})
    so_far = F.sum("_starts").over(in_bucket(VISITOR, ["_place"]).rowsBetween(Window.unboundedPreceding, 0))
    place = F.struct("_bucket", "_place")
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), place))
    bought = F.col("event") == "purchase"
    return (marked.withColumn("visit_no", F.coalesce("_earlier", F.lit(0)) + so_far).groupBy(*VISITOR, "visit_no")
            .agg(F.min("at").alias("start_ms"), F.max("at").alias("end_ms"), F.count("*").alias("events"),
                 F.count_if(F.col("event") == "$pageview").alias("pageviews"), first("url").alias("entry_url"),
                 F.max_by("url", F.when(F.col("url").isNotNull(), place)).alias("exit_url"), first("source").alias("source"),
                 F.count_if(bought).alias("purchases"),
                 F.coalesce(F.sum(F.when(bought, F.col("amount"))), F.lit(0.0)).alias("revenue")))


def _first_since(facts: DataFrame, since: str, events: DataFrame, name: str) -> DataFrame:
    """``facts`` with the time of the visitor's first event at or after ``since`` as ``name``."""
    # On a clock that runs backwards the next event is the latest one before.
    backwards = lambda c: F.timestamp_seconds(-F.col(c))
    happened = events.select("visitor", backwards("created_at").alias("valid_from"), F.lit(0).alias("seq"),
                             F.lit(None).cast("timestamp").alias("valid_to"), F.col("created_at").alias(name))
    return as_of_join(facts.withColumn("_since", backwards(since)), "_since", happened, "visitor", [name]).drop("_since")


def funnel(events: DataFrame, steps: tuple[str, str, str] = ("$pageview", "add_to_cart", "purchase"), days: int = 7) -> DataFrame:
    """Per project and day: visitors with the first step, and how many reach the second and then the third in time.

    A day's entry is the visitor's first event of the first step.  Both others
    must follow in order, less than ``days`` days after the entry.
    """
    seen = (events.where("distinct_id <> ''").where(F.col("event").isin(*steps))
            .select("project", F.concat_ws("\u0001", *VISITOR).alias("visitor"), "event", "created_at").distinct())
    step = lambda k: seen.where(F.col("event") == steps[k])
    entries = (step(0).groupBy("project", "visitor", utc_date(F.col("created_at")).alias("entry_date"))
               .agg(F.min("created_at").alias("entry")))
    in_time = lambda c: F.col(c) < F.col("entry") + days * 86_400
    carts = _first_since(entries, "entry", step(1), "cart").withColumn("cart", F.when(in_time("cart"), F.col("cart")))
    bought = _first_since(carts.where("cart IS NOT NULL"), "cart", step(2), "bought")
    reached = carts.where("cart IS NULL").withColumn("bought", F.lit(None).cast("long")).unionByName(bought)
    return (reached.groupBy("project", "entry_date")
            .agg(F.count("*").alias("viewers"), F.count("cart").alias("carts"), F.count_if(in_time("bought")).alias("buyers"))
            .withColumn("buyer_rate", F.col("buyers") / F.col("viewers")))


def retention(events: DataFrame) -> DataFrame:
    """Per project and week of first activity: how many of its visitors are active in each week from then on.

    Weeks run from Monday to Sunday, up to that of the latest date in ``events``;
    weeks in which nobody returns are included.
    """
    week = F.floor(F.datediff(F.trunc("date", "week"), F.lit("1970-01-05").cast("date")) / 7).cast("int")
    active = (events.where("distinct_id <> ''").groupBy(*VISITOR).agg(F.collect_set(week).alias("weeks"))
              .select("project", F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
              .groupBy("project", "cohort", "week").agg(F.count("*").alias("active")))
    cohorts = active.where("week = cohort").select("project", "cohort", F.col("active").alias("cohort_size"))
    weeks = cohorts.crossJoin(F.broadcast(events.agg(F.max(week).alias("last")))).select(
        "project", "cohort", "cohort_size", F.explode(F.sequence("cohort", "last")).alias("week"))
    found = weeks.join(active, ["project", "cohort", "week"], "left").na.fill(0, ["active"])
    return found.select("project", F.date_add(F.lit("1970-01-05").cast("date"), F.col("cohort") * 7).alias("cohort_week"),
                        (F.col("week") - F.col("cohort")).alias("week_no"), "cohort_size", "active",
                        (F.col("active") / F.col("cohort_size")).alias("rate"))
