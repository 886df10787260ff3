"""Short links: resolution, counts, tagging and new-link candidates.

Hits are always aggregated (or reduced to one link row per code) before they
meet the link table, so a join never multiplies hit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.urls import encode_component

# Campaign parameters in the order they are appended to a URL.
TAG_ORDER = ["utm_source", "utm_medium", "utm_content", "utm_campaign", "utm_term"]


def current_link(links: DataFrame) -> DataFrame:
    """One link row per code: greatest ``expired_at`` (non-null before null), then greatest ``link_id``."""
    rank = F.struct(F.col("expired_at").isNotNull().alias("has"), F.col("expired_at"), F.col("link_id"))
    return (links.groupBy("short_url")
            .agg(F.max_by(F.struct("link_id", "long_url", "expired_at", "project"), rank).alias("l"))
            .select("short_url", "l.*"))


def resolve_links(hits: DataFrame, links: DataFrame) -> DataFrame:
    """Each hit's target: ``success`` while unexpired, ``expired`` after, ``fail`` for an unknown code."""
    cur = current_link(links)
    j = hits.select("hit_id", "short_url", "created_at").join(cur, "short_url", "left")
    status = (F.when(F.col("link_id").isNull(), F.lit("fail"))
              .when(F.col("expired_at").isNull() | (F.col("expired_at") > F.col("created_at")), F.lit("success"))
              .otherwise(F.lit("expired")))
    return j.select("hit_id", "short_url", "link_id", "long_url", status.alias("status"))


def hit_counts(hits: DataFrame) -> DataFrame:
    """Visits and reads per code, each counted on its own."""
    return hits.groupBy("short_url").agg(F.count_if(F.col("kind") == "visit").alias("visits"),
                                         F.count_if(F.col("kind") == "read").alias("reads"))


def link_stats(links: DataFrame, hits: DataFrame) -> DataFrame:
    """Visit and read counts per distinct code of the link table; hits on unknown codes are left out."""
    codes = links.select("short_url").distinct()
    return (codes.join(hit_counts(hits), "short_url", "left")
            .select("short_url", F.coalesce("visits", F.lit(0)).alias("visits"),
                    F.coalesce("reads", F.lit(0)).alias("reads")))


def group_stats(hits: DataFrame, links: DataFrame) -> DataFrame:
    """Visits, total and mean response time per project of the visited link (null project is a group)."""
    project = links.groupBy("short_url").agg(F.max_by("project", "link_id").alias("project"))
    visits = hits.where(F.col("kind") == "visit").select("short_url", "cost_time")
    return (visits.join(project, "short_url", "left")
            .groupBy("project")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("cost_time").cast("bigint").alias("total_cost"),
                 F.avg("cost_time").alias("avg_cost")))


def rank_within(links: DataFrame, hits: DataFrame) -> DataFrame:
    """Links ranked within their project by visit count, with gaps after ties.

    Only the distinct counts of a project are put in order, not its links.
    """
    counts = hits.where(F.col("kind") == "visit").groupBy("short_url").agg(F.count(F.lit(1)).alias("visits"))
    j = (links.select("link_id", "project", "short_url").join(counts, "short_url", "left")
         .withColumn("visits", F.coalesce("visits", F.lit(0))))
    more = Window.partitionBy("project").orderBy(F.col("visits").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = (j.groupBy("project", "visits").agg(F.count(F.lit(1)).alias("n"))
              .select("project", "visits", (F.coalesce(F.sum("n").over(more), F.lit(0)) + 1).cast("int").alias("rank")))
    return j.join(levels, ["project", "visits"]).select("link_id", "project", "short_url", "visits", "rank")


def integer_avg(hits: DataFrame) -> DataFrame:
    """Truncating integer mean of visit response times per code; null when all are null."""
    visits = hits.where(F.col("kind") == "visit")
    agg = visits.groupBy("short_url").agg(F.sum("cost_time").alias("s"), F.count("cost_time").alias("n"))
    return agg.select("short_url", F.when(F.col("n") > 0, F.expr("s div n")).cast("bigint").alias("avg_cost"))


def tagged_url() -> F.Column:
    """``long_url`` with its non-empty campaign parameters appended, values percent-encoded."""
    parts = [F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.concat(F.lit(c + "="), encode_component(F.col(c))))
             for c in TAG_ORDER]
    params = F.concat_ws("&", *parts)
    sep = F.when(F.instr("long_url", "?") > 0, F.lit("&")).otherwise(F.lit("?"))
    return F.when(params == "", F.col("long_url")).otherwise(F.concat("long_url", sep, params))


def tag_urls(links: DataFrame) -> DataFrame:
    return links.select("link_id", tagged_url().alias("tagged_url"))


def new_links(candidates: DataFrame, links: DataFrame, as_of: int) -> DataFrame:
    """Tagged candidate links of each project that have no entry unexpired at ``as_of``.

    ``candidates`` holds ``project``, ``long_url`` and the campaign columns; an
    existing entry matches on project and its long URL equal to the tagged URL.
    """
    tagged = candidates.select("project", tagged_url().alias("tagged_url")).distinct()
    live = links.where(F.col("expired_at").isNull() | (F.col("expired_at") > as_of)).select(
        "project", F.col("long_url").alias("tagged_url"))
    return tagged.join(live, ["project", "tagged_url"], "left_anti")
