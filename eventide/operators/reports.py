"""Reports over the event log: periods, backfills, cohorts, search, paging and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.urls import decode_component, query_of
from eventide.sources.tracked import IDENTITY_TYPES, login_user_id, nonempty, prop


def report_periods(as_of: dt.date) -> list[tuple[str, dt.date, dt.date]]:
    """This, last and second-last week (Monday start) and month, relative to ``as_of``."""
    monday = as_of - dt.timedelta(days=as_of.weekday())
    first = as_of.replace(day=1)

    def month_start(d: dt.date, back: int) -> dt.date:
        y, m = d.year, d.month - back
        while m <= 0:
            y, m = y - 1, m + 12
        return dt.date(y, m, 1)

    last_m, prev_m = month_start(first, 1), month_start(first, 2)
    return [
        ("this_week", monday, as_of),
        ("last_week", monday - dt.timedelta(days=7), monday - dt.timedelta(days=1)),
        ("prev_week", monday - dt.timedelta(days=14), monday - dt.timedelta(days=8)),
        ("this_month", first, as_of),
        ("last_month", last_m, first - dt.timedelta(days=1)),
        ("prev_month", prev_m, last_m - dt.timedelta(days=1)),
    ]


def period_report(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Events and distinct non-empty visitors per project for six periods around ``as_of``.

    All periods come from one grouped pass with conditional aggregates, so
    empty periods are zeros without a join; the result is unpivoted to rows.
    """
    periods = report_periods(as_of)
    lo = min(p[1] for p in periods)
    rows = events.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(as_of)))
    visitor = nonempty(F.col("distinct_id"))
    aggs = []
    for name, start, end in periods:
        inside = (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))
        aggs += [F.count_if(inside).alias(f"{name}__e"),
                 F.countDistinct(F.when(inside, visitor)).alias(f"{name}__v")]
    projects = events.select("project").distinct()
    per = projects.join(rows.groupBy("project").agg(*aggs), "project", "left")
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("period"), F.lit(start).alias("period_start"), F.lit(end).alias("period_end"),
                 F.coalesce(F.col(f"{name}__e"), F.lit(0)).cast("bigint").alias("events"),
                 F.coalesce(F.col(f"{name}__v"), F.lit(0)).cast("bigint").alias("visitors"))
        for name, start, end in periods]))
    return per.select("project", stack.alias("p")).select("project", "p.*")


def backfill_daily(events: DataFrame, first_run: dt.date, last_run: dt.date, lookback_days: int = 7) -> DataFrame:
    """For each run date r: events and distinct visitors from r - lookback to r - 1, per project.

    Each (project, day, visitor) is kept once and sent to the run dates whose
    span covers that day, so all run dates are computed in one pass.
    """
    lo = first_run - dt.timedelta(days=lookback_days)
    hi = last_run - dt.timedelta(days=1)
    rows = events.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
    runs_of = F.sequence(F.date_add("date", 1), F.date_add("date", lookback_days))
    in_range = (F.col("run_date") >= F.lit(first_run)) & (F.col("run_date") <= F.lit(last_run))
    daily = rows.groupBy("project", "date").agg(F.count(F.lit(1)).alias("n"))
    ev = (daily.select("project", F.explode(runs_of).alias("run_date"), "n").where(in_range)
          .groupBy("run_date", "project").agg(F.sum("n").alias("events")))
    visitors = (rows.select("project", "date", nonempty(F.col("distinct_id")).alias("v"))
                .where(F.col("v").isNotNull()).distinct()
                .select("project", F.explode(runs_of).alias("run_date"), "v").where(in_range)
                .groupBy("run_date", "project").agg(F.countDistinct("v").alias("visitors")))
    grid = (events.select("project").distinct()
            .select("project", F.explode(F.sequence(F.lit(first_run), F.lit(last_run))).alias("run_date")))
    return (grid.join(ev, ["run_date", "project"], "left").join(visitors, ["run_date", "project"], "left")
            .select("run_date", "project", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors")))


def recent_active_cohort(events: DataFrame, date: dt.date, days: int = 1, n: int = 50) -> DataFrame:
    """Registered users with the latest page views in the ``days`` before ``date``, then those with an email.

    The top ``n`` is taken before users without an email are dropped;
    ``position`` is the rank before dropping.
    """
    registered = (events.where(F.col("type").isin(*IDENTITY_TYPES) & login_user_id().isNotNull())
                  .select("distinct_id").distinct())
    views = (events.where((F.col("event") == "$pageview")
                          & (F.col("date") >= F.lit(date - dt.timedelta(days=days)))
                          & (F.col("date") <= F.lit(date - dt.timedelta(days=1))))
             .groupBy("distinct_id").agg(F.max("created_at").alias("last_view")))
    top = (views.join(registered, "distinct_id", "left_semi")
           .orderBy(F.col("last_view").desc(), F.col("distinct_id").asc()).limit(n))
    from pyspark.sql import Window
    ranked = top.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("last_view").desc(), F.col("distinct_id").asc())).cast("int"))
    email = prop("email")
    emails = (events.join(top.select("distinct_id"), "distinct_id", "left_semi")
              .groupBy("distinct_id")
              .agg(F.max_by(email, F.when(nonempty(email).isNotNull(),
                                          F.struct("created_at", "all_json"))).alias("email")))
    return (ranked.join(emails, "distinct_id", "inner").where(F.col("email").isNotNull())
            .select("position", "distinct_id", "email", "last_view"))


def search_events(events: DataFrame, project: str, event: str, date_from: dt.date, date_to: dt.date,
                  text: str, columns=("distinct_id", "url", "referrer", "all_json")) -> DataFrame:
    """Rows matching the equality and range filters and containing ``text`` in any of ``columns``."""
    anywhere = None
    for c in columns:
        hit = F.coalesce(F.col(c).contains(text), F.lit(False))
        anywhere = hit if anywhere is None else anywhere | hit
    return (events.where((F.col("project") == project) & (F.col("event") == event)
                         & (F.col("date") >= F.lit(date_from)) & (F.col("date") <= F.lit(date_to)) & anywhere)
            .select("distinct_id", "event", "created_at", "referrer", "all_json"))


def page_events(events: DataFrame, project: str, date: dt.date, hour: int, offset: int = 0,
                limit: int = 10) -> DataFrame:
    """A page of the newest events of one date and hour, with the total number of matching rows."""
    rows = events.where((F.col("project") == project) & (F.col("date") == F.lit(date)) & (F.col("hour") == hour))
    order = [F.col("created_at").desc(), F.col("all_json").desc()]
    page = rows.orderBy(*order).limit(offset + limit)
    from pyspark.sql import Window
    numbered = page.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .where(F.col("position") > offset)
    total = rows.groupBy().agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(1))
    return (numbered.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .select("position", "distinct_id", "event", "created_at", "all_json", "total"))


def union_distinct(*parts: DataFrame) -> DataFrame:
    """SQL ``UNION``: the distinct rows found in any part."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def ipv4_to_long(ip: Column) -> Column:
    """Dotted IPv4 text as a number; null unless four parts, each 0 to 255."""
    m = F.regexp_extract_all(ip, F.lit(r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"), F.lit(0))
    parts = F.split(ip, r"\.")
    ok = (F.size(m) == 1) & F.forall(parts, lambda x: x.try_cast("int") <= 255)
    n = (F.try_element_at(parts, F.lit(1)).try_cast("bigint") * 16777216
         + F.try_element_at(parts, F.lit(2)).try_cast("bigint") * 65536
         + F.try_element_at(parts, F.lit(3)).try_cast("bigint") * 256
         + F.try_element_at(parts, F.lit(4)).try_cast("bigint"))
    return F.when(ok, n)


def geo_enrich(ips: DataFrame, blocks: DataFrame, prefix_bits: int = 16) -> DataFrame:
    """City and network of each distinct address by range lookup into ``blocks``.

    A range join becomes an equi-join: each block is listed under every
    ``prefix_bits`` prefix it spans and each address looks up its own prefix,
    then ``between`` picks the block.  No address is compared with every block.
    """
    shift = 32 - prefix_bits
    addr = ips.select("ip").distinct().withColumn("ip_long", ipv4_to_long(F.col("ip")))
    b = blocks.select("block_id", "start_ip", "end_ip", "city", "province", "asn", "isp",
                      F.explode(F.sequence(F.shiftright("start_ip", shift), F.shiftright("end_ip", shift)))
                      .alias("_p"))
    a = addr.withColumn("_p", F.shiftright("ip_long", shift))
    cond = (a["_p"] == b["_p"]) & (a["ip_long"] >= b["start_ip"]) & (a["ip_long"] <= b["end_ip"])
    return a.join(b, cond, "left").select("ip", "ip_long", "block_id", "city", "province", "asn", "isp")


def client_ips(events: DataFrame) -> DataFrame:
    """Client address of each event: the ``ip`` text before the first comma, trimmed."""
    return events.select(F.trim(F.substring_index("ip", ",", 1)).alias("ip"))


UTM_NAMES = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]


def extract_utm(events: DataFrame) -> DataFrame:
    """Distinct landing URLs with their five campaign parameters, percent-decoded."""
    urls = events.select(prop("$url").alias("url")).where(F.col("url").isNotNull()).distinct()
    q = query_of(F.col("url"))
    pairs = F.transform(F.split(q, "&", -1), lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("name"),
        F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p))).otherwise(F.lit(""))
        .alias("value")))
    cols = []
    for name in UTM_NAMES:
        raw = F.try_element_at(F.filter(pairs, lambda x: x["name"] == F.lit(name)), F.lit(1))["value"]
        cols.append(decode_component(raw).alias(name))
    return urls.select("url", *cols)
