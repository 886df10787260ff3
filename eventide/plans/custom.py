"""Caller-function jobs bound to a folder of input tables."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql.functions import pandas_udf

from eventide.functions.custom import map_partitions as run_partitions
from eventide.functions.custom import query_views as run_sql
from eventide.operators.links import current_link
from eventide.sources.tables import read_table

# Visit statistics per project and landing-path segment, with caller functions:
# a scalar (host of a URL), an aggregate (truncating mean) and a table function
# (path segments of a URL) in a lateral join.  Pandas aggregates cannot be mixed
# with built-in ones in one grouping, so the row count is a pandas aggregate too.
VISITS_BY_SEGMENT_SQL = """
SELECT l.project, url_host(l.long_url) AS host, s.segment, row_count(h.hit_id) AS visits,
       truncating_mean(CAST(h.cost_time AS DOUBLE)) AS avg_cost
FROM hits h JOIN links l ON h.short_url = l.short_url, LATERAL path_segments(l.long_url) s
WHERE h.kind = :kind
GROUP BY l.project, url_host(l.long_url), s.segment
"""


def _url_host(urls: pd.Series) -> pd.Series:
    return urls.str.extract(r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]*)", expand=False)


def _row_count(values: pd.Series) -> int:
    return int(len(values))


def _truncating_mean(values: pd.Series) -> float | None:
    v = values.dropna()
    if v.empty:
        return None
    return float(int(v.sum() / len(v)))


class PathSegments:
    """Table function: each non-empty path segment of a URL with its position."""

    def eval(self, url: str):
        if url is None:
            return
        path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", "", url).split("?")[0].split("#")[0]
        for i, seg in enumerate(p for p in path.split("/") if p):
            yield seg, i


def query_views(spark, base):
    from pyspark.sql.functions import udtf
    segments = udtf(PathSegments, returnType="segment: string, position: int")
    return run_sql(
        spark, VISITS_BY_SEGMENT_SQL,
        views={"hits": read_table(spark, base, "link_hits"), "links": current_link(read_table(spark, base, "short_links"))},
        scalar_functions={"url_host": pandas_udf(_url_host, "string")},
        aggregate_functions={"truncating_mean": pandas_udf(_truncating_mean, "double"),
                             "row_count": pandas_udf(_row_count, "long")},
        table_functions={"path_segments": segments},
        args={"kind": "visit"})


TOKEN = r"\S+"


def _setup(index: int) -> dict:
    return {"pattern": re.compile(TOKEN), "rows": 0}


def _count_tokens(index: int, batch: pd.DataFrame, state: dict) -> pd.DataFrame:
    state["rows"] += len(batch)
    counts = batch["content"].map(lambda c: None if c is None else len(state["pattern"].findall(c)))
    return pd.DataFrame({"message_id": batch["message_id"], "partition": index, "tokens": counts})


def map_partitions(spark, base):
    """Token count of each message, computed per partition with a pattern compiled once per partition."""
    msgs = read_table(spark, base, "outbound_messages").select("message_id", "content")
    return run_partitions(msgs, _count_tokens, "message_id long, partition int, tokens long", setup=_setup)

