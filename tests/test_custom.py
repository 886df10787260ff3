import pandas as pd

from eventide.plans import custom as plans
from tests.compare import duck


def test_query_views_matches_plain_computation(spark, sf):
    got = {(r.project, r.host, r.segment): (r.visits, r.avg_cost) for r in plans.query_views(spark, sf).collect()}
    hits = duck("SELECT short_url, cost_time FROM link_hits WHERE kind = 'visit'", sf)
    links = duck("SELECT short_url, arg_max((project, long_url), (expired_at IS NOT NULL, expired_at, link_id)) AS l "
                 "FROM short_links GROUP BY ALL", sf)
    cur = {u: (l["project"] if isinstance(l, dict) else l[0], l["long_url"] if isinstance(l, dict) else l[1])
           for u, l in zip(links["short_url"], links["l"])}
    acc = {}
    for u, c in zip(hits["short_url"], hits["cost_time"]):
        if u not in cur:
            continue
        project, url = cur[u]
        host = pd.Series([url]).str.extract(r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]*)", expand=False)[0]
        for seg, _ in plans.PathSegments().eval(url):
            acc.setdefault((project, host, seg), []).append(c)
    want = {}
    for k, cs in acc.items():
        vals = [float(x) for x in cs if not pd.isna(x)]
        want[k] = (len(cs), float(int(sum(vals) / len(vals))) if vals else None)
    assert got == want and got


def test_map_partitions_counts_tokens(spark, sf):
    rows = plans.map_partitions(spark, sf).collect()
    msgs = duck("SELECT message_id, content FROM outbound_messages", sf)
    want = {int(m): (None if c is None else len(c.split())) for m, c in zip(msgs["message_id"], msgs["content"])}
    assert {r.message_id: r.tokens for r in rows} == want
    assert all(r.partition >= 0 for r in rows)
