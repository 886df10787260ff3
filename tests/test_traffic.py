import pytest

from eventide.plans import traffic
from tests.compare import assert_same

CASES = [
    (traffic.hot_items, traffic.HOT_ITEMS_SQL),
    (traffic.page_views, traffic.PAGE_VIEWS_SQL),
    (traffic.unique_visitors, traffic.UNIQUE_VISITORS_SQL),
    (traffic.running_unique_visitors, traffic.RUNNING_UNIQUE_VISITORS_SQL),
    (traffic.category_totals, traffic.CATEGORY_TOTALS_SQL),
    (traffic.tumbling_stats, traffic.TUMBLING_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sql, sf)


def test_bitmap_visitors_match_python_hash(spark, sf):
    from tests.compare import duck
    sql = "WITH " + traffic.BEHAVIOR_RECORDS_SQL + " SELECT user_id, epoch_s FROM behavior WHERE behavior = 'pv'"
    rows = duck(sql, sf)
    seen = {}
    for u, t in zip(rows["user_id"], rows["epoch_s"]):
        h = 0
        for ch in str(int(u)):
            h = (h * 61 + ord(ch)) % (1 << 29)
        seen.setdefault(int(t) // 3600 * 3600, set()).add(h)
    want = {k: len(v) for k, v in seen.items()}
    got = {int(r.window_start.timestamp()): r.hashed_visitors for r in traffic.unique_visitors_bitmap(spark, sf).collect()}
    assert got == want and got


def test_approx_visitors_within_bounds(spark, sf):
    exact = {r.window_start: r.visitors for r in traffic.unique_visitors(spark, sf).collect()}
    for r in traffic.approx_unique_visitors(spark, sf).where("granularity = 'hour'").collect():
        e = exact[r.window_start]
        assert abs(r.visitors - e) <= (2 if e < 40 else 0.05 * e)
