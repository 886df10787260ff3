import pytest

from eventide.plans import weblog as plans
from tests.compare import assert_same

CASES = [
    (plans.hot_pages, plans.HOT_PAGES_SQL),
    (plans.late_page_requests, plans.LATE_PAGE_REQUESTS_SQL),
    (plans.latest_snapshot, plans.LATEST_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sql, sf)


def test_page_request_rule(spark):
    from eventide.operators.weblog import page_requests, parse_access_log
    lines = ["192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /a", "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /a.css",
             "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /a.css?v=1", "192.0.2.1 - - 17/05/2015:10:05:03 +0000 POST /a",
             "192.0.2.1 - - 99/99/2015:10:05:03 +0000 GET /bad-time", "short line"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = sorted(r.url for r in page_requests(parse_access_log(df)).collect())
    assert got == ["/a", "/a.css?v=1"]


def test_enrich_urls_labels_sections(spark, sf):
    rows = plans.enrich_urls(spark, sf).collect()
    assert rows and {r.content for r in rows if r.section == "/promo"} == {"promotion"}
