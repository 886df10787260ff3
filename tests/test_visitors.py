"""Visitor reports against SQL, and small made-up histories."""

import datetime as dt
import json
import os

import pytest

from eventide.operators import visitors
from eventide.plans import visitors as plans
from tests.compare import assert_same

CASES = [(plans.visitor_sessions, plans.VISITOR_SESSIONS_SQL), (plans.conversion_funnel, plans.CONVERSION_FUNNEL_SQL),
         (plans.visitor_retention, plans.VISITOR_RETENTION_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), sql, base)


def _events(spark, rows):
    made = [(p, who, event, at, dt.datetime.fromtimestamp(at, dt.timezone.utc).date(), json.dumps({"properties": props}), ip)
            for p, who, event, at, props, ip in rows]
    return spark.createDataFrame(made, "project string, distinct_id string, event string, created_at long, date date, all_json string, ip string")


def test_a_visit_over_midnight(spark):
    midnight, minute = 1_709_337_600, 60
    events = _events(spark, [
        ("p", "v", "$pageview", midnight - 20 * minute, {"$url": "/a", "utm_source": ""}, "1"),
        ("p", "v", "$pageview", midnight - 20 * minute, {"$url": "/a", "utm_source": ""}, "1"),
        ("p", "v", "purchase", midnight + 10 * minute, {"amount": 2.5, "utm_source": "mail"}, "1"),
        ("p", "v", "purchase", midnight + 10 * minute, {"amount": 2.5, "utm_source": "mail"}, "2"),
        ("p", "v", "$pageview", midnight + 40 * minute + 1, {"$url": "/b"}, "1"),
        ("p", "v", "$pageview", midnight + 9999 * minute, {"$url": "/late", "$time": (midnight + 11 * minute) * 1000}, "1"),
        ("q", "v", "late", midnight, {}, "1"), ("p", "", "$pageview", midnight, {}, "1")])
    found = {(r.project, r.visit_no): tuple(r)[3:] for r in visitors.visits(events).collect()}
    ms = lambda minutes, seconds=0: (midnight + minutes * minute + seconds) * 1000
    assert found == {("p", 1): (ms(-20), ms(40, 1), 5, 3, "/a", "/b", "mail", 2, 5.0), ("q", 1): (ms(0), ms(0), 1, 0, None, None, None, 0, 0.0)}


def test_funnel_limits(spark):
    day, week = 86_400, 604_800
    rows = [("p", "in time", "$pageview", 5, {}, ""), ("p", "in time", "add_to_cart", 5, {}, ""), ("p", "in time", "purchase", week + 4, {}, ""),
            ("p", "late", "$pageview", 5, {}, ""), ("p", "late", "add_to_cart", 9, {}, ""), ("p", "late", "purchase", week + 5, {}, ""),
            ("p", "before", "$pageview", 5, {}, ""), ("p", "before", "purchase", 6, {}, ""), ("p", "before", "add_to_cart", 7, {}, ""),
            ("p", "late", "$pageview", day + 3, {}, ""), ("p", "late", "add_to_cart", day + 4, {}, "")]
    found = [tuple(r)[2:] for r in visitors.funnel(_events(spark, rows)).orderBy("entry_date").collect()]
    assert found == [(3, 3, 1, 1 / 3), (1, 1, 1, 1.0)]
