import pytest

from eventide.plans import tracking as plans
from tests.compare import assert_same

CASES = [
    (plans.device_profiles, plans.DEVICE_PROFILES_SQL),
    (plans.user_aliases, plans.USER_ALIASES_SQL),
    (plans.first_last_touch, plans.FIRST_LAST_TOUCH_SQL),
    (plans.period_report, plans.PERIOD_REPORT_SQL),
    (plans.backfill_daily, plans.BACKFILL_DAILY_SQL),
    (plans.recent_active_cohort, plans.RECENT_ACTIVE_COHORT_SQL),
    (plans.search_events, plans.SEARCH_EVENTS_SQL),
    (plans.page_events, plans.PAGE_EVENTS_SQL),
    (plans.union_distinct, plans.UNION_DISTINCT_SQL),
    (plans.geo_enrich, plans.GEO_ENRICH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job", [plans.property_catalog, plans.user_profiles, plans.extract_properties,
                                 plans.normalize_ad_clicks, plans.known_ids, plans.attribute_installs,
                                 plans.attribute_click_ids, plans.match_rules,
                                 plans.extract_utm], ids=lambda f: f.__name__)
def test_runs_with_rows(spark, sf, job):
    assert job(spark, sf).count() > 0
