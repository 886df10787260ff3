from pyspark.sql import functions as F

from eventide.plans import tracking as plans
from eventide.sources.tables import read_table
from eventide.sources.tracked import with_event_json
from eventide.streaming.profiles import ProfileStore
from tests.compare import _norm, spark_rows


def _bag(df):
    return sorted((tuple((k, _norm(v)) for k, v in sorted(r.items())) for r in spark_rows(df)), key=str)


def _days(spark, sf):
    ev = with_event_json(read_table(spark, sf, "tracked_events"))
    return ev.where(F.col("date") < "2024-03-16"), ev.where(F.col("date") >= "2024-03-16")


def test_device_upserts_over_new_days_equal_one_run(spark, sf, tmp_path):
    first, second = _days(spark, sf)
    store = ProfileStore(str(tmp_path / "devices"), "device")
    assert store.upsert(first, 0) and store.upsert(second, 1)
    assert not store.upsert(second, 1)
    assert _bag(store.read(spark)) == _bag(plans.device_profiles(spark, sf))


def test_user_upserts_over_new_days_equal_one_run(spark, sf, tmp_path):
    first, second = _days(spark, sf)
    store = ProfileStore(str(tmp_path / "users"), "user")
    store.upsert(first, 0)
    store.upsert(second, 1)
    assert _bag(store.read(spark)) == _bag(plans.user_profiles(spark, sf))
