import pytest
from pyspark.sql import functions as F
from eventide.plans import sequences as plans
from tests.compare import assert_same

CASES = [
    (plans.running_sum, plans.RUNNING_SUM_SQL),
    (plans.running_max, plans.RUNNING_MAX_SQL),
    (plans.count_window, plans.COUNT_WINDOW_SQL),
    (plans.moving_stats, plans.MOVING_STATS_SQL),
    (plans.sensor_jump_alerts, plans.SENSOR_JUMP_ALERTS_SQL),
    (plans.hottest_days, plans.HOTTEST_DAYS_SQL),
    (plans.top2, plans.TOP2_SQL),
    (plans.followed_by, plans.FOLLOWED_BY_SQL),
    (plans.repeated_within, plans.REPEATED_WITHIN_SQL),
    (plans.running_count, plans.RUNNING_COUNT_SQL),
    (plans.latest_with_first_seen, plans.LATEST_WITH_FIRST_SEEN_SQL),
    (plans.window_max_by, plans.WINDOW_MAX_BY_SQL),
    (plans.split_stream, plans.SPLIT_STREAM_SQL),
    (plans.side_output, plans.SIDE_OUTPUT_SQL),
    (plans.co_map, plans.CO_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf, job, sql):
    # No name in the stored tables views three times within a minute.
    assert_same(job(spark, sf), sql, sf, allow_empty=job is plans.repeated_within)


def _readings(spark, rows):
    return spark.createDataFrame(
        [(i, s, t, v) for i, (s, t, v) in enumerate(rows)], "record_id long, sensor_id string, epoch_s long, temperature double"
    ).withColumn("event_time", F.timestamp_seconds("epoch_s"))


def rising_model(rows, duration=10):
    """Plain-Python statement of the timer rules, for one sensor."""
    out, armed, prev = [], None, None
    for t, v in rows:
        if armed is not None and t > armed:
            out.append(armed)
            armed = None
        if prev is None or v > prev:
            if armed is None:
                armed = t + duration
        elif v < prev:
            armed = None
        prev = v
    if armed is not None:
        out.append(armed)
    return out


def test_potential_customers_tags_both_patterns(spark, sf):
    df = plans.potential_customers(spark, sf)
    closing = df.where("pattern = 'view_then_favourite'").groupBy().sum("matches").collect()[0][0]
    assert closing == plans.followed_by(spark, sf).count() > 0
