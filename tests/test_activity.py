from datetime import datetime

import pytest

from postlytics.operators import activity as ops
from postlytics.plans import activity as plans
from tests.conftest import assert_same_rows, final_plan

CASES = [
    ("hourly_counts", plans.HOURLY_COUNTS_SQL),
    ("sessionize", plans.SESSIONIZE_SQL),
    ("user_session_stats", plans.USER_SESSION_STATS_SQL),
    ("top_users", plans.TOP_USERS_SQL),
    ("top_users_named", plans.TOP_USERS_NAMED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_activity_job_matches_sql(spark, sf001, duck, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), duck, sql)


def _events(spark, rows):
    return spark.createDataFrame(rows, "dt timestamp, user_id long, id_str string")


def test_strict_fifteen_minute_gap(spark):
    df = _events(spark, [(datetime(2026, 11, 1, 0, 0, 0), 1, "a"),
                         (datetime(2026, 11, 1, 0, 15, 0), 1, "b"),
                         (datetime(2026, 11, 1, 0, 30, 1), 1, "c")])
    got = sorted((r.id_str, r.session_id) for r in ops.sessionize(df).collect())
    assert got == [("a", 1), ("b", 1), ("c", 2)]


def test_sessions_cross_bucket_edges_like_one_window(spark):
    # Events spread over many small buckets, with repeats and equal times.
    rows = []
    t0 = datetime(2026, 11, 1).timestamp()
    gaps = [0, 60, 900, 901, 30, 2000, 0, 899, 3600, 7200, 1, 905]
    for user in (1, 2):
        t = t0
        for i, g in enumerate(gaps * 3):
            t += g * user
            rows.append((datetime.fromtimestamp(t), user, f"{user}-{i:03d}"))
    rows.append(rows[5])
    df = _events(spark, rows)
    small = {(r.id_str, r.session_id) for r in ops.sessionize(df, bucket_seconds=600).collect()}
    whole = {(r.id_str, r.session_id) for r in ops.sessionize(df, bucket_seconds=10**9).collect()}
    assert small == whole
    assert max(s for _, s in whole) > 3


def test_events_are_shuffled_once(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = final_plan(plans.sessionize(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
