import random
from datetime import datetime, timedelta

import pytest

from postlytics.operators import components
from postlytics.operators import conversations as conversation_ops
from postlytics.operators import users as user_ops
from postlytics.operators.medians import group_medians
from postlytics.plans import conversations, feed, hashtags, users
from postlytics.sources.tables import POST, read_posts
from tests.conftest import assert_same_rows

CASES = [
    (users.user_history, users.USER_HISTORY_SQL),
    (users.user_retention, users.USER_RETENTION_SQL),
    (conversations.author_engagement, conversations.AUTHOR_ENGAGEMENT_SQL),
    (hashtags.related_hashtags, hashtags.RELATED_HASHTAGS_SQL),
    (hashtags.hashtag_bursts, hashtags.HASHTAG_BURSTS_SQL),
    (feed.feed_quality, feed.FEED_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def _post(id_str, reply_to=None, user=1, at="Sun Nov 01 00:00:00 +0000 2026", tags=None, **profile):
    who = {"id": user, "id_str": str(user), **profile}
    entities = None if tags is None else {"hashtags": [{"text": t} for t in tags]}
    return {"id_str": id_str, "in_reply_to_status_id_str": reply_to, "created_at": at, "user": who,
            "text": "", "retweeted": False, "entities": entities}


def threads_by_union_find(rows):
    """Conversations of ``(id, reply target, user)`` rows, one link at a time."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for i, target, _ in rows:
        a, b = find(i), find(i if target is None else target)
        root[max(a, b)] = min(a, b)
    posts, people = {}, {}
    for i, _, user in rows:
        posts.setdefault(find(i), set()).add(i)
        people.setdefault(find(i), set()).add(user)
    return {(i, t, len(ids), len(people[t] - {None})) for t, ids in posts.items() for i in ids}


def test_threads_equal_union_find(spark, sf001):
    rows = [(r[0], r[1], r[2]) for r in read_posts(spark, sf001).select(
        "id_str", "in_reply_to_status_id_str", "user.id").collect()]
    got = [tuple(r) for r in conversations.conversation_threads(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == threads_by_union_find(rows)


def test_threads_of_loops_missing_posts_and_a_long_chain(spark):
    rows = [("A", None, 1), ("B", "A", 2), ("C", "B", 1), ("D", "X", 3), ("E", "X", 3),  # X was never collected
            ("l1", "l2", 1), ("l2", "l3", 2), ("l3", "l1", None), ("self", "self", 4),
            ("B", "A", 2), ("Z", "A", 5), ("Z", "X", 5)]  # rows of one id that answer two posts
    rows += [(f"n{i:04d}", f"n{i - 1:04d}" if i else None, i % 7) for i in range(3000)]
    df = spark.createDataFrame([_post(i, t, u) for i, t, u in rows], POST)
    assert {tuple(r) for r in conversation_ops.conversation_threads(df).collect()} == threads_by_union_find(rows)


def test_history_across_hours_equals_one_walk_through_the_rows(spark):
    pick = random.Random(5)
    start = datetime(2026, 11, 1)
    rows = []
    for _ in range(600):
        at = start + timedelta(minutes=pick.randrange(0, 60 * 12, 7))
        rows.append((pick.choice([1, 1, 1, 2]), at, pick.choice(["a", "b", None, ""]), pick.choice(["x", "x", None])))
    df = spark.createDataFrame(
        [_post("p", None, u, at.strftime("%a %b %d %H:%M:%S +0000 %Y"), name=n, location=loc) for u, at, n, loc in rows], POST)
    want, last = [], {}
    for u, at, n, loc in sorted(rows, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")):
        if u in last and last[u][2:4] == [n, loc]:
            last[u][6] += 1
            continue
        if u in last:
            last[u][5] = at
        last[u] = [u, last[u][1] + 1 if u in last else 1, n, loc, at, None, 1]
        want.append(last[u])
    got = user_ops.user_history(df).select(
        "user_id", "version", "name", "location", "valid_from", "valid_to", "posts").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(map(tuple, want), key=lambda r: r[:2])


def test_medians_of_groups_equal_sorting(spark):
    pick = random.Random(3)
    values = {g: [pick.randrange(-50, 50) * step for _ in range(n)]
              for g, n, step in [("odd", 101, 7), ("even", 100, 1), ("one", 1, 1), ("far", 60, 10**9)]}
    values["equal"] = [4] * 10
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs + [None]] + [("none", None)], "g string, v long")
    want = {}
    for g, vs in values.items():
        vs = sorted(vs)
        want[g] = (vs[(len(vs) - 1) // 2] + vs[len(vs) // 2]) / 2
    assert {r.g: r.median for r in group_medians(df, "g", "v", grain=16).collect()} == want


def test_burst_scores_start_after_a_week(spark):
    days = [(1, 3), (8, 1), (9, 5)]
    rows = [_post("p", at=f"Sun Nov {d:02d} 10:00:00 +0000 2026", tags=["t"]) for d, n in days for _ in range(n)]
    from postlytics.operators.hashtags import hashtag_bursts

    got = {r.day.day: (r.cnt, r.week_before, r.score) for r in hashtag_bursts(spark.createDataFrame(rows, POST)).collect()}
    assert got == {1: (3, 0, None), 8: (1, 3, pytest.approx(1.4)), 9: (5, 1, pytest.approx(5.25))}


def test_related_tags_count_posts_once(spark):
    from postlytics.operators.hashtags import related_hashtags

    rows = [_post("p", tags=t) for t in (["x", "y"], ["x", "y", "y"], ["x"], [None, "z"], [], None)]
    got = [tuple(r) for r in related_hashtags(spark.createDataFrame(rows, POST)).collect()]
    assert got == [("x", "y", 2, 3, 2, pytest.approx(2 / 3))]


def test_rounds_of_components_shuffle_little(spark, monkeypatch):
    shuffles = []

    class Watched(components.Rounds):
        def keep(self, state):
            plan = state._jdf.queryExecution().executedPlan().toString()
            shuffles.append(plan.count("Exchange hashpartitioning"))
            return super().keep(state)

    monkeypatch.setattr(components, "Rounds", Watched)
    edges = spark.createDataFrame([(1, 2), (3, 1), (7, 7), (5, 4), (2, 1)], "a long, b long")
    found = {tuple(r) for r in components.connected_components(edges).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)}
    # nodes that all hang on the smallest one need a single round to confirm it
    assert len(shuffles) == 2 and shuffles[1] <= 8
