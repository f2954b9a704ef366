import math

import numpy as np
import pytest

from postlytics.functions.hashing import string_to_int
from postlytics.operators import graph as ops
from postlytics.operators import pagerank
from postlytics.operators.warehouse import multiset_digest
from postlytics.plans import graph as plans
from postlytics.session import Rounds
from tests.conftest import assert_same_rows, table_scans

CASES = [
    ("reply_graph", plans.REPLY_GRAPH_SQL),
    ("avro_round_trip", plans.AVRO_ROUND_TRIP_SQL),
    ("pseudonymize_posts", plans.PSEUDONYMIZE_POSTS_SQL),
    ("top_replied_topics", plans.TOP_REPLIED_TOPICS_SQL),
    ("topic_quantiles", plans.TOPIC_QUANTILES_SQL),
    ("topic_edges", plans.TOPIC_EDGES_SQL),
    ("adjacency_lists", plans.ADJACENCY_LISTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_graph_job_matches_sql(spark, sf001, duck, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), duck, sql)


def test_reply_multiplies_tags(spark):
    ht = "struct<hashtags: array<struct<text: string>>>"
    schema = (f"id_str string, created_at string, in_reply_to_status_id_str string, "
              f"in_reply_to_user_id_str string, entities {ht}, user struct<id: bigint>, "
              f"place struct<country_code: string>")
    post = ("1", "Sun Nov 01 00:00:00 +0000 2026", None, None,
            {"hashtags": [{"text": "a"}, {"text": "b"}, {"text": "c"}]}, {"id": 10}, None)
    reply = ("2", "Sun Nov 01 00:01:00 +0000 2026", "1", "10",
             {"hashtags": [{"text": "x"}, {"text": "y"}]}, {"id": 11}, None)
    g = ops.reply_graph(spark.createDataFrame([post, reply], schema), "SALT")
    rows = g.collect()
    assert sum(1 for r in rows if r.topic_replied is not None) == 6
    assert sum(1 for r in rows if r.topic_replied is None) == 3
    edges = {(r.topic, r.w) for r in ops.topic_edges(g).collect()}
    assert edges == {("x", 3.0), ("y", 3.0)}


def test_quantiles_type_two(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "cnt long")
    got = {r.p: r.q for r in ops.exact_quantiles(df).collect()}
    assert got == {0.5: 5.5, 0.9: 9.5, 0.95: 10.0, 0.99: 10.0}


def test_approx_quantiles_within_rank_error(spark, sf001):
    values = ops.topic_row_counts(ops.reply_graph(plans.read_posts(spark, sf001), "SALT"))
    sorted_counts = sorted(r.cnt for r in values.collect())
    n = len(sorted_counts)
    for r in ops.approx_quantiles(values).collect():
        lo = sorted_counts[max(1, math.floor(n * (r.p - 0.01))) - 1]
        hi = sorted_counts[min(n, math.ceil(n * (r.p + 0.01))) - 1]
        assert lo <= r.q <= hi and r.q in sorted_counts


def _edges(spark, rows):
    return spark.createDataFrame(rows, "topic string, source string, destination string, w double")


def _brute_force(rows, alpha=0.85, max_iter=150, tol=1e-9):
    out = {}
    for topic in {r[0] for r in rows}:
        es = [r for r in rows if r[0] == topic]
        nodes = sorted({r[1] for r in es} | {r[2] for r in es})
        ix = {v: i for i, v in enumerate(nodes)}
        n = len(nodes)
        wout = np.zeros(n)
        for _, s, d, w in es:
            wout[ix[s]] += w
        r = np.full(n, 1 / n)
        for _ in range(max_iter):
            new = np.full(n, (1 - alpha) / n)
            dmass = sum(r[i] for i in range(n) if wout[i] == 0)
            new += alpha * dmass / n
            for _, s, d, w in es:
                new[ix[d]] += alpha * r[ix[s]] * w / wout[ix[s]]
            delta = np.abs(new - r).sum()
            r = new
            if delta < tol:
                break
        out.update({(topic, v): r[ix[v]] for v in nodes})
    return out


GRAPH = [
    ("t1", "A", "B", 1.0),
    ("t2", "a", "b", 2.0), ("t2", "b", "c", 1.0), ("t2", "c", "a", 1.0), ("t2", "a", "a", 1.0),
    ("t2", "c", "d", 3.0),
    ("t3", "x", "y", 1.0), ("t3", "y", "x", 1.0),
]


@pytest.mark.parametrize("local_edges", [pagerank.LOCAL_EDGE_LIMIT, 0])
def test_pagerank_paths_match_brute_force(spark, local_edges):
    got = {(r.topic, r.source): r.rank
           for r in pagerank.topic_pagerank(_edges(spark, GRAPH), local_edges=local_edges).collect()}
    want = _brute_force(GRAPH)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    assert got[("t1", "A")] == pytest.approx(0.350877, abs=1e-6)
    assert got[("t1", "B")] == pytest.approx(0.649123, abs=1e-6)
    for t in ("t1", "t2", "t3"):
        assert sum(v for (tt, _), v in got.items() if tt == t) == pytest.approx(1.0)


def test_one_round_values(spark):
    got = {r.source: r.rank for r in
           pagerank.topic_pagerank(_edges(spark, GRAPH[:1]), max_iter=1).collect()}
    assert got == {"A": pytest.approx(0.2875), "B": pytest.approx(0.7125)}


def test_string_to_int_values(spark):
    df = spark.createDataFrame([(s,) for s in ["hadoop", "Aa", "BB", "", "😀", None, "abc"]], "s string")
    got = [r.h for r in df.select(string_to_int("s").alias("h")).collect()]
    assert got == [-1224864731, 2112, 2112, 0, 1772899, None, 96354]


def test_influencer_ranking_ids(spark, sf001):
    out = plans.influencer_ranking(spark, sf001)
    ranks = {(r.topic, r.source): r.rank for r in plans.topic_pagerank(spark, sf001).collect()}
    rows = out.collect()
    assert len(rows) == len(ranks)
    for r in rows[:50]:
        assert r.rank == pytest.approx(ranks[(r.topic, r.source)], abs=1e-12)
        h = 0
        for unit in r.topic.encode("utf-16-be").hex().__iter__() and [
            int(r.topic.encode("utf-16-be").hex()[i:i + 4], 16)
            for i in range(0, len(r.topic.encode("utf-16-be").hex()), 4)
        ]:
            h = (31 * h + unit) % 2**32
        assert r.topic_id == (h - 2**32 if h >= 2**31 else h)


def test_pagerank_mixed_paths_and_many_topics(spark):
    # Made-up graph: many small topics in few buckets, one topic large enough for the distributed path.
    rows = list(GRAPH)
    for t in range(40):
        for i in range(t % 5 + 1):
            rows.append((f"m{t}", f"u{i}", f"u{(i * 3 + t) % 7}", float(1 + (i + t) % 3)))
    want = _brute_force(rows)
    for local_edges in (4, 10_000):
        got = {(r.topic, r.source): r.rank
               for r in pagerank.topic_pagerank(_edges(spark, rows), local_edges=local_edges).collect()}
        assert got.keys() == want.keys()
        for k in want:
            assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_each_side_of_the_reply_join_reads_posts_once(spark, sf001):
    assert table_scans(ops.reply_graph(plans.read_posts(spark, sf001), "SALT"), "posts") == 2


def test_avro_round_trip_reads_the_stored_graph_once(spark, sf001, monkeypatch):
    read_again = []
    monkeypatch.setattr(plans, "multiset_digest", lambda df: read_again.append(df) or multiset_digest(df))
    plans.avro_round_trip(spark, sf001)
    assert [df.inputFiles()[0].rsplit(".", 1)[1] for df in read_again] == ["avro"]


def test_avro_round_trip_notices_lost_rows(spark, sf001, monkeypatch):
    read_avro = plans.files.read_avro
    monkeypatch.setattr(plans.files, "read_avro", lambda *args: read_avro(*args).filter("topic_replied IS NULL"))
    with pytest.raises(AssertionError, match="differs"):
        plans.avro_round_trip(spark, sf001)


def test_only_the_last_round_stays_on_storage(spark):
    rounds = Rounds(spark, "test-rounds")
    for n in range(3):
        state = rounds.keep(spark.range(n))
    assert state.count() == 2
    folder = spark._jvm.org.apache.hadoop.fs.Path(rounds._folder)
    listed = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    assert [f.getPath().getName() for f in listed] == ["2"]


def test_rounds_of_large_topics_move_numbers_only(spark, monkeypatch):
    kept = []

    class Watched(Rounds):
        def keep(self, state):
            kept.append({kind for _, kind in state.dtypes})
            return super().keep(state)

    monkeypatch.setattr(pagerank, "Rounds", Watched)
    pagerank.topic_pagerank(_edges(spark, GRAPH), max_iter=2, local_edges=0).collect()
    assert len(kept) > 2
    assert not any("string" in kinds for kinds in kept)


def test_ids_of_ranks_are_stored_and_not_computed_again(spark, sf001):
    assert "aggregate(" not in plans.influencer_ranking(spark, sf001)._jdf.queryExecution().toString()
