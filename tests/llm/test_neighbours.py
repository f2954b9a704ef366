import numpy as np
import pytest
from pyspark.sql import functions as F

from postlytics.llm import neighbours
from postlytics.session import run_folder, stored
from tests.conftest import final_plan, sf_dir

SCHEMA = "vec_id long, embedding array<float>, rank int"


def by_brute_force(rows, asked, k=5):
    """Every query against every row in double precision, ties to the smaller id."""
    rows = {i: np.array(v, np.float32).astype(float) for i, v, *_ in rows if v and None not in v}
    rows = {i: v for i, v in rows.items() if np.isfinite(v).all() and v.any()}
    found = {}
    for q in asked:
        if q in rows:
            scores = [(-round(float(rows[q] @ v / np.sqrt((rows[q] @ rows[q]) * (v @ v))), 12), i) for i, v in rows.items() if i != q]
            found[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


def answers(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def search(spark, rows, every=10):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return answers(neighbours.nearest_neighbours(df.filter(F.col("vec_id") % every == 0), df))


def same(got, want):
    assert got.keys() == {q for q, near in want.items() if near}
    for q, near in got.items():
        assert [i for i, _ in near] == [i for i, _ in want[q]]
        assert [s for _, s in near] == pytest.approx([s for _, s in want[q]], abs=1e-12)


def test_copies_ties_and_unusable_vectors(spark):
    pick = np.random.default_rng(2)
    rows = [(i, pick.standard_normal(12).round(2).tolist(), 0) for i in range(60)]
    rows += [(i, rows[3][1], 0) for i in range(100, 160)]  # a vector with many copies
    rows += [(200, None, 0), (210, [0.0] * 12, 0), (220, [None] + [1.0] * 11, 0), (230, [float("nan")] * 12, 0), (240, [], 0), rows[5]]
    same(search(spark, rows), by_brute_force(rows, range(0, 300, 10)))


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_rows(spark, n):
    rows = [(10 * i, [1.0, float(i)], 0) for i in range(n)]
    same(search(spark, rows), by_brute_force(rows, range(0, 10 * n, 10)))


def test_recall_in_lists_with_a_crowded_one(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PER_LIST", 100)
    monkeypatch.setattr(neighbours, "PIECE", 150)
    pick = np.random.default_rng(6)
    centres = pick.standard_normal((20, 32))
    centre = np.where(np.arange(3000) % 3 == 0, 0, pick.integers(0, 20, 3000))  # a third around one centre
    vectors = centres[centre] + 0.5 * pick.standard_normal((3000, 32))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got, want = search(spark, rows, 20), by_brute_force(rows, range(0, 3000, 20))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert got.keys() == want.keys() and hits >= 0.9 * 5 * len(want)
    exact = {(q, i): s for q in want for i, s in want[q]}
    assert all(s == pytest.approx(exact[q, i], abs=1e-12) for q, near in got.items() for i, s in near if (q, i) in exact)


def test_recall_on_stored_embeddings(spark):
    rows = spark.read.parquet(f"{sf_dir('0.1')}/embeddings.parquet").select("vec_id", "embedding").collect()
    got = answers(neighbours.embedding_neighbours(spark, sf_dir("0.1")))
    want = by_brute_force([tuple(r) for r in rows], [r.vec_id for r in rows if r.vec_id % 50 == 0])
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert got.keys() == want.keys() and hits >= 0.9 * 5 * len(want)


def test_comparisons_end_early_and_keep_neighbours():
    pick = np.random.default_rng(8)
    vectors = neighbours.unit(pick.standard_normal((2000, 64)))
    index = neighbours.Index(64, np.linalg.qr(pick.standard_normal((64, 64)))[0], vectors[:1], vectors)
    turned = index.turned(vectors)
    exact = 2 - 2 * vectors[:50] @ vectors.T
    limits = np.sort(exact, axis=1)[:, 5]
    a, b = neighbours.possible_neighbours(index, turned[:50], limits + 1e-5, turned)
    left = set(zip(a.tolist(), b.tolist()))
    wanted = {(q, int(i)) for q in range(50) for i in np.argsort(exact[q])[:6]}
    assert len(wanted & left) >= 0.97 * len(wanted) and len(left) < 0.02 * exact.size


def test_visitors_of_many_lists_are_not_collected_by_the_driver(spark):
    pick = np.random.default_rng(4)
    rows = [(i, pick.standard_normal(8).tolist(), 0) for i in range(40)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    folder = run_folder(spark, "test-visitors")
    members = stored(vectors.select(F.array("vec_id").alias("ids"), "embedding", (F.col("vec_id") % 4).cast("int").alias("list")), f"{folder}/lists")
    asked = stored(vectors.select(F.col("vec_id").alias("key"), "embedding"), f"{folder}/asked")
    visitors = asked.select("key", "embedding", F.lit(9.0).alias("reach"), F.explode(F.sequence(F.lit(0), F.lit(3))).alias("list"))
    index = neighbours.fit_index(vectors, 8)
    lines = final_plan(neighbours.compare_lists(visitors, members, index, 3)).splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in lines]
    sent = [i for i, line in enumerate(lines) if "BroadcastExchange" in line]
    assert sent
    for i in sent:
        end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
        assert not any("embedding" in line for line in lines[i:end])
