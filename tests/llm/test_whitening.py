import math

import numpy as np
import pytest

from postlytics.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long"


def spectrum(values, seed=1):
    """A symmetric matrix with the given eigenvalues."""
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        np.geomspace(1e6, 1e-3, 64),
        np.r_[[7.0] * 20, [3.0] * 20, np.linspace(1, 2, 24)],
        np.r_[[5.0, 5.0 + 1e-9, 5.0 - 1e-9], np.linspace(0.1, 1, 47)],
        np.r_[[4.0, 2.0], np.zeros(30)],
        np.array([3.0]),
        np.linspace(100, 101, 200),
    ],
    ids=["wide", "repeated", "close", "deficient", "single", "dense"],
)
def test_components_equal_a_full_decomposition(values):
    a = spectrum(values)
    a = (a + a.T) / 2
    found, vectors = whitening.leading_components(a, 32)
    want = np.sort(values)[::-1]
    want = want[want > 1e-9 * want[0]][:32]
    assert len(found) == len(want)
    assert np.allclose(found, want, rtol=1e-10, atol=1e-12 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.linalg.norm(a @ vectors - vectors * found, axis=0).max() < 1e-11 * want[0]


def test_inertia_counts_eigenvalues():
    values = np.array([-2.0, 0.0, 1.0, 1.0, 5.0])
    bands = whitening.tridiagonal(spectrum(values))
    assert [whitening.inertia(bands, s) for s in (-3, -1, 0.5, 1.5, 6)] == [0, 1, 2, 4, 5]


def by_hand(rows):
    """Exact sums over a list, then a dense decomposition."""
    kept = [(i, v) for i, v, *_ in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    x = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for _, v in kept]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    off = np.array([[n * c - s for c, s in zip(v, sums)] for v in x], dtype=object)
    centred = off.astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return kept, n, [int(sum(c * c for c in row)) for row in off], values, np.abs(centred @ axes / np.sqrt(np.maximum(values, 1e-300)))


def test_whitening_equals_exact_sums(spark):
    pick = np.random.default_rng(4)
    rows = [(i, [float(c) for c in v], 9) for i, v in enumerate(pick.standard_normal((300, 40)) * np.linspace(0.5, 4, 40))]
    rows += [(500, None, 9), (501, [float("nan")] + [0.0] * 39, 9), (502, [None] + [0.0] * 39, 9), (503, [float("inf")] * 40, 9),
             (504, [], 9), (3, rows[3][1], 9)]
    kept, n, deviations, values, projected = by_hand(rows)
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == 32 * len(kept) and {r.n for r in got} == {n}
    place = {i: at for at, (i, _) in enumerate(kept)}
    for r in got:
        at = place[r.vec_id]
        assert r.deviation == deviations[at]
        assert abs(r.whitened) == pytest.approx(projected[at, r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-10)
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-10


def test_large_deviations_stay_exact():
    moments = whitening.Moments(3_000_000, np.array([3_000_000 * 5 + 1, 7]))
    x = np.array([[900, 1], [-4, 0]])
    want = [sum((3_000_000 * int(c) - int(s)) ** 2 for c, s in zip(row, moments.sums)) for row in x]
    assert whitening.Moments.deviation(moments, x).tolist() == want
    with pytest.raises(OverflowError):
        moments.deviation(np.array([[10**9, 0]]))


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whitened(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(ValueError):
        whitening.whitened(spark.createDataFrame([(1, [1.0], 0), (2, [1.0, 2.0], 0)], SCHEMA))
