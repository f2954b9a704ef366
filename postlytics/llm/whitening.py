"""Whitening of embeddings on their principal components, which contour integration finds.

Sums and the covariance matrix come from all vectors, one pass each. Only the
matrix, whose size is set by the length of the vectors, reaches the driver.
There the spectrum is cut into intervals that hold a few eigenvalues each.
Integrating the resolvent around an interval keeps the eigenvectors that
belong inside and damps all others; Rayleigh-Ritz then extracts them. The
inertia of shifted matrices says how many there must be, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.text_arrays import small_batches
from postlytics.llm.vectors import matrix, usable_vectors, vector_length

COMPONENTS = 32
#: Entries are whole multiples of 1 / STEPS, counted from -ORIGIN / STEPS on.
STEPS, ORIGIN = 64, 1_000_000
#: Variance, as a share of the largest, from which on a component counts as more than rounding.
LEAST_VARIANCE = 1e-10
_PER_INTERVAL = 10
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(8)


# ---- eigenvectors of a symmetric matrix -------------------------------------


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``, by Householder reflections."""
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size:
            x /= size
            a[k + 1 :, k:] -= 2 * np.outer(x, x @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def inertia(bands: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Eigenvalues below ``shift``: the negative pivots of the shifted matrix."""
    diagonal, off = bands
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) or np.finfo(float).tiny
    pivot, below = 1.0, 0
    for d, squared in zip(diagonal.tolist(), [0.0, *(off**2).tolist()]):
        pivot = d - shift - squared / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        below += pivot < 0
    return below


def intervals(bands: tuple[np.ndarray, np.ndarray], low: float, high: float, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals from ``low`` to ``high`` with their numbers of eigenvalues, highest first, until ``wanted`` are covered.

    An end never falls on an eigenvalue. Eigenvalues too close to be parted stay in one interval.
    """
    close = 1e-9 * (high - low)

    def parted(low: float, high: float) -> float | None:
        for share in (0.5, 0.37, 0.63, 0.21, 0.79):
            at = low + share * (high - low)
            if inertia(bands, at - close) == inertia(bands, at + close):
                return at
        return None

    found, covered = [], 0
    waiting = [(low, high, inertia(bands, high) - inertia(bands, low))]
    while waiting and covered < wanted:
        low, high, n = waiting.pop()
        if n == 0:
            continue
        at = parted(low, high) if n > _PER_INTERVAL and high - low > 8 * close else None
        if at is None:
            found.append((low, high, n))
            covered += n
        else:
            above = inertia(bands, high) - inertia(bands, at)
            waiting += [(low, at, n - above), (at, high, above)]
    return found


def eigenpairs_between(a: np.ndarray, low: float, high: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` eigenvalues of symmetric ``a`` from ``low`` to ``high``, rising, and their unit eigenvectors.

    Each round applies the spectral projector, by quadrature over a circle
    through both ends, to a subspace with room to spare, and solves the small
    problem inside it. Fails when the subspace doesn't settle on ``n`` pairs.
    """
    size, radius = len(a), (high - low) / 2
    room = min(size, 2 * n + 8)
    space = np.random.default_rng(17).standard_normal((size, room))
    turns = radius * np.exp(0.5j * np.pi * (1 - _NODES))
    exact = 1e-14 * size * np.abs(a).sum(axis=1).max()
    best = np.inf
    for _ in range(60):
        projected = np.zeros_like(space)
        for turn, weight in zip(turns, _WEIGHTS):
            shifted = ((low + high) / 2 + turn) * np.eye(size) - a
            projected += weight / 2 * (turn * np.linalg.solve(shifted, space.astype(complex))).real
        basis, sizes, _ = np.linalg.svd(projected, full_matrices=False)
        basis = basis[:, sizes > 1e-14 * sizes[0]]
        values, small = np.linalg.eigh(basis.T @ a @ basis)
        space = basis @ small
        inside = (values >= low) & (values < high)
        if inside.sum() == n:
            vectors = space[:, inside]
            off = np.linalg.norm(a @ vectors - vectors * values[inside], axis=0).max()
            # stop when another round no longer helps
            if off <= exact and off > best / 2:
                return values[inside], vectors
            best = min(best, off)
    if best <= exact:
        return values[inside], vectors
    raise ArithmeticError(f"{n} eigenvalues lie between {low} and {high}, and the subspace found {inside.sum()}")


def leading_components(covariance: np.ndarray, k: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and unit eigenvectors as columns; fewer where variance is only rounding."""
    bands = tridiagonal(covariance)
    reach = np.abs(bands[0]) + np.abs(np.r_[0, bands[1]]) + np.abs(np.r_[bands[1], 0])
    high = 1.01 * reach.max(initial=0)
    if high == 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    parts = [eigenpairs_between(covariance, *part) for part in intervals(bands, LEAST_VARIANCE * high, high, k)]
    if not parts:
        return np.zeros(0), np.zeros((len(covariance), 0))
    values = np.concatenate([v for v, _ in parts])
    vectors = np.concatenate([v for _, v in parts], axis=1)
    order = np.argsort(-values, kind="stable")[:k]
    vectors, _ = np.linalg.qr(vectors[:, order])
    return np.einsum("ij,ij->j", vectors, covariance @ vectors), vectors


# ---- passes over the vectors ------------------------------------------------


@dataclass(frozen=True)
class Moments:
    """Number of vectors, exact sums per dimension, and the whole number nearest to each mean."""

    n: int
    sums: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        return (2 * self.sums + self.n) // (2 * self.n)

    @property
    def rest(self) -> np.ndarray:
        """``n`` times the mean less ``centre``, exact."""
        return self.sums - self.n * self.centre

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Sum over dimensions of (n x - sum) squared, exact; fails when a 64-bit number can't hold it."""
        off = x - self.centre
        largest = self.n * (int(np.abs(off).max(initial=0)) + 1)
        if largest**2 * x.shape[1] >= 1 << 63:
            off, rest = off.astype(object), self.rest.astype(object)
            return np.array([int(v) for v in ((self.n * off - rest) ** 2).sum(axis=1)], dtype=np.int64)
        return ((self.n * off - self.rest) ** 2).sum(axis=1)


def whole_steps(column: pa.Array, length: int) -> np.ndarray:
    return np.floor(STEPS * matrix(column, length)).astype(np.int64) + ORIGIN


def summed(vectors: DataFrame, length: int, table: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all ``vectors`` of ``table(rows)``, a matrix whose size doesn't depend on the rows.

    Every task adds up its own; the rows of these matrices are then added by number over several tasks.
    """

    def rows_of(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), pa.array([v.tolist() for v in total.values()])], ["i", "v"]
            )

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in small_batches(batches):
            if batch.num_rows:
                total = total + table(whole_steps(batch.column(0), length))
        if not isinstance(total, int):
            yield from rows_of(dict(enumerate(total)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                v = v.values.to_numpy(zero_copy_only=False)
                total[i] = total[i] + v if i in total else v
        yield from rows_of(total)

    schema = f"i int, v array<{kind}>"
    parts = vectors.select("embedding").mapInArrow(part, schema)
    return np.array([r.v for r in sorted(parts.repartition("i").mapInArrow(merge, schema).collect())])


def whitened(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector on each leading component, scaled to unit variance.

    Rows (vec_id, embedding) give vec_id, component (from 1 by falling
    variance), n, deviation, whitened, explained and identity_error. Vectors
    that are null, empty or hold null or non-finite entries are left out. Equal
    rows get equal results. There are fewer components than asked for when the
    vectors don't vary in as many directions, and no rows when they are all equal.
    Vectors of different lengths are an error.
    """
    vectors = usable_vectors(rows.select("vec_id", "embedding"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = vector_length(vectors)
    if not length:
        return rows.sparkSession.createDataFrame([], schema)
    totals = summed(vectors, length, lambda x: np.vstack([np.full(length, len(x)), x.sum(axis=0)]), "long")
    moments = Moments(int(totals[0][0]), totals[1])

    def products(x: np.ndarray) -> np.ndarray:
        x = moments.centred(x)
        return x.T @ x

    covariance = summed(vectors, length, products, "double") / moments.n
    covariance = (covariance + covariance.T) / 2
    values, axes = leading_components(covariance, components)
    k = len(values)
    if not k:
        return rows.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)

    def checked(x: np.ndarray) -> np.ndarray:
        x = moments.centred(x) @ scaled
        return x.T @ x

    error = float(np.abs(summed(vectors, length, checked, "double") / moments.n - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for lo in range(0, batch.num_rows, 1024):
                part = batch.slice(lo, 1024)
                x = whole_steps(part.column(1), length)
                n = len(x)
                columns = [
                    np.repeat(np.arange(n), k), np.tile(np.arange(1, k + 1, dtype=np.int32), n), np.full(n * k, moments.n),
                    np.repeat(moments.deviation(x), k), (moments.centred(x) @ scaled).ravel(), np.tile(explained, n),
                    np.full(n * k, error),
                ]
                arrays = [part.column(0).take(pa.array(columns[0])), *map(pa.array, columns[1:])]
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in schema.split(", ")])

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All usable embeddings, whitened on their 32 leading components."""
    return whitened(spark.read.parquet(f"{base_dir}/embeddings.parquet").select(F.col("vec_id"), F.col("embedding")))
