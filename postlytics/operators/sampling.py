"""Exact-size, repeatable simple random sample without replacement.

``df.sample(fraction)`` keeps each row with probability ``fraction``, so the
sample size varies from run to run. ``sample_exact`` returns exactly
``ceil(fraction * N)`` rows, the same rows for the same seed and data: those
with the smallest seeded 128-bit hash of their content and copy number.

Equal rows are counted, and their copies numbered, so that each copy is drawn
on its own. The copies of a row that makes up much of the data are numbered
in blocks, which many tasks share.

No global sort is needed. The hash is cut into 16-bit levels; each level is
one aggregation to a histogram of at most 65,536 buckets (map-side
combined), from which the driver finds the bucket holding the k-th row.
Buckets below it are taken whole; only that boundary bucket is refined
further, until it is small enough for a bounded ``orderBy().limit()``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.session import run_folder, stored

# A boundary bucket at most this large is ordered directly.
SMALL_BOUNDARY = 100_000
# Copies of one row that a task numbers at a time.
COPY_BLOCK = 100_000


def _levels(h1: Column, h2: Column) -> list[Column]:
    """Monotone keys, coarse to fine: the top 16, 32, 48 and 64 bits of each hash."""
    keys = []
    for h in (h1, h2):
        for shift in (48, 32, 16, 0):
            keys.append(F.shiftright(h, shift) if shift else h)
    return keys


def _numbered_copies(df: DataFrame, seed: int) -> DataFrame:
    """Every row of ``df`` with two hashes, ``_h1`` and ``_h2``, of its content and copy number.

    Rows are hashed as JSON text, since a hash over columns skips nulls and
    would take ``('a', null)`` for ``(null, 'a')``.
    """
    content = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_content", content)
    counted = distinct.select(
        *df.columns, "_n",
        F.xxhash64(F.lit(seed), "_content").alias("_a"),
        F.xxhash64("_content", F.lit(seed)).alias("_b"),
    )
    counted = stored(counted, run_folder(df.sparkSession, "sample"))
    few = counted.filter(F.col("_n") <= COPY_BLOCK).withColumn("_from", F.lit(0).cast("long"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPY_BLOCK).cast("long"))
    many = counted.filter(F.col("_n") > COPY_BLOCK).withColumn("_from", F.explode(starts))
    blocks = few.unionByName(many.repartition("_a", "_from"))
    last = F.least(F.col("_from") + COPY_BLOCK, F.col("_n")) - 1
    copies = blocks.withColumn("_copy", F.explode(F.sequence("_from", last)))
    return copies.select(
        *df.columns, F.xxhash64("_a", "_copy").alias("_h1"), F.xxhash64("_b", "_copy").alias("_h2")
    )


def _boundary(hist: list[tuple[int, int]], k: int) -> tuple[int, int, int]:
    """``(bucket, rows before it, rows in it)`` for the bucket holding the k-th row."""
    before = 0
    for key, cnt in sorted(hist):
        if before + cnt >= k:
            return key, before, cnt
        before += cnt
    raise ValueError("histogram holds fewer than k rows")


def sample_exact(df: DataFrame, fraction: float, seed: int = 0, small: int = SMALL_BOUNDARY) -> DataFrame:
    """Exactly ``ceil(fraction * N)`` rows of ``df``, chosen by a seeded hash of each row and copy."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    cols = df.columns
    hashed = _numbered_copies(df, seed)
    keys = _levels(F.col("_h1"), F.col("_h2"))

    inside = F.lit(True)  # rows still in the boundary bucket
    taken = F.lit(False)  # rows in buckets wholly below the boundary
    k = None
    need = None
    for key in keys:
        hist = [
            (r["_b"], r["cnt"])
            for r in hashed.filter(inside).groupBy(key.alias("_b")).agg(F.count(F.lit(1)).alias("cnt")).collect()
        ]
        if k is None:
            n = sum(c for _, c in hist)
            k = math.ceil(fraction * n)
            need = k
            if k == 0:
                return df.limit(0)
            if k == n:
                return df
        bucket, before, size = _boundary(hist, need)
        taken = taken | (inside & (key < F.lit(bucket)))
        inside = inside & (key == F.lit(bucket))
        need -= before
        if size <= small:
            break

    whole = hashed.filter(taken)
    part = hashed.filter(inside).orderBy("_h1", "_h2").limit(need)
    return whole.unionByName(part).select(*cols)
