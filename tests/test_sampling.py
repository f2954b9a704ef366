import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlytics.operators import sampling
from postlytics.operators.sampling import sample_exact
from postlytics.plans import feed as plans
from postlytics.sources.tables import read_posts


def _brute(df, fraction, seed):
    cols = df.columns
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    copy = (F.row_number().over(Window.partitionBy("t").orderBy("t")) - 1).cast("long")
    rows = df.select(*cols, text.alias("t")).select(
        *cols,
        F.xxhash64(F.xxhash64(F.lit(seed), "t"), copy).alias("a"),
        F.xxhash64(F.xxhash64("t", F.lit(seed)), copy).alias("b"),
    ).collect()
    k = math.ceil(fraction * len(rows))
    best = sorted(rows, key=lambda r: (r["a"], r["b"]))[:k]
    return sorted(repr(tuple(r)[: len(cols)]) for r in best)


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("small", [100_000, 10, 1])
def test_sample_posts_is_exact_and_matches_brute_force(spark, sf001, small):
    posts = read_posts(spark, sf001)
    got = sample_exact(posts, 0.2, 17, small=small)
    assert got.count() == math.ceil(0.2 * posts.count())
    assert _rows(got) == _brute(posts, 0.2, 17)


def test_sample_posts_job_is_repeatable(spark, sf001):
    a = _rows(plans.sample_posts(spark, sf001))
    assert a == _rows(plans.sample_posts(spark, sf001))
    assert len(a) == math.ceil(0.2 * read_posts(spark, sf001).count())


def test_sample_fills_hot_duplicate_group(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPY_BLOCK", 700)
    # Made-up rows: one row repeated many times, a few distinct rows and nulls.
    rows = [(1, "hot")] * 3000 + [(i, f"r{i}") for i in range(2, 60)] + [(None, None)] * 5
    df = spark.createDataFrame(rows, "id long, s string").repartition(7)
    for fraction in (0.0, 0.01, 0.3, 0.999, 1.0):
        got = sample_exact(df, fraction, 3, small=10)
        assert got.count() == math.ceil(fraction * len(rows))
        assert _rows(got) == _brute(df, fraction, 3)


def test_copies_and_rows_with_nulls_are_drawn_on_their_own(spark):
    # Made-up rows: every pair twice, and pairs that differ only in where the null is.
    rows = [(f"v{i}", None) for i in range(500)] * 2 + [(None, f"v{i}") for i in range(500)] * 2
    got = Counter(tuple(r) for r in sample_exact(spark.createDataFrame(rows, "a string, b string"), 0.5, 1).collect())
    assert sum(got.values()) == 1000
    assert 300 < sum(n == 1 for n in got.values()) < 700
    assert 100 < sum((b, a) not in got for a, b in got)
