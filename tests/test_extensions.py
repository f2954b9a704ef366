import re

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlytics.functions.text import HASHTAG_TOKEN, split_space
from postlytics.operators import extensions as ext
from postlytics.plans import extensions as plans
from postlytics.sources.tables import read_posts


def test_registered_scalar_matches_builtin(spark, sf001):
    got = {(r.id_str, r.hashtag_share) for r in plans.register_scalar(spark, sf001).collect()}
    toks = split_space("text")
    tags = F.size(F.filter(toks, lambda x: x.rlike(HASHTAG_TOKEN)))
    want_df = read_posts(spark, sf001).select(
        "id_str", F.when(F.size(toks) > 0, tags / F.size(toks)).alias("s"))
    want = {(r.id_str, r.s) for r in want_df.collect()}
    assert len(got) == len(want)
    assert {(a, None if b is None else round(b, 9)) for a, b in got} == \
        {(a, None if b is None else round(b, 9)) for a, b in want}
    df_call = read_posts(spark, sf001).select(ext.call("hashtag_share", "text").alias("s")).count()
    assert df_call == read_posts(spark, sf001).count()


def test_sql_function_registration(spark):
    ext.register_sql_function(spark, "twice", "x INT", "INT", "x * 2")
    assert spark.sql("SELECT twice(21) AS v").first().v == 42


def test_flat_map_matches_regex_brute_force(spark, sf001):
    got = sorted(tuple(r) for r in plans.flat_map(spark, sf001).collect())
    want = []
    for r in read_posts(spark, sf001).select("id_str", "text").collect():
        for m in re.findall(r"(?:^|(?<=[^A-Za-z0-9_]))@([A-Za-z0-9_]+)", r.text or ""):
            want.append((r.id_str, m))
    assert got == sorted(want) and got


def test_reduce_groups_matches_window_version(spark, sf001):
    got = {tuple(r) for r in plans.reduce_groups(spark, sf001).collect()}
    from postlytics.functions.time import parse_post_time

    ev = read_posts(spark, sf001).select(F.col("user.id").alias("user_id"),
                                         parse_post_time("created_at").alias("dt"), "id_str") \
        .filter(F.col("dt").isNotNull())
    w = Window.partitionBy("user_id").orderBy("dt", "id_str")
    gaps = ev.withColumn("g", F.unix_seconds("dt") - F.unix_seconds(F.lag("dt").over(w)))
    want_df = gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        (F.unix_seconds(F.max("dt")) - F.unix_seconds(F.min("dt"))).alias("span"),
        F.coalesce(F.max("g"), F.lit(0)).alias("gap"))
    want = {tuple(r) for r in want_df.collect()}
    assert got == want


def test_reduce_groups_folds_across_chunks(spark):
    rows = [(k, i) for k in (1, 2, None) for i in range(5)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(3)
    out = ext.reduce_groups(
        df, ["k"], ["v"],
        lambda key: [],
        lambda st, chunk: st + chunk["v"].tolist(),
        lambda key, st: pd.DataFrame({"k": [key[0]], "vs": [",".join(map(str, st))]}),
        "k long, vs string",
    )
    assert {(r.k, r.vs) for r in out.collect()} == {(1, "0,1,2,3,4"), (2, "0,1,2,3,4"), (None, "0,1,2,3,4")}


@pytest.fixture
def small_partitions(spark):
    """Partitions stay apart, however few rows they hold."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, False)
    yield
    spark.conf.set(name, before)


def test_reduce_groups_spreads_a_large_group_and_keeps_its_order(spark, small_partitions):
    hot, big = 7, (1 << 50) + 1
    rows = [(hot, i) for i in range(4000)] + [(k, i) for k in (None, big, 8) for i in range(3)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)

    def fold(state, chunk):
        return [*state, *chunk["v"].tolist()]

    out = ext.reduce_groups(
        df, ["k"], ["v"], lambda key: [], fold,
        lambda key, state: pd.DataFrame({"k": pd.array([key[0]], "Int64"), "vs": [",".join(map(str, state))], "runs": [state.count(-1)]}),
        "k long, vs string, runs long",
        # a mark where two runs meet shows that several tasks took part
        merge=lambda earlier, later: [*earlier, -1, *later],
    )
    got = {r.k: ([int(v) for v in r.vs.split(",") if v != "-1"], r.runs) for r in out.collect()}
    assert set(got) == {hot, big, 8, None}
    assert got[hot][0] == list(range(4000)) and got[hot][1] > 0
    assert all(got[k][0] == [0, 1, 2] for k in (None, big, 8))


def test_reduce_groups_without_rows(spark):
    df = spark.createDataFrame([], "k long, v long")
    out = ext.reduce_groups(df, ["k"], ["v"], lambda key: 0, lambda s, c: s, lambda key, s: pd.DataFrame(), "k long", merge=max)
    assert out.count() == 0
