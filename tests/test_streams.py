import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postlytics.operators import feed as feed_ops
from postlytics.plans import streams as plans
from postlytics.sources.tables import FEED, read_table
from postlytics.streaming import operators as ops
from postlytics.streaming.runner import read_stream
from tests.conftest import assert_same_rows

CASES = [
    ("stream_relay", plans.STREAM_RELAY_SQL),
    ("stream_parse_text", plans.STREAM_PARSE_TEXT_SQL),
    ("stream_echo", plans.STREAM_ECHO_SQL),
    ("stream_users", plans.STREAM_USERS_SQL),
    ("stream_window_count", plans.STREAM_WINDOW_COUNT_SQL),
    ("stream_score_sentiment", plans.STREAM_SCORE_SENTIMENT_SQL),
    ("stream_sentiment_stats", plans.STREAM_SENTIMENT_STATS_SQL),
    ("stream_lifetime_sentiment", plans.STREAM_LIFETIME_SENTIMENT_SQL),
    ("stream_hashtag_trend", plans.STREAM_HASHTAG_TREND_SQL),
    ("ingest_incremental", plans.INGEST_INCREMENTAL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_sql(spark, sf001, duck, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), duck, sql)


def _feed_posts(spark, base, *keep):
    return ops.parse_text(read_table(spark, base, "post_feed"), *keep)


def test_top_hashtags_approx_within_bounds(spark, sf001):
    from postlytics.functions.text import extract_hashtags

    got = {(r.window_start, r.tag): r.est for r in plans.stream_top_hashtags_approx(spark, sf001).collect()}
    tags = _feed_posts(spark, sf001, "arrived_at").select(
        F.window("arrived_at", "1 hour").start.alias("w"), F.explode(extract_hashtags("text", "scan")).alias("tag"))
    exact = {(r.w, r.tag): r.c for r in tags.groupBy("w", "tag").agg(F.count(F.lit(1)).alias("c")).collect()}
    totals = {}
    for (w, _), c in exact.items():
        totals[w] = totals.get(w, 0) + c
    assert got
    for (w, tag), c in exact.items():
        m = totals[w]
        if c > 0.01 * m:
            assert (w, tag) in got
        if c <= 0.005 * m:
            assert (w, tag) not in got
    for (w, tag), est in got.items():
        c = exact[(w, tag)]
        assert c - 0.005 * totals[w] <= est <= c


def test_frequent_summary_bounds_on_skewed_counts(spark):
    # Made-up counts: one hot tag, a few mid tags and a long tail.
    rows = [("h", "hot", 5000)] + [("h", f"m{i}", 300 - i) for i in range(20)] + \
        [("h", f"t{i}", 1 + i % 3) for i in range(3000)]
    counts = spark.createDataFrame(rows, "window_start string, tag string, cnt long")
    total = sum(r[2] for r in rows)
    got = {r.tag: r.cnt for r in ops.frequent_summary(counts, "window_start", k=50).collect()}
    true = {r[1]: r[2] for r in rows}
    assert len(got) <= 50 and "hot" in got
    for tag, est in got.items():
        assert true[tag] - total / 51 <= est <= true[tag]


def test_stream_sql_matches_batch_sql(spark, sf001):
    got = plans.stream_sql(spark, sf001)
    merged = got.groupBy("lang").agg(F.sum("messages").alias("n"), F.min("first_arrival").alias("a"),
                                     F.max("last_arrival").alias("b"))
    read_table(spark, sf001, "post_feed").createOrReplaceTempView("whole_feed")
    want = spark.sql(plans.DEFAULT_BATCH_SQL.format(batch="whole_feed"))
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in want.collect()}


def test_clean_english_matches_batch_and_quality(spark, sf001):
    from postlytics.operators import language as lang_ops
    from postlytics.plans.language import LANGS

    got = plans.stream_clean_english(spark, sf001)
    profiles = lang_ops.train_profiles(read_table(spark, sf001, "lang_samples"))
    want = plans.english(_feed_posts(spark, sf001), profiles)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())

    feed = read_table(spark, sf001, "post_feed").select(
        "msg_id", F.get_json_object("value", "$.lang").alias("lang"))
    posts = _feed_posts(spark, sf001).join(feed, "msg_id")
    words = F.filter(F.split("text", " "), lambda w: (w != "") & ~w.rlike("^[#@]") & ~w.startswith("http"))
    judged = posts.filter(F.col("lang").isin(*LANGS) & (F.size(words) >= 3)).select("msg_id", "lang")
    kept = judged.join(got.select("msg_id", F.lit(True).alias("kept")), "msg_id", "left")
    stats = {r.is_en: (r.n, r.k) for r in kept.groupBy((F.col("lang") == "en").alias("is_en")).agg(
        F.count(F.lit(1)).alias("n"), F.count("kept").alias("k")).collect()}
    n_en, k_en = stats[True]
    n_other, k_other = stats[False]
    assert k_en / n_en >= 0.85
    assert (n_other - k_other) / n_other >= 0.85


def test_english_sentiment_matches_batch_chain(spark, sf001):
    from postlytics.operators import language as lang_ops
    from postlytics.operators import sentiment

    got = plans.stream_english_sentiment(spark, sf001)
    profiles = lang_ops.train_profiles(read_table(spark, sf001, "lang_samples"))
    lists = sentiment.WordLists.from_lines(read_table(spark, sf001, "lexicon_lines"))
    posts = plans.english(_feed_posts(spark, sf001, "arrived_at"), profiles)
    want = ops.merge_window_stats(ops.window_stats(ops.score_at_arrival(posts, lists)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert got.count() > 0


def test_state_across_out_of_order_batches(spark, sf001, duck):
    # The feed split into four files interleaved in time, one file per micro-batch:
    # every batch holds posts from all intervals, so per-batch partials of the same
    # window or hour must merge to the single-batch result.
    from postlytics.session import run_folder

    land = run_folder(spark, "test_landing")
    feed = read_table(spark, sf001, "post_feed")
    feed.withColumn("_part", F.col("msg_id") % 4).write.partitionBy("_part").parquet(f"{land}/staged")
    for i in range(4):
        spark.read.parquet(f"{land}/staged/_part={i}").write.parquet(f"{land}/feed/{i}")
    stream = spark.readStream.schema(FEED).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(f"{land}/feed")
    lexicon = read_table(spark, sf001, "lexicon_lines")
    got = plans.hashtag_trend(spark, stream, lexicon, run_folder(spark, "test_trend"))
    assert_same_rows(got, duck, plans.STREAM_HASHTAG_TREND_SQL)
    stream2 = spark.readStream.schema(FEED).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(f"{land}/feed")
    life = plans.lifetime_sentiment(spark, stream2, sf001, run_folder(spark, "test_life"))
    assert_same_rows(life, duck, plans.STREAM_LIFETIME_SENTIMENT_SQL)


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory):
    """The same tables, each a folder of part files."""
    base = str(tmp_path_factory.mktemp("folders"))
    for name in ("post_feed", "posts", "lexicon_lines", "lang_samples"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("stream_relay", plans.STREAM_RELAY_SQL),
        ("stream_users", plans.STREAM_USERS_SQL),
        ("stream_sentiment_stats", plans.STREAM_SENTIMENT_STATS_SQL),
        ("stream_hashtag_trend", plans.STREAM_HASHTAG_TREND_SQL),
    ],
)
def test_streams_read_folders_of_part_files(spark, folder_tables, duck, name, sql):
    assert_same_rows(getattr(plans, name)(spark, folder_tables), duck, sql)


def test_messages_that_are_not_one_json_value_are_rejected(spark):
    # made-up messages: two valid posts, then broken ones
    values = ['{"text": "a"}', ' {"text": "b\\nc"} ', '{"text": "a"} junk', '{"text": "a"}, {}', '{"text": "a"}] x', "", None]
    feed = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string")
    rows = {r.msg_id: r.status for r in feed_ops.parse_json_records(feed).collect()}
    assert [rows[i] for i in range(len(values))] == ["parsed"] * 2 + ["rejected"] * 5


def test_users_and_places_are_written_once_across_batches(spark, tmp_path):
    # made-up messages: a batch without posts, then the same user twice in one interval
    body = '{"text": "x", "user": {"id_str": "1", "name": "n"}, "place": {"id": "p", "country_code": "GB"}}'
    schema = "msg_id long, arrived_at timestamp, value string"
    at = datetime(2026, 11, 1, 12)
    for batch_id, value in enumerate(["no post", body, body]):
        batch = spark.createDataFrame([(batch_id, at, value)], schema)
        plans.ingest_feed_batch(batch, batch_id, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/tweets").count() == 2
    assert spark.read.parquet(f"{tmp_path}/users").count() == 1
    assert spark.read.parquet(f"{tmp_path}/places").count() == 1
