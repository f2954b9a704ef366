from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postlytics.operators import feed as feed_ops
from postlytics.operators import language as lang_ops
from postlytics.plans import feed as plans
from postlytics.plans import language as lang_plans
from postlytics.session import run_folder
from postlytics.sources.tables import FEED, read_feed, read_posts
from tests.conftest import assert_same_rows

CASES = [
    ("parse_json_records", plans.PARSE_JSON_RECORDS_SQL),
    ("head_records", plans.HEAD_RECORDS_SQL),
    ("capture_posts", plans.CAPTURE_POSTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_job_matches_sql(spark, sf001, duck, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), duck, sql)


def test_language_profiles_match_sql(spark, sf001, duck):
    assert_same_rows(lang_plans.language_profiles(spark, sf001), duck, lang_plans.LANGUAGE_PROFILES_SQL)


def test_parse_rejects_odd_messages(spark):
    # Made-up messages for the test: a post, junk, notices, blanks and odd types.
    values = ['{"text":"a","id_str":"1"}', '{bad', '{"delete":{}}', '', '   ', None,
              '{"text":5}', '{"text":null}', '[1]', '{"text":"b","id_str":7}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string")
    got = {r.msg_id: (r.status, r.id_str, r.text, r.raw) for r in feed_ops.parse_json_records(df).collect()}
    assert got[0] == ("parsed", "1", "a", None)
    assert got[9] == ("parsed", None, "b", None)
    for i in range(1, 9):
        assert got[i][0] == "rejected" and got[i][3] == values[i]


def test_read_json_inferred_view(spark, sf001):
    df = plans.read_json_inferred(spark, sf001)
    assert "text" in df.columns and df.filter(F.col("text").isNotNull()).count() > 0


def test_language_accuracy_on_held_out_fifth(spark, sf001):
    rows = {r.lang: r for r in lang_plans.language_accuracy(spark, sf001).collect()}
    assert rows["all"].accuracy >= 0.90
    assert rows["all"].n == sum(r.n for k, r in rows.items() if k != "all")


def test_detect_language_quality_on_posts(spark, sf001):
    detected = lang_plans.detect_language(spark, sf001)
    posts = read_posts(spark, sf001).select("id_str", "lang", "text")
    words = F.filter(F.split("text", " "), lambda w: (w != "") & ~w.rlike("^[#@]") & ~w.startswith("http"))
    judged = (posts.filter(F.col("lang").isin(*lang_plans.LANGS) & (F.size(words) >= 3))
              .select("id_str", "lang").distinct())
    labels = detected.distinct()
    joined = judged.join(labels, "id_str")
    total = joined.count()
    hits = joined.filter(F.col("lang") == F.col("detected")).count()
    assert total > 0 and hits / total >= 0.85


def test_detected_language_has_the_highest_sum_of_weights(spark):
    rows = [("en", " th", 3), ("en", "the", 2), ("de", " de", 3), ("de", "der", 2), ("fr", " de", 3), ("ja", "\U00020000のは", 9)]
    profiles = spark.createDataFrame(rows, "lang string, trigram string, weight int")
    texts = ["The THE der", "der", "de la", "\U00020000のは der", "xyz", "", None, "12 !", "th e", "der " * 50 + "the " * 51]

    def slow(text):
        if text is None or not any(c.isalpha() for c in text):
            return None
        padded = " " + " ".join(text.lower().split(" ")) + " "
        sums = {lang: 0 for lang in ("de", "en", "fr", "ja")}
        for i in range(len(padded) - 2):
            for lang, gram, weight in rows:
                sums[lang] += weight * (padded[i : i + 3] == gram)
        return min(sums, key=lambda lang: (-sums[lang], lang))

    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").coalesce(1)
    got = {r.id: r.detected for r in lang_ops.detect_language(docs, profiles, "id").collect()}
    assert got == {i: slow(t) for i, t in enumerate(texts)}


def test_trigram_sums_do_not_depend_on_the_block_size(monkeypatch):
    texts = pd.Series([" abcabc ", " a ", " cab ", " bca bca "])
    known = lang_ops._trigram_codes(lang_ops._code_points("abcbcacab"))[::3]
    weights = np.array([[1, 0], [0, 2], [5, 1]])
    whole = lang_ops._profile_sums(texts, known, weights)
    assert whole.tolist() == [[7, 3], [0, 0], [5, 1], [0, 4]]
    for size in (1, 2, 3, 7):
        monkeypatch.setattr(lang_ops, "CHARACTERS_TOGETHER", size)
        assert (lang_ops._profile_sums(texts, known, weights) == whole).all()


def test_keys_that_differ_only_in_case_become_columns_of_their_own(spark):
    # Made-up messages for the test.
    values = ['{"text": "a", "user": {"ID": 1, "id": 2}}', '{"Text": "b", "text_2": "c"}']
    folder = run_folder(spark, "messages")
    rows = [(i, 0, i, datetime(2026, 11, 1), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, FEED).write.parquet(f"{folder}/post_feed.parquet")
    inferred = plans.read_json_inferred(spark, folder)
    assert inferred.columns == ["Text", "text_3", "text_2", "user"]
    got = inferred.selectExpr("Text", "text_3", "text_2", "user.ID", "user.id_2").collect()
    assert {tuple(r) for r in got} == {(None, "a", None, 1, 2), ("b", None, "c", None, None)}


def test_inferred_json_of_an_empty_feed(spark):
    folder = run_folder(spark, "messages")
    spark.createDataFrame([], FEED).write.parquet(f"{folder}/post_feed.parquet")
    assert plans.read_json_inferred(spark, folder).count() == 0


def test_trigrams_pad_and_collapse(spark):
    df = spark.createDataFrame([("Ab  C",), ("",)], "text string")
    got = [r.g for r in df.select(lang_ops.trigrams("text").alias("g")).collect()]
    assert got == [[" ab", "ab ", "b c", " c "], []]


def test_messages_with_line_breaks_and_repeated_keys(spark):
    # Made-up messages for the test.
    values = ['{"text":\n"a",\r\n"n": 1}', "no\njson", None, '{"text": "b", "text": "c"}']
    folder = run_folder(spark, "messages")
    rows = [(i, 0, i, datetime(2026, 11, 1), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, FEED).write.parquet(f"{folder}/post_feed.parquet")
    inferred = plans.read_json_inferred(spark, folder).collect()
    assert len(inferred) == 3 and {r.text for r in inferred} == {"a", "c", None}
    assert [r._corrupt_record for r in inferred if r.text is None] == ["no\njson"]
    parsed = {r.msg_id: r.text for r in plans.parse_json_records(spark, folder).collect()}
    assert parsed == {0: "a", 1: None, 2: None, 3: "c"}
    kept = feed_ops.capture_posts(read_feed(spark, folder), raw=True)
    assert [tuple(r) for r in kept.collect()] == [(0, values[0]), (3, values[3])]
