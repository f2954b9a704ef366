import pytest

from postlytics.operators import reports as ops
from postlytics.operators.sentiment import WordLists
from postlytics.plans import sentiment, text
from postlytics.sources.tables import POST
from tests.conftest import assert_same_rows, final_plan

CASES = [
    (sentiment.daily_report, sentiment.DAILY_REPORT_SQL),
    (sentiment.lexicon_candidates, sentiment.LEXICON_CANDIDATES_SQL),
    (text.copied_messages, text.COPIED_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_report_matches_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def _rows(spark, *rows):
    fields = ["id_str", "user", "text", "lang", "created_at"]
    posts = [dict(zip(fields, r)) for r in rows]
    for p in posts:
        p["user"] = {"id": p["user"]}
    return spark.createDataFrame(posts, POST)


def test_subtotals_stay_apart_from_null_groups(spark):
    day = "Sun Nov 01 23:30:00 -0100 2026"  # the 2nd in UTC
    df = _rows(spark, ("1", 1, "good", None, day), ("2", 1, "bad", "en", day), ("3", None, "good", "", "never"))
    got = {(r.level, str(r.day), r.lang): (r.posts, r.authors, r.positive, r.negative)
           for r in ops.daily_report(df, WordLists.of(["good"], ["bad"])).collect()}
    assert got[("all", "None", None)] == (3, 1, 2, 1)
    assert got[("day", "2026-11-02", None)] == (2, 1, 1, 1)
    assert got[("day_lang", "2026-11-02", None)] == (1, 1, 1, 0)
    assert got[("day_lang", "None", "")] == (1, 0, 1, 0)
    assert len(got) == 1 + 2 + 2 + 3 + 3


def test_candidates_count_accounts_once(spark):
    rows = [("p", u, "good Deal", None, None) for u in (1, 1, 2, 3)] + [
        ("p", 4, "good bad good deals", None, None), ("p", 5, "bad", None, None), ("p", 6, "bad day", None, None)]
    lists = WordLists.of(["good"], ["bad"])
    known = spark.createDataFrame([("good",), (" Bad",)], "word string")
    got = {r.word: (r.positive, r.negative, round(r.lean, 6)) for r in ops.lexicon_candidates(_rows(spark, *rows), lists, known).collect()}
    assert got == {"deal": (3, 0, 2.666667), "deals": (1, 0, 1.333333), "day": (0, 1, 0.333333)}


def test_candidates_read_posts_once(spark, sf001):
    plan = final_plan(sentiment.lexicon_candidates(spark, sf001))
    assert "ReusedExchange" in plan or plan.count("posts.parquet") == 1


def test_wording_ignores_numbers_mentions_and_links(spark):
    df = _rows(spark, ("1", 1, "Deal: 5% off https://a.example/1", None, "x"), ("2", 2, "@bob deal:  70% OFF", None, "x"),
               ("2", 2, "@bob deal:  70% OFF", None, "x"), ("3", 3, "@bob 12", None, "x"), ("4", 3, "12", None, "x"))
    assert [tuple(r) for r in ops.copied_messages(df).collect()] == [("deal: % off", 2, 2, 2, None, None)]


def test_wording_keeps_every_other_character(spark):
    said = {
        " @bob\tHTTPS://a.example/1 5@bob a@b 1 http:/x \U0001f600@c\r\n": "@bob a@b http:/x \U0001f600@c",
        "\u00a0@bob \u0130x\u00851 \x00 7 https://": "\u00a0@bob i\u0307x\u0085 \x00",
        "@a @b 12 \x0b": "",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(t,) for t in said], "text string").select("text", ops.wording("text").alias("wording"))
    assert {r.text: r.wording for r in df.collect()} == said
    assert "lambda" not in final_plan(df)


def test_only_posts_with_a_repeated_wording_are_counted(spark):
    rows = [("1", None, "Hi all", None, "x"), ("2", None, "hi ALL", None, "x"), (None, 3, "hi all", None, "x"),
            ("3", 1, None, None, "x"), ("4", 1, None, None, "x"), ("5", 1, "", None, "x"), ("6", 1, "", None, "x"),
            ("7", 1, "once", None, "x"), ("8", 1, "same post", None, "x"), ("8", 2, "same post", None, "x")]
    copied = ops.copied_messages(_rows(spark, *rows))
    assert [tuple(r) for r in copied.collect()] == [("hi all", 2, 1, 3, None, None)]
    plan = final_plan(copied)
    assert 0 < plan.index("Expand") < plan.index("LeftSemi")
