import pytest

from postlytics.operators import sentiment as ops
from postlytics.plans import sentiment as plans
from postlytics.plans import streams
from tests.conftest import assert_same_rows

CASES = [
    ("load_lexicon", plans.LOAD_LEXICON_SQL),
    ("score_sentiment", plans.SCORE_SENTIMENT_SQL),
    ("hashtag_sentiment", plans.HASHTAG_SENTIMENT_SQL),
    ("hashtag_sentiment_scan", plans.HASHTAG_SENTIMENT_SCAN_SQL),
    ("hashtag_sentiment_lower", plans.HASHTAG_SENTIMENT_LOWER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_sentiment_job_matches_sql(spark, sf001, duck, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), duck, sql)


@pytest.mark.parametrize("name,sql", CASES[1:4], ids=[c[0] for c in CASES[1:4]])
def test_long_word_lists_give_the_same_scores(spark, sf001, duck, monkeypatch, name, sql):
    monkeypatch.setattr(ops, "MAX_LEXICON_WORDS", 5)
    assert_same_rows(getattr(plans, name)(spark, sf001), duck, sql)


def test_long_word_lists_apply_from_their_time(spark, sf001, duck, monkeypatch):
    monkeypatch.setattr(ops, "MAX_LEXICON_WORDS", 5)
    assert_same_rows(streams.stream_score_sentiment(spark, sf001), duck, streams.STREAM_SCORE_SENTIMENT_SQL)


LISTS = ops.WordLists.of(["good", "great", "mixed"], ["bad", "mixed"])


def _scores(spark, texts, mode="token", lower=False):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return {r.tag: r.score for r in ops.hashtag_sentiment(df, LISTS, mode, lower=lower).collect()}


def test_ratio_of_sums_without_tag_leak(spark):
    got = _scores(spark, ["good good #x", "bad #x", "bad #y"])
    assert got == {"#x": pytest.approx(0.2), "#y": pytest.approx(-0.5)}


def test_overlap_word_modes(spark):
    assert _scores(spark, ["mixed #x"], "token") == {"#x": pytest.approx(0.5)}
    assert _scores(spark, ["mixed #x"], "scan") == {"#x": pytest.approx(0.0)}


def test_words_with_quotes_and_other_signs(spark):
    odd = ["don't", "a\\b", "\\'", '"', "x\ny", "naïve", "\U0001F600", "t", "${t}", ""]
    lists = ops.WordLists.of(odd[::2], odd[1::2])
    df = spark.createDataFrame([(w,) for w in odd], "text string")
    got = {r.text: (r.pos, r.neg) for r in ops.score_sentiment(df, lists, "text").collect()}
    assert got == {w: (int(i % 2 == 0), i % 2) for i, w in enumerate(odd)}


def test_lower_merges_tags_and_matches_case(spark):
    got = _scores(spark, ["Good #Deals", "bad #deals"], lower=True)
    assert got == {"#deals": pytest.approx(0.0)}


def test_lexicon_lines_rules(spark):
    rows = [
        (1, "positive", 1, "; comment", None), (2, "positive", 2, "", None),
        (3, "positive", 3, "good", None), (4, "positive", 4, "good ", None),
        (5, "positive", 5, "bravo\r", None), (6, "negative", 1, "good", None),
        (7, "negative", 2, "Good", None), (8, "positive", 6, "good", None),
    ]
    lines = spark.createDataFrame(rows, "line_id long, polarity string, line_no int, line string, added_at timestamp")
    got = {r.word: (r.is_pos, r.is_neg) for r in ops.load_lexicon(lines).collect()}
    assert got == {"good": (True, True), "good ": (True, False), "bravo": (True, False), "Good": (False, True)}


def test_missing_list_fails(spark):
    lines = spark.createDataFrame([(1, "positive", 1, "good", None)],
                                  "line_id long, polarity string, line_no int, line string, added_at timestamp")
    with pytest.raises(ops.MissingWordList):
        ops.WordLists.from_lines(lines)
