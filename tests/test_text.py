import pytest

from postlytics.functions.text import extract_hashtags, tokenize
from postlytics.operators import text_stats as ops
from postlytics.plans import text as plans
from tests.conftest import assert_same_rows, final_plan, table_scans

CASES = [
    ("word_count", plans.WORD_COUNT_SQL),
    ("word_count_whitespace", plans.WORD_COUNT_WHITESPACE_SQL),
    ("word_count_tab", plans.WORD_COUNT_TAB_SQL),
    ("prepare_tokens", plans.PREPARE_TOKENS_SQL),
    ("bigram_count", plans.BIGRAM_COUNT_SQL),
    ("hashtag_count", plans.HASHTAG_COUNT_SQL),
    ("hashtag_count_token", plans.HASHTAG_COUNT_TOKEN_SQL),
    ("top_ten_hashtags", plans.TOP_TEN_HASHTAGS_SQL),
    ("corpus_size", plans.CORPUS_SIZE_SQL),
    ("term_frequency", plans.TERM_FREQUENCY_SQL),
    ("document_frequency", plans.DOCUMENT_FREQUENCY_SQL),
    ("attach_document_frequency", plans.ATTACH_DOCUMENT_FREQUENCY_SQL),
    ("tf_idf_floor", plans.TF_IDF_FLOOR_SQL),
    ("tf_idf_plain", plans.TF_IDF_PLAIN_SQL),
    ("tf_idf", plans.TF_IDF_SQL),
    ("top_hashtags_sql", plans.TOP_HASHTAGS_SQL_SQL),
    ("hashtag_lookup", plans.HASHTAG_LOOKUP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_text_job_matches_sql(spark, sf001, duck, name, sql):
    assert_same_rows(getattr(plans, name)(spark, sf001), duck, sql)


def _one(spark, text, expr):
    df = spark.createDataFrame([(text,)], "text string")
    return df.select(expr.alias("r")).first()["r"]


def test_fields_are_split_at_tabs_and_line_ends(spark):
    assert _one(spark, " a b\t\tc\r\n\nd\t", tokenize("text", "tab")) == ["a b", "", "c", "", "d", ""]


def test_space_tokens_edges(spark):
    assert _one(spark, " a  b  ", tokenize("text", "space")) == ["", "a", "", "b"]
    assert _one(spark, "", tokenize("text", "space")) == [""]
    assert _one(spark, "  ", tokenize("text", "space")) == []
    assert _one(spark, "a  \n", tokenize("text", "space")) == ["a", "", "\n"]


def test_whitespace_and_terms(spark):
    assert _one(spark, "\t a \n b \r", tokenize("text", "whitespace")) == ["", "a", "b"]
    assert _one(spark, " \t ", tokenize("text", "whitespace")) == []
    assert _one(spark, "A\nb C", tokenize("text", "terms")) == ["ab", "c"]


def test_hashtag_modes(spark):
    text = "#a x #b, ##c-d e#f #é"
    assert _one(spark, text, extract_hashtags("text", "scan")) == ["#a", "#b", "##c-d"]
    assert _one(spark, text, extract_hashtags("text", "token")) == ["#a", "##c-d"]
    assert _one(spark, text, extract_hashtags("text", "first")) == "a"
    assert _one(spark, "no tags", extract_hashtags("text", "first")) == ""
    assert _one(spark, "#tag\n", extract_hashtags("text", "token")) == []


def test_bigrams_and_stop_words(spark):
    df = spark.createDataFrame([("a b a b",), ("x",), ("",)], "text string")
    assert {tuple(r) for r in ops.bigram_count(df).collect()} == {("a", "b", 2), ("b", "a", 1), }
    df = spark.createDataFrame([("The cat is an Owl",)], "text string")
    assert [r.word for r in ops.prepare_tokens(df).collect()] == ["cat", "an", "owl"]


def test_bigrams_split_each_text_once(spark):
    rows = [(" a  b ",), (" a  b ",), ("a",), ("  ",), ("",), (None,)]
    counts = ops.bigram_count(spark.createDataFrame(rows, "text string"))
    assert {tuple(r) for r in counts.collect()} == {("", "a", 2), ("a", "", 2), ("", "b", 2)}
    assert final_plan(counts).count("split(") == 1


def test_idf_formulas(spark):
    row = spark.createDataFrame([("t", "d", 2, 2)], "term string, doc_id string, tf long, df long")
    scores = {idf: ops.tf_idf(row, 3, idf).first().tf_idf for idf in ("plus_one", "floor", "plain")}
    assert scores == {k: pytest.approx(v, abs=1e-5) for k, v in
                      {"plus_one": 2.81093, "floor": 2, "plain": 0.81093}.items()}


@pytest.mark.parametrize("job", ["attach_document_frequency", "tf_idf_plain"])
def test_term_frequencies_are_computed_once(spark, sf001, job):
    assert table_scans(getattr(plans, job)(spark, sf001), "posts") == 0
