from postlytics.plans import hashtags as plans
from postlytics.operators import hashtags as ops
from tests.conftest import assert_same_rows


def test_top_hashtags_matches_sql(spark, sf001, duck):
    assert_same_rows(plans.top_hashtags(spark, sf001), duck, plans.TOP_HASHTAGS_SQL)


def test_top_hashtags_by_country_matches_sql(spark, sf001, duck):
    assert_same_rows(
        plans.top_hashtags_by_country(spark, sf001), duck, plans.TOP_HASHTAGS_BY_COUNTRY_SQL
    )


def test_top_hashtags_by_country_small(spark):
    rows = [("US", "a"), ("US", "a"), ("US", "b"), ("IT", "b"), (None, "c"), ("", "d")]
    df = spark.createDataFrame(
        [(c, {"hashtags": [{"text": t}]}) for c, t in rows],
        "country string, entities struct<hashtags: array<struct<text: string>>>",
    ).selectExpr("named_struct('country_code', country) AS place", "entities")
    got = {tuple(r) for r in ops.top_hashtags_by_country(df, n=1).collect()}
    assert got == {("US", "a", 2, 1), ("IT", "b", 1, 1), (None, "c", 1, 1), ("", "d", 1, 1)}


def test_top_hashtags_null_tag_sorts_last(spark):
    df = spark.createDataFrame(
        [("en", {"hashtags": [{"text": None}, {"text": "z"}]}),
         ("en", {"hashtags": None}),
         ("EN", {"hashtags": [{"text": "y"}]})],
        "lang string, entities struct<hashtags: array<struct<text: string>>>",
    )
    assert [tuple(r) for r in ops.top_hashtags(df).collect()] == [("z", 1), (None, 1)]
