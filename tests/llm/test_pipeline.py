import corpus_pipeline
from tests.conftest import sf_dir

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, "
          "n_removed_lines int, overlaps string")


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    english, german = "The weather was kind and the harbour lay quiet. ", "Das Wetter war gut und der Hafen lag still. "
    texts = [(english * 9, "en"), (german * 9, "de"), (None, "en"), ("", None), (english * 9, "en"), ("12345 678", "de")]
    docs = [(i * 10, text, lang, None, 0, 0.5, "mine", 7, "kept") for i, (text, lang) in enumerate(texts)]
    spark.createDataFrame([(1, "an unrelated question with more than a dozen different words that no document holds at all")],
                          "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = spark.createDataFrame(docs, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, rows, str(tmp_path))
        assert left.columns == rows.columns, name
        found = left.collect()
        assert {(r.score, r.lang_pred, r.n_removed_lines, r.overlaps) for r in found} == {(0.5, "mine", 7, "kept")}, name
        assert stage(spark, rows.limit(0), str(tmp_path)).count() == 0
        rows = spark.createDataFrame(found, SCHEMA)
    assert sorted(r.doc_id for r in rows.collect()) == [0, 10]


def test_all_stages_run_on_stored_documents(spark):
    packed = corpus_pipeline.run(spark, sf_dir("0.001"))
    assert packed.count() > 0 and {"sequence_id", "offset", "ids"} <= set(packed.columns)


def test_texts_alike_in_common_words_only_are_kept(spark):
    texts = []
    for i in range(4):
        words = [f"word{n}" for n in range(300)]
        for at in (20, 120, 220):
            words[at + 20 * i] = f"changed{i}"
        texts.append(" ".join(words))
    # copies of the first, and fillers made up to give the table its number of texts
    texts += texts[:1] * 5 + [f"filler {i} and nothing else" for i in range(596)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert kept == {*range(4), *range(9, 605)}
