"""Corpus preparation against brute-force versions, on small made-up tables with odd rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from postlytics.llm import archives, contamination, language, lines, near_duplicates, packing, quality
from postlytics.llm import repeated_strings, secret_scan, toxicity
from postlytics.session import run_folder

rng = np.random.default_rng(3)
WORDS = ["".join(rng.choice(list("abcdefghiklmnoprstu"), 5)) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS, n))


def table(spark, texts):
    """Documents with an extra column whose name clashes with results."""
    rows = [(i, t, "en", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


ODD = [None, "", " \n\t", "é", "a", "one two three four"]


def test_quality_measures_match_a_count_in_python(spark):
    texts = [*ODD, prose(80), "a b c " * 40, "x\ny\nx\n\nx", "Ünï # $ %", "a b c d a b c a b c"]
    for row in quality.measure_quality(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rows = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        found = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if found[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(rows) - len(set(rows)), len(again))


def test_languages_are_told_apart(spark):
    other = [w[::-1] + "ü" for w in WORDS]
    texts = {"aa": " ".join(WORDS * 3), "bb": " ".join(other * 3)}
    tables = language.phrase_tables(texts)
    docs = table(spark, [*ODD[:3], prose(30), " ".join(other[:30]), "123 !"])
    found = [r.lang_pred for r in language.identify_language(docs, tables).orderBy("doc_id").collect()]
    assert found == ["und", "und", "und", "aa", "bb", "und"]
    nothing = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_later_windows_of_three_lines_go(spark):
    docs = table(spark, ["a\nb\nc\nd", "x\na\nb\n\nc\ny", "a\nb", None, "q\nq\nq\nq\nq"])
    kept = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert kept == {0: "a\nb\nc\nd", 1: "x\n\ny", 2: "a\nb", 3: None, 4: "q"}


def test_copies_of_texts_shorter_than_a_window_go(spark):
    docs = table(spark, ["a", "a\nb", "a\n\nb", "a", "b\na", "a\nb\nc", "", ""])
    kept = [(r.text, r.n_removed_lines) for r in lines.remove_repeated_lines(docs).orderBy("doc_id").collect()]
    assert kept == [("a", 0), ("a\nb", 0), ("", 2), ("", 1), ("b\na", 0), ("a\nb\nc", 0), ("", 0), ("", 0)]


def test_packing_equals_best_fit_piece_by_piece():
    for _ in range(30):
        lengths = sorted(rng.integers(1, 33, 60).tolist(), reverse=True)
        rooms = []
        for n in lengths:
            fitting = [r for r in rooms if r >= n]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 32) - n)
        plan = packing.plan_packing(Counter(lengths), 32)
        assert max(first + 1 for _, _, _, first, _ in plan) <= len(rooms)
    assert len(packing.plan_packing({}, 32)) == 0


def test_units_give_the_ids_of_whole_texts():
    tokenizers = pytest.importorskip("tokenizers")
    path = packing.default_tokenizer()
    whole = tokenizers.Tokenizer.from_file(path)
    texts = ["", "Don't 'say' it's 'sam", "ÉTÉ à 12,5% x_y", "é İ Σας 日本", "a--b' s'll\tz\n\n", prose(500)]
    found = packing.encode_texts(packing.pa.array(texts), packing.UnitEncoder(path))
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 0]


def test_near_copies_share_a_class(spark):
    base = prose(300).split()
    near = [*base[:150], "changed", *base[151:]]
    texts = [*ODD, " ".join(base), " ".join(near), " ".join(base), prose(300)]
    ids = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert ids[6] == ids[7] == ids[8] and len(set(ids.values())) == len(ODD) + 2
    kept = near_duplicates.keep_one_of_each_class(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(7), 9]


def test_shingles_weigh_by_how_many_texts_hold_them(spark):
    base, texts = prose(300).split(), []
    for i in range(4):
        words = base.copy()
        for at in (20, 120, 220):
            words[at + 20 * i] = f"changed{i}"
        texts.append(" ".join(words))
    # copies of one text count once; the others, made up for this test, only add to the number of texts
    texts += texts[:1] * 5 + [f"filler {i} and nothing else" for i in range(596)]
    bags = [near_duplicates.common_shingles(table(spark, texts).repartition(n), 0.0).collect() for n in (1, 7)]
    first, second = ({r.text_id: (r.ids, r.weights) for r in found} for found in bags)
    assert first == second and len(first) == 4
    weights = [np.log1p(600 / n) / np.log1p(600) for n in (3, 4)]
    for ids, found in first.values():
        # of 296 shingles 15 are changed here, 45 in one other text and 236 nowhere
        assert np.allclose(sorted(found), [*[weights[1]] * 236, *[weights[0]] * 45, 15])
    # alike by number of shingles (0.82), but not by weight (0.79)
    ids = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert len(set(ids.values())) == 600


@pytest.mark.parametrize("crowd", [32, 3])
def test_classes_hold_every_link_of_a_comparison_of_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    draw = np.random.default_rng(8)
    base, texts = [draw.choice(WORDS, 600) for _ in range(3)], []
    for i in range(45):
        words = base[i % 3].copy()
        words[draw.choice(600, i // 3, replace=False)] = "changed"
        texts.append(" ".join(words))
    docs = table(spark, texts)
    common = near_duplicates.common_shingles(docs)
    a, b = (docs.selectExpr(f"doc_id {c}", f"text text_{c}") for c in "ab")
    links = near_duplicates.similar_pairs(a.join(b, a.a < b.b), common, near_duplicates.SIMILARITY).collect()
    ids = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    expected = {i: {i} for i in ids}
    for link in links:
        if expected[link.a] is not expected[link.b]:
            expected[link.a] |= expected[link.b]
            expected |= dict.fromkeys(expected[link.b], expected[link.a])
    assert len(links) > 50
    assert all({j for j in ids if ids[j] == ids[i]} == expected[i] for i in ids)


def test_benchmark_passages_are_found_despite_substitutions(spark):
    item = prose(40).split()
    changed = [w if i % 13 else "other" for i, w in enumerate(item)]
    docs = table(spark, [*ODD, prose(50) + " " + " ".join(changed) + " " + prose(20), prose(90), " ".join(item)])
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short")], "item_id long, text string")
    assert {r.doc_id for r in contamination.find_overlaps(docs, items).collect()} == {6, 8}
    assert contamination.remove_contaminated(docs, items).count() == len(ODD) + 1
    assert contamination.find_overlaps(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [0, 3, repeated_strings.CROWD])
def test_repeated_strings_match_brute_force(spark, crowd):
    shared = prose(60)
    texts = [*ODD, prose(40) + shared + prose(9), shared[20:] + prose(50), prose(90), "ab" * 200, shared, shared, "é" + shared]
    data = [(t or "").encode() for t in texts]
    seen = Counter(x[p : p + 200] for x in data for p in range(len(x) - 199))
    cut = {r.doc_key: r for r in repeated_strings.remove_repeated_strings(table(spark, texts), crowd).collect()}
    keys = table(spark, texts).selectExpr("doc_id", "xxhash64(doc_id, text) AS k").collect()
    for doc_id, key in keys:
        x = data[doc_id]
        gone = {q for p in range(len(x) - 199) if seen[x[p : p + 200]] > 1 for q in range(p, p + 200)}
        left = bytes(b for i, b in enumerate(x) if i not in gone)
        assert (bytes(cut[key].text) if key in cut else x) == left
        n_spans = sum(q in gone and q - 1 not in gone for q in range(len(x)))
        assert (cut[key].n_removed, cut[key].n_spans) == (len(gone), n_spans) if gone else key not in cut


def test_archives_round_trip_with_revisits(spark):
    long = "WARC/1.1\r\n\r\n" * 20
    rows = [(3, "http://a/x y", long), (1, "http://b/", long), (2, None, long), (4, "bad", None), (5, "http://c", "é"), (5, "http://c", "é")]
    folder = run_folder(spark, "test-archives")
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    captures = archives.assemble_captures(archives.read_archives(spark, folder)).collect()
    found = sorted((int(c.metadata.fields["page-id"]), c.response.record_type, bytes(c.response.payload).decode()) for c in captures)
    assert found == [(1, "response", long), (2, "revisit", ""), (3, "revisit", ""), (4, "response", ""), (5, "response", "é"), (5, "response", "é")]
    digest = "sha256:" + hashlib.sha256(long.encode()).hexdigest()
    assert {c.response.payload_digest for c in captures if c.response.record_type == "revisit"} == {digest}


def test_toxic_words_are_learnt(spark):
    # made-up insults
    texts = [prose(30) + (" vilewordx" if i % 4 == 0 else "") for i in range(400)] + ODD
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, toxic int")
    chain = toxicity.learn_toxicity(docs, labels, {"toxic": labels.toxic == 1})
    found = {r.doc_id for r in toxicity.score_toxicity(docs, chain).collect() if r.p_toxic > 0.5}
    assert found == set(range(0, 400, 4))
    assert toxicity.learn_toxicity(docs, labels.limit(0), {"toxic": labels.toxic == 1}) == []


def test_secrets_are_told_from_hashes(spark):
    # made-up keys
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(80)]
    texts = [f'set token = "{k}" now' if i % 2 else f"see commit {k} now" for i, k in enumerate(keys)] + ODD
    found = secret_scan.candidate_features(secret_scan.find_candidates(table(spark, texts)), ["token"])
    model = secret_scan.train_secret_filter(found.withColumn("is_secret", (found.doc_id % 2).cast("int")).filter("doc_id < 60"))
    judged = secret_scan.judge_candidates(found, model).collect()
    assert len(judged) == 80 and all(r.is_secret == bool(r.doc_id % 2) for r in judged)
    assert secret_scan.train_secret_filter(found.limit(0).selectExpr("*", "1 AS is_secret")) is None


def test_every_secret_of_a_word_is_a_candidate(spark):
    # made-up keys
    a, b = (hashlib.sha1(x).hexdigest() for x in (b"a", b"b"))
    texts = [
        f'{{"key":"{a}","secret":"{b}"}}', f"see https://host/a/long/path/to?token={a}", f"API_KEY={a}==",
        f"{a}={b}", "API_KEY=abc123def456", '"no-digits-in-this-one",1', *ODD,
    ]
    found = secret_scan.find_candidates(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.candidate) for r in found] == [
        (0, a), (0, b), (1, a), (2, a + "=="), (3, a), (3, b), (4, "abc123def456")]
    features = secret_scan.candidate_features(secret_scan.find_candidates(table(spark, texts[:3])), []).collect()
    assert all(r.assigned and r.secret_word_before for r in features)


def test_the_dictionary_counts_every_document(spark):
    docs = table(spark, [*ODD[:5], *[f"{w} Often" for w in WORDS[:40]]])
    assert secret_scan.common_words(docs) == ["often", *sorted(set(WORDS[:40]))]
