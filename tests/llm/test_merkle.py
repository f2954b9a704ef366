import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from postlytics.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, total long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest(*last[i : i + 8]) for i in range(0, len(last), 8)])
    return levels


def way_up(levels, i):
    """Left and right siblings of each node on the way from node ``i`` to the root."""
    for nodes in levels[:-1]:
        run = i // 8 * 8
        yield nodes[run:i], nodes[i + 1 : run + 8]
        i //= 8


def manifest_by_hand(rows):
    """Trees built level by level in lists: doc_id, leaf, subroot, root, proof, folded root, verified."""
    languages = sorted({r["lang"] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    leaves = {v: sorted((r for r in rows if r["lang"] == v), key=lambda r: (r["doc_id"], leaf_of(r, r["text"]))) for v in languages}
    trees = {v: levels_over([leaf_of(r, r["text"]) for r in leaves[v]]) for v in languages}
    over = levels_over([trees[v][-1][0] for v in languages])
    found = []
    for at, v in enumerate(languages):
        for i, row in enumerate(leaves[v]):
            way = [*way_up(trees[v], i), *way_up(over, at)]
            text = row["text"]
            if text is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            value = leaf_of(row, text)
            for left, right in way:
                value = digest(*left, value, *right)
            root = over[-1][0]
            found.append((row["doc_id"], trees[v][0][i], trees[v][-1][0], root,
                          digest(*[s for left, right in way for s in left + right]), value, value == root))
    return sorted(found)


def run(spark, folder, rows):
    docs = [tuple(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")) + ("x", 1) for r in rows]
    spark.createDataFrame(docs, SCHEMA).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    return sorted(tuple(r) for r in merkle.documents_manifest(spark, str(folder)).collect())


def rows_of(n, language):
    return [
        {"doc_id": i * 3, "text": [None, "", "plain", f"Made UP {i} Ä"][i % 4], "lang": language(i),
         "source": None if i % 5 == 0 else "web", "n_chars": None if i % 7 == 0 else i}
        for i in range(n)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        rows_of(1, lambda i: "en"),
        rows_of(9, lambda i: None),
        rows_of(600, lambda i: "en" if i % 3 else ["de", "", None, "é"][i // 3 % 4]),
        rows_of(40, lambda i: f"l{i}"),
        rows_of(12, lambda i: "en") + rows_of(12, lambda i: "en"),
    ],
    ids=["one", "null language", "languages", "a language each", "repeated rows"],
)
def test_manifest_equals_trees_built_in_lists(spark, tmp_path, rows):
    assert run(spark, tmp_path, rows) == manifest_by_hand(rows)


def test_small_subtrees_give_the_same_manifest(spark, tmp_path, monkeypatch):
    # subtrees of eight leaves, so that 600 documents take several tiers
    monkeypatch.setattr(merkle, "HEIGHT", 1)
    monkeypatch.setattr(merkle, "WIDTH", 8)
    rows = rows_of(600, lambda i: "en" if i % 50 else f"l{i}")
    made = spark.createDataFrame([tuple(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = merkle.manifest(made).select("doc_id", "leaf", "subroot", "root", "proof_sha256", "verified").collect()
    assert sorted(tuple(r) for r in got) == [(*r[:5], True) for r in manifest_by_hand(rows)]


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []) == []


def test_layout_is_a_permutation_with_whole_lower_subtrees():
    for levels in range(1, 6):
        places = merkle.layout(levels)
        assert [len(p) for p in places] == [8**d for d in range(levels)]
        assert sorted(int(x) for p in places for x in p) == list(range(sum(8**d for d in range(levels))))
    top, bottom = merkle.layout(4)[2][:2], merkle.layout(4)[3][:8]
    assert bottom.tolist() == list(range(top[0] + 1, top[0] + 9)) and top[1] == top[0] + 9


def test_changed_text_is_noticed(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "web", 6) for i in range(20)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    checked = merkle.manifest(docs, F.when(F.col("doc_id") == 7, F.lit("other")))
    assert {r.doc_id for r in checked.collect() if not r.verified} == {7}
