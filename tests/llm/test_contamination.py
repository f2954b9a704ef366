import re
import resource

import numpy as np
import pyarrow as pa
import pytest

from postlytics.llm import contamination as ops
from postlytics.llm.text_arrays import word_slices

DOCS, ITEMS = "doc_id long, text string, overlaps int", "item_id long, text string"


def words_of(text):
    return re.findall(r"\w+", (text or "").lower())


def overlapping(doc, item):
    """Whether any alignment of two word lists agrees well enough, by trying all of them."""
    if len(item) < ops.SHORTEST_ITEM:
        return False
    for shift in range(-len(item) + 1, len(doc)):
        score = best = 0
        for i, word in enumerate(item):
            if 0 <= i + shift < len(doc):
                score = max(0, score + (1 if doc[i + shift] == word else -2))
                best = max(best, score)
        if best >= min(ops.MIN_OVERLAP, len(item)):
            return True
    return False


def test_equal_to_trying_every_alignment(spark):
    pick = np.random.default_rng(1)
    vocabulary = [f"w{i}" for i in range(500)]

    def text(n):
        return " ".join(pick.choice(vocabulary, n))

    items = [(i, text(n)) for i, n in enumerate([4, 5, 8, 10, 11, 14, 30, 60])] + [(8, None), (9, ""), (None, text(20)), (10, "same " * 40)]
    docs = []
    for i in range(80):
        words = text(int(pick.integers(0, 120))).split()
        if i % 2:
            passage = (items[i % len(items)][1] or "").split()
            for at in pick.choice(len(passage), len(passage) // 15, replace=False) if passage else []:
                passage[at] = "changed"
            words[len(words) // 2 : len(words) // 2] = passage
        docs.append((i, " ".join(words), 0))
    docs += [(100, None, 0), (101, "", 0), (102, "same " * 300, 0), docs[1]]
    df, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    got = {(r.doc_id, r.item_id) for r in ops.find_overlaps(df, benchmark).collect()}
    want = {(d, -1 if i is None else i) for d, t, _ in docs for i, u in items if overlapping(words_of(t), words_of(u))}
    assert got == want
    kept = ops.remove_contaminated(df.drop("overlaps"), benchmark).collect()
    assert sorted(r.doc_id for r in kept) == sorted(d for d, *_ in docs if d not in {d for d, _ in want})


@pytest.mark.parametrize("period", [1, 2])
def test_repeated_words_take_bounded_memory(period):
    unit = " ".join("ab"[:period]) + " "
    seeds = ops.index_items([1], [unit * (400 // period)])
    (_, _, words, splits), = word_slices(pa.array([unit * (200_000 // period)]))
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    hits = ops.seed_hits(words, splits, seeds)
    assert len(hits) and resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 400_000
