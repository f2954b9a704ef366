"""Placing of tokenised documents, as packed sequences must hold it."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from postlytics.llm import packing

SCHEMA = "doc_id long, text string, offset long"


def best_fit(lengths, capacity):
    """The number of bins of best-fit decreasing, piece by piece."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        room = min(fitting, default=capacity)
        if fitting:
            rooms.remove(room)
        rooms.append(room - n)
    return len(rooms)


def test_documents_come_back_whole_from_gapless_sequences(spark, tmp_path):
    from tokenizers import Tokenizer

    pick = np.random.default_rng(3)
    vocabulary = ["the", "quick", "Straße", "it's", "42", "—", "naïve", "packing", "\n", "日本"]
    docs = [(i, " ".join(pick.choice(vocabulary, int(n))), 7) for i, n in enumerate(pick.integers(0, 150, 120))]
    docs += [(200, None, 7), (201, "", 7), docs[4], (202, "same " * 700, 7), (None, "no id", 7)]
    spark.createDataFrame(docs, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.packed_documents(spark, str(tmp_path), capacity=64).collect()

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    want = []
    for doc_id, text, _ in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc_id, at // 64, at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes())) for at in range(0, len(ids), 64)]
    assert sorted((tuple(r)[:5] for r in rows), key=repr) == sorted(want, key=repr)

    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *[offset + length for offset, length in sorted(places)]]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) == best_fit([r.length for r in rows], 64)


def test_rows_with_clashing_names_and_no_rows(spark):
    rows = spark.range(10).select("id", F.lit(5).cast("long").alias("length"), F.lit("x").alias("rank"), F.lit(1).alias("number"), F.lit(2).alias("offset"))
    got = packing.pack_pieces(rows, 12).collect()
    assert len(got) == 10 and {r["rank"] for r in got} == {"x"} and len({r.sequence_id for r in got}) == 5
    assert packing.pack_pieces(rows.limit(0), 12).count() == 0
