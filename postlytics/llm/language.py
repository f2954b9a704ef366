"""Language identification by cross-parsing: the language whose text explains a document in fewest phrases wins.

For every language a suffix automaton of a sample of labelled text recognises
all of that text's substrings. A document is parsed greedily into longest
matches against each automaton; text of the same language repeats longer
pieces, so it needs fewer phrases.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.text_arrays import map_rows, utf8_slices

UNDETERMINED = "und"
BLOCK = 256
_NEW_PHRASE = 1 << 30


@dataclass(frozen=True)
class PhraseTables:
    """Automata of all languages in one transition table.

    ``step[state + symbol]`` is the next state; the ``_NEW_PHRASE`` bit is set
    where the longest match ended before this symbol.
    """

    languages: list[str]
    symbols: np.ndarray
    step: np.ndarray
    roots: np.ndarray
    weights: np.ndarray


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = edges[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return edges


def phrase_tables(texts: dict[str, str]) -> PhraseTables:
    """Build the automata of lower-cased labelled ``texts``, one entry per language."""
    languages = sorted(texts)
    data = {name: texts[name].lower().encode() for name in languages}
    # 0: padding, 1: bytes in no sample, 2: everything between words, then letters and non-ASCII bytes
    symbols = np.full(256, 1, np.int32)
    symbols[:128] = 2
    seen = sorted({*range(97, 123)} | {b for text in data.values() for b in text if b >= 128})
    symbols[seen] = np.arange(3, 3 + len(seen))
    width = 3 + len(seen)
    tables, roots, base = [], [], 0
    for name in languages:
        edges = suffix_automaton(symbols[np.frombuffer(data[name], np.uint8)].astype(np.uint8).tobytes())
        root = np.full(width, base, np.int32)
        for symbol, target in edges[0].items():
            root[symbol] = base + target * width
        table = np.tile(root | _NEW_PHRASE, (len(edges), 1))
        for state, out in enumerate(edges):
            table[state, list(out)] = [base + target * width for target in out.values()]
        table[:, 0] = base + np.arange(len(edges)) * width
        tables.append(table.ravel())
        roots.append(base)
        base += table.size
    return PhraseTables(
        languages,
        symbols,
        np.concatenate(tables) if tables else np.zeros(0, np.int32),
        np.array(roots, np.int32),
        np.array([np.log2(len(text) + 2) for text in data.values()]),
    )


def phrase_rates(data: np.ndarray, offsets: np.ndarray, tables: PhraseTables) -> np.ndarray:
    """Normalised phrases per byte of each row (columns) against each language (rows).

    Rows are cut into blocks that advance side by side, one symbol at a time;
    each block begins a phrase of its own.
    """
    lengths = np.diff(offsets)
    blocks = np.r_[0, np.cumsum(-(-lengths // BLOCK))]
    padded = np.zeros(blocks[-1] * BLOCK, np.int32)
    padded[np.arange(len(data)) + np.repeat(blocks[:-1] * BLOCK - offsets[:-1], lengths)] = tables.symbols[data]
    columns = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
    state = np.repeat(tables.roots[:, None], blocks[-1], axis=1)
    phrases = np.ones(state.shape, np.int32)
    for column in columns:
        state += column
        state = tables.step.take(state)
        phrases += state >> 30
        state &= _NEW_PHRASE - 1
    totals = np.zeros((len(tables.languages), blocks[-1] + 1))
    np.cumsum(phrases, axis=1, out=totals[:, 1:])
    per_row = totals[:, blocks[1:]] - totals[:, blocks[:-1]]
    return per_row * tables.weights[:, None] / np.maximum(lengths, 1)


def identify_language(docs: DataFrame, tables: PhraseTables, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the lead over the second language) to ``docs``.

    A null text, a text without letters and a model without languages give
    ``und`` with score 0. Ties go to the first label in alphabetical order.
    Equal rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def predict(rows: pa.StructArray) -> dict[str, pa.Array]:
        model = shared.value
        texts = pc.fill_null(rows.field("text"), "")
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        if not model.languages:
            lettered[:] = False
        best, lead = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        if lettered.any():
            for lo, hi, data, offsets in utf8_slices(pc.utf8_lower(texts)):
                rates = phrase_rates(data, offsets, model)
                best[lo:hi] = rates.argmin(axis=0)
                ranked = np.sort(rates, axis=0)
                second = ranked[1] if len(ranked) > 1 else np.full(hi - lo, np.inf)
                lead[lo:hi] = 1 - ranked[0] / np.maximum(second, 1e-12)
        names = pa.array([*model.languages, UNDETERMINED])
        return {
            "lang_pred": names.take(pa.array(np.where(lettered, best, len(model.languages)))),
            "score": pa.array(np.where(lettered, lead.clip(0, 1), 0.0)),
        }

    return map_rows(docs, predict, "lang_pred string, score double", keep)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_languages(
    docs: DataFrame, passages_per_language: int = 48, passage_chars: int = 500
) -> PhraseTables:
    """Learn from a bounded sample of labelled ``docs``: for each label one passage from each of a few documents.

    Documents are chosen by a hash of ``doc_id``; rows with a null id, text or
    label teach nothing. The bounds keep each language's automaton near 10 MB
    whatever the size of ``docs``.
    """
    draw = F.xxhash64("doc_id")
    labelled = docs.filter(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(draw, "doc_id")
    chosen = [
        row.doc_id
        for row in labelled.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= passages_per_language)
        .select("doc_id").distinct().collect()
    ]
    start = F.pmod(draw, F.greatest(F.length("text") - passage_chars, F.lit(1))).cast("int") + 1
    passages = (
        labelled.filter(F.col("doc_id").isin(chosen))
        .select("lang", "doc_id", F.substring("text", start, F.lit(passage_chars)).alias("passage"))
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(passages, key=lambda r: (r.lang, r.doc_id, r.passage)):
        texts.setdefault(row.lang, []).append(row.passage)
    return phrase_tables({name: "\n".join(parts[:passages_per_language]) for name, parts in texts.items()})


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents that are not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    tables = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    known = identify_language(docs.select("doc_id", "text"), tables, keep=["doc_id"])
    return known.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
