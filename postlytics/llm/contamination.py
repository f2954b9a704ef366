"""Benchmark passages in training documents, found by spaced seeds and verified word by word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.text_arrays import map_rows, mix, windows, word_slices

#: Words at the positions marked 0 may differ and the hash stays the same.
MASKS = ("11101011011", "11011100111", "110110010111")
#: Items with fewer words than the shortest mask count where all their words follow one another; still shorter ones say too little.
SHORTEST_ITEM = 5
#: Pairs of equal windows looked at together.
PAIRS_TOGETHER = 1_000_000
#: Equal words less two for each different one, in the best stretch around a hit.
MIN_OVERLAP = 12
BLOCK_WORDS = 1_000_000
OVERLAPS = "array<struct<item_id: long, start: int, n_words: int, n_equal: int>>"


@dataclass(frozen=True)
class Seeds:
    """Masked hashes of one block of benchmark items, sorted, with where each stands."""

    item_ids: np.ndarray
    words: np.ndarray
    splits: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    present: np.ndarray
    #: Places, in the order of ``hashes``, whose window differs from the one a word earlier.
    new: np.ndarray
    masks: tuple[str, ...]

    @property
    def shift(self) -> np.uint64:
        return np.uint64(64 - int(np.log2(len(self.present))))


def masked_hashes(words: np.ndarray, splits: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all windows as long as ``mask``, and hashes of the words it shows there."""
    starts, _ = windows(words, splits, len(mask))
    total = np.full(len(starts), int(mask, 2), np.uint64)
    for i, shown in enumerate(mask):
        if shown == "1":
            total += words[starts + i] * np.uint64((0x9E3779B97F4A7C15 * (2 * i + 1)) % 2**64 | 1)
    return starts, mix(total)


def index_items(item_ids: list[int], texts: list[str]) -> Seeds:
    """Seeds of a block of benchmark items; items under ``SHORTEST_ITEM`` words have none."""
    found = list(word_slices(pa.array(texts, pa.string())))
    words = np.concatenate([w for *_, w, _ in found]) if found else np.zeros(0, np.uint64)
    splits = np.cumsum(np.r_[0, *[np.diff(s) for *_, s in found]]).astype(np.int64)
    lengths = np.diff(splits)
    short = [n for n in np.unique(lengths).tolist() if SHORTEST_ITEM <= n < min(map(len, MASKS))]
    seeds = [masked_hashes(words, splits, mask) for mask in MASKS]
    for n in short:
        starts, hashes = masked_hashes(words, splits, "1" * n)
        whole = lengths[np.searchsorted(splits, starts, "right") - 1] == n
        seeds.append((starts[whole], hashes[whole]))
    new = np.concatenate([_differs_from_the_last(*seed) for seed in seeds])
    starts, hashes = map(np.concatenate, zip(*seeds))
    order = np.argsort(hashes)
    bits = max(16, int(np.log2(len(hashes) + 1)) + 6)
    present = np.zeros(1 << bits, bool)
    present[hashes >> np.uint64(64 - bits)] = True
    return Seeds(
        np.array(item_ids, np.int64), words, splits, hashes[order], starts[order], present, new[order],
        (*MASKS, *["1" * n for n in short]),
    )


def _differs_from_the_last(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for a window equal to the one that starts a word earlier."""
    same = (starts[1:] == starts[:-1] + 1) & (hashes[1:] == hashes[:-1])
    return np.r_[True, ~same][: len(starts)]


def seed_hits(words: np.ndarray, splits: np.ndarray, seeds: Seeds) -> np.ndarray:
    """(row, item, document word less item word, first equal window) of every alignment with an equal masked window.

    Where a document and an item both repeat one window, only the first pair on
    each alignment is formed. Pairs are formed a bounded number at a time and
    reduced to alignments at once.
    """
    alignments = np.zeros((0, 4), np.int64)
    repeating = (seeds.hashes[seeds.new], seeds.places[seeds.new])
    for mask in seeds.masks:
        starts, hashes = masked_hashes(words, splits, mask)
        new = _differs_from_the_last(starts, hashes)
        maybe = seeds.present[hashes >> seeds.shift]
        for chosen, (known, places) in ((maybe & new, (seeds.hashes, seeds.places)), (maybe & ~new, repeating)):
            at, wanted = starts[chosen], hashes[chosen]
            first = np.searchsorted(known, wanted)
            counts = np.searchsorted(known, wanted, "right") - first
            at, first, counts = (v[counts > 0] for v in (at, first, counts))
            ends = np.cumsum(counts)
            lo = 0
            while lo < len(at):
                hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] - counts[lo] + PAIRS_TOGETHER, "right")))
                n = counts[lo:hi]
                entry = np.arange(n.sum()) + np.repeat(first[lo:hi] - np.cumsum(n) + n, n)
                place, start = places[entry], np.repeat(at[lo:hi], n)
                row, item = (np.searchsorted(s, p, "right") - 1 for s, p in ((splits, start), (seeds.splits, place)))
                alignments = _first_of_each(np.r_[alignments, np.stack([row, item, start - place, start], axis=1)])
                lo = hi
    return alignments


def _first_of_each(hits: np.ndarray) -> np.ndarray:
    """The earliest window of each alignment (row, item, shift)."""
    hits = hits[np.lexsort(hits.T[::-1])]
    return hits[np.r_[True, (hits[1:, :3] != hits[:-1, :3]).any(axis=1)][: len(hits)]]


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """The stretch with the most equal words less two per different one."""
    sums = np.r_[0, np.cumsum(np.where(equal, 1, -2))]
    low = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - low))
    return int(np.argmin(sums[: end + 1])), end


def mark_overlaps(docs: DataFrame, seeds: Seeds, min_overlap: int = MIN_OVERLAP, keep: list[str] | None = None) -> DataFrame:
    """Add ``overlaps`` to ``docs``: the stretches that agree with items in ``seeds`` despite substituted words."""
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def compare(rows: pa.StructArray) -> dict[str, pa.Array]:
        index = shared.value
        texts = rows.field("text")
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for lo, _, words, splits in word_slices(texts):
            hits = seed_hits(words, splits, index)
            done = (-1, -1, 0)
            for row, item, shift, at in hits[np.lexsort((hits[:, 3], hits[:, 1], hits[:, 0]))].tolist():
                if done[:2] == (row, item) and at < done[2]:
                    continue
                a, b = index.splits[item : item + 2].tolist()
                lower, upper = max(a, int(splits[row]) - shift), min(b, int(splits[row + 1]) - shift)
                equal = words[lower + shift : upper + shift] == index.words[lower:upper]
                begin, end = best_stretch(equal)
                n_equal = int(equal[begin:end].sum())
                if 3 * n_equal - 2 * (end - begin) >= min(min_overlap, b - a):
                    done = (row, item, lower + shift + end)
                    found[lo + row].append(
                        {
                            "item_id": int(index.item_ids[item]),
                            "start": lower + shift + begin - int(splits[row]),
                            "n_words": end - begin,
                            "n_equal": n_equal,
                        }
                    )
        kind = pa.list_(
            pa.struct([("item_id", pa.int64()), *[(c, pa.int32()) for c in ("start", "n_words", "n_equal")]])
        )
        return {"overlaps": pa.array(found, kind)}

    return map_rows(docs, compare, f"overlaps {OVERLAPS}", keep)


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[Seeds]:
    """Index ``benchmark`` in blocks of about ``block_words`` words, so that its size is no limit."""
    items = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text").distinct()
    n_words = items.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    n_blocks = -(-n_words // block_words)
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        if rows:
            yield index_items([-1 if r.item_id is None else r.item_id for r in rows], [r.text for r in rows])


def find_overlaps(docs: DataFrame, benchmark: DataFrame, min_overlap: int = MIN_OVERLAP) -> DataFrame:
    """One row per stretch of a document that agrees with a benchmark item: doc_id, item_id, start, n_words, n_equal.

    ``start`` counts words from 0. A stretch counts from a score of
    ``min_overlap`` on (equal words less two per substituted one), or from the
    whole length of a shorter item. Where stretches that agree with one item
    overlap, as in texts that repeat themselves, the first is reported. Items of
    fewer than ``SHORTEST_ITEM`` words, null and empty texts match nothing; a
    null ``item_id`` is reported as -1.
    """
    none = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, n_words int, n_equal int")
    found = [
        mark_overlaps(docs.select("doc_id", "text"), seeds, min_overlap, ["doc_id"])
        .filter(F.size("overlaps") > 0)
        .select("doc_id", F.inline("overlaps"))
        for seeds in benchmark_blocks(benchmark)
    ]
    return reduce(DataFrame.union, found) if found else none


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_overlap: int = MIN_OVERLAP) -> DataFrame:
    """The rows of ``docs`` that share no stretch with any benchmark item."""
    for seeds in benchmark_blocks(benchmark):
        marked = mark_overlaps(docs, seeds, min_overlap, [c for c in docs.columns if c != "overlaps"])
        docs = marked.filter(F.size("overlaps") == 0).select(*[c for c in docs.columns if c != "overlaps"])
    return docs


def contaminated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stretch of a document that repeats a benchmark item, substitutions tolerated."""
    docs, benchmark = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_overlaps(docs, benchmark)
