"""Toxicity by a classifier chain: categories in sequence, each model seeing the probabilities of the earlier ones.

Later models learn from out-of-fold probabilities, which err the way they will
on new documents. All models are linear over words.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.text_arrays import WORD_BYTES, beginning_hashes, map_rows, run_hashes, utf8_slices, word_starts

BUCKET_BITS = 19
BUCKETS = 1 << BUCKET_BITS
#: Beginnings of words count as features too, so that inflected and compound forms share evidence.
SHORTEST_BEGINNING, LONGEST_BEGINNING = 4, 8
FEATURES = 1000
FOLDS = 4


@dataclass(frozen=True)
class ChainLink:
    """A linear model over word buckets and the log-odds of earlier categories."""

    category: str
    buckets: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


def word_buckets(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs of all words and of their beginnings, and ln(1 + count) of each.

    ``wanted`` marks the buckets to report (default: all).
    """
    keys = []
    for lo, hi, data, offsets in utf8_slices(pc.utf8_lower(column.cast(pa.large_string()))):
        starts = word_starts(data, offsets)
        counts = np.diff(np.searchsorted(starts, offsets))
        row, ends = np.repeat(np.arange(lo, hi), counts), np.repeat(offsets[1:], counts)
        for words, hashes in [
            (slice(None), run_hashes(data, WORD_BYTES, starts)),
            *islice(beginning_hashes(data, starts, ends, LONGEST_BEGINNING), SHORTEST_BEGINNING - 1, None),
        ]:
            bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            found = row[words] * BUCKETS + bucket
            keys.append(found if wanted is None else found[wanted[bucket]])
    found, counts = np.unique(np.concatenate([*keys, np.zeros(0, np.int64)]), return_counts=True)
    return *np.divmod(found, BUCKETS), np.log1p(counts)


def _telling_buckets(rows: np.ndarray, buckets: np.ndarray, target: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The buckets whose presence goes most clearly with ``target`` among the ``known`` rows."""
    seen = known[rows]
    with_it = np.bincount(buckets[seen], target[rows[seen]], BUCKETS)
    n = np.bincount(buckets[seen], minlength=BUCKETS)
    share = target[known].mean()
    surprise = np.abs(with_it - n * share) / np.sqrt(n * share * (1 - share) + 1)
    surprise[n < 5] = 0
    best = np.argsort(-surprise, kind="stable")[:FEATURES]
    return np.sort(best[surprise[best] > 3])


def fit_logistic(x: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 300) -> np.ndarray:
    """Weights of an L2-penalised logistic regression; the last column of ``x`` is the constant."""
    scale = 0.25 * np.linalg.norm(x, 2) ** 2 + penalty
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - target)
        slope[:-1] += penalty * ahead[:-1]
        weights, before = ahead - slope / scale, weights
        ahead = weights + step / (step + 3) * (weights - before)
    return weights


def _design(
    rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, chosen: np.ndarray, earlier: np.ndarray
) -> np.ndarray:
    n = earlier.shape[1]
    x = np.zeros((n, len(chosen) + len(earlier) + 1))
    if len(chosen):
        at = np.minimum(np.searchsorted(chosen, buckets), len(chosen) - 1)
        used = chosen[at] == buckets
        x[rows[used], at[used]] = values[used]
    x[:, len(chosen) : -1] = earlier.T
    x[:, -1] = 1
    return x


def fit_chain(
    rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, targets: dict[str, np.ndarray]
) -> list[ChainLink]:
    """Fit one model per category of ``targets``, in order; a category of one class gets a constant model."""
    n = len(next(iter(targets.values())))
    fold = np.arange(n) % FOLDS
    earlier, chain = np.zeros((0, n)), []

    def fit(target: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chosen = _telling_buckets(rows, buckets, target, known)
        return chosen, fit_logistic(_design(rows, buckets, values, chosen, earlier)[known], target[known])

    for category, target in targets.items():
        chosen, weights = fit(target, np.ones(n, bool))
        parts = np.split(weights, [len(chosen), len(weights) - 1])
        chain.append(ChainLink(category, chosen, parts[0], parts[1], float(weights[-1])))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            chosen, weights = fit(target, fold != k)
            unseen[fold == k] = (_design(rows, buckets, values, chosen, earlier) @ weights)[fold == k]
        earlier = np.vstack([earlier, unseen.clip(-6, 6)])
    return chain


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, categories: dict[str, Column], sample_rows: int = 8000
) -> list[ChainLink]:
    """Fit the chain on at most ``sample_rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``categories`` maps each category to its condition on ``labels``. Labels
    with a null id or condition, and ids without a document, teach nothing.
    """
    wanted = labels.select("doc_id", *[c.cast("double").alias(f"is_{n}") for n, c in categories.items()]).dropna()
    wanted = wanted.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    found = docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id")

    def words(rows: pa.StructArray) -> dict[str, pa.Array]:
        row, bucket, value = word_buckets(rows.field("text"))
        offsets = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
        lists = {"buckets": bucket.astype(np.int32), "counts": value.astype(np.float32)}
        return {c: pa.ListArray.from_arrays(pa.array(offsets), pa.array(x)) for c, x in lists.items()}

    names = [f"is_{n}" for n in categories]
    sample = map_rows(found, words, "buckets array<int>, counts array<float>", ["doc_id", *names]).toArrow().sort_by("doc_id")
    if not len(sample):
        return []
    lists = sample.column("buckets").combine_chunks()
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    targets = {n: sample.column(f"is_{n}").to_numpy() for n in categories}
    values = sample.column("counts").combine_chunks().flatten().to_numpy()
    return fit_chain(rows, lists.flatten().to_numpy().astype(np.int64), values, targets)


def score_toxicity(docs: DataFrame, chain: list[ChainLink], keep: list[str] | None = None) -> DataFrame:
    """Add ``p_<category>`` for every link of ``chain``. Null and empty texts score as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(rows: pa.StructArray) -> dict[str, pa.Array]:
        wanted = np.zeros(BUCKETS, bool)
        for link in shared.value:
            wanted[link.buckets] = True
        row, bucket, value = word_buckets(rows.field("text"), wanted)
        earlier, found = np.zeros((0, len(rows))), {}
        for link in shared.value:
            weights = np.zeros(BUCKETS)
            weights[link.buckets] = link.weights
            odds = link.bias + np.bincount(row, weights[bucket] * value, len(rows)) + link.earlier @ earlier
            earlier = np.vstack([earlier, odds.clip(-6, 6)])
            found[f"p_{link.category}"] = pa.array(1 / (1 + np.exp(-odds)))
        return found

    if not chain:
        return docs if keep is None else docs.select(*keep)
    return map_rows(docs, score, ", ".join(f"p_{link.category} double" for link in chain), keep)


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Probabilities of low quality, then of toxicity, for every document, and the verdict ``toxic``."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    chain = learn_toxicity(docs, labels, {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1})
    scored = score_toxicity(docs.select("doc_id", "text"), chain, ["doc_id"])
    if not chain:
        scored = scored.withColumns({"p_junk": F.lit(0.0), "p_toxic": F.lit(0.0)})
    return scored.withColumn("toxic", F.col("p_toxic") >= threshold)
