"""Near-duplicate documents by consistent weighted sampling of TF-IDF weighted word shingles.

Each document is a bag of five-word shingles, weighted by how many different
texts of the whole table hold each of them. Forty-eight consistent samples
agree between two documents with the probability of their weighted Jaccard
similarity; four at a time they form twelve bands. Documents that share a band
are compared with the best connected document there, exactly. Where that leaves
several classes in a band, its documents are compared across these classes too:
all of them in small bands; large bands are first split by further samples, often
enough for similar documents to meet again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators.components import connected_components
from postlytics.llm.text_arrays import map_rows, mix, shingles, small_batches, word_slices
from postlytics.session import run_folder, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
#: Shingles are counted in so many parts, told apart by the first 12 of their 44 bits.
PARTS = 1 << 12
COUNTED_TOGETHER = 16 << 20
#: Bands with more texts than this are split before their classes are compared.
CROWD = 32
#: Samples in a sketch, which holds 7 bits of each, six to a long.
SKETCH = 192
_SEVEN_BITS, _EIGHTH_BITS = 0x00007F7F7F7F7F7F, 0x0000808080808080
_ID_BITS = np.uint64((1 << 48) - 1)
_SHINGLE_BITS, _OWN = np.uint64((1 << 44) - 1), np.uint64(1 << 47)
_LOW = np.uint64(0xFFFFFFFF)
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_FACTORS = np.random.default_rng(9).integers(0, 1 << 63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)
_R, _C = _rng.gamma(2, 1, 1 << 16), np.log(_rng.gamma(2, 1, 1 << 16))
_BETA = _rng.random(1 << 16)


def shingle_counts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of rows: first row, end row, sorted distinct (row in slice, 44-bit shingle) keys, and their counts."""
    for lo, hi, hashes, splits in word_slices(column):
        ids, rows = shingles(hashes, splits, SHINGLE_WORDS)
        keys = np.repeat(np.arange(hi - lo, dtype=np.uint64) << np.uint64(48), np.diff(rows)) | (ids & _SHINGLE_BITS)
        keys.sort()
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        yield lo, hi, keys[first], np.diff(np.r_[first, len(keys)])


def common_shingles(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``text_id``, ``ids`` and ``weights`` of the different ``texts`` that could be so similar to another.

    A shingle weighs its count in the text times ln(1 + N / n), where n of all N
    different texts hold it; one that occurs once in one text alone weighs 1.
    ``ids`` are the shingles that other texts hold too. One more stands for all
    the rest, which match nothing, and weighs as much as they do together. A
    text in which the rest outweighs what the similarity allows is left out.

    Shingles travel in two shuffles: by their first bits to be counted, and those
    found in several texts back to the batch of texts they came from.
    """
    texts = texts.select(F.xxhash64("text").alias("text_id"), "text")
    n_texts = texts.agg(F.count_distinct("text_id")).first()[0]
    scale = math.log1p(n_texts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches):
            for at in range(0, batch.num_rows, 1 << 16):
                rows = batch.slice(at, 1 << 16)
                found = [
                    (np.repeat(keys & _ID_BITS, n), np.repeat(keys >> np.uint64(48), n) + np.uint64(lo))
                    for lo, _, keys, n in shingle_counts(rows.column(1))
                ]
                ids, places = (np.concatenate(x) for x in zip(*found))
                parts = (ids >> np.uint64(32)).astype(np.uint16)
                order = np.argsort(parts, kind="stable")
                starts = np.r_[0, np.cumsum(np.bincount(parts, minlength=PARTS))]
                filled = np.flatnonzero(np.diff(starts))
                ends = np.r_[starts[filled], len(ids)]
                sizes = np.bincount(places.astype(np.int64), minlength=rows.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(filled) + 1, number)),
                        pa.array(np.r_[filled, number % PARTS].astype(np.int32)),
                        _binaries(ids[order].astype("<u4"), ends, rows.column(0).to_numpy().tobytes()),
                        _binaries(places[order].astype("<u2"), ends, b""),
                        _binaries(np.zeros(0, "<u4"), np.zeros(len(filled) + 1, int), sizes.astype("<u4").tobytes()),
                    ],
                    ["batch", "part", "ids", "places", "counts"],
                )
                number += 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_parts(batches):
            listed = pc.equal(pc.binary_length(group["counts"]), 0)
            yield from group.filter(pc.invert(listed)).to_batches()
            group = group.filter(listed)
            if not len(group):
                continue
            ids, places = _values(group["ids"], "<u4"), _values(group["places"], "<u2")
            sizes = pc.binary_length(group["ids"]).to_numpy() // 4
            ends = np.r_[0, np.cumsum(sizes)]
            first = np.r_[True, (ids[1:] != ids[:-1]) | (places[1:] != places[:-1])]
            first[ends[:-1]] = True
            keys = np.repeat(group["part"].to_numpy().astype(np.uint64) << np.uint64(32), sizes) | ids
            _, which = np.unique(keys, return_inverse=True)
            held = np.bincount(which, first)[which].astype("<u4")
            several = held > 1
            ends = np.r_[0, np.cumsum(several)][ends]
            columns = [_binaries(x[several], ends) for x in (ids, places, held)]
            shared = pa.table([group["batch"], group["part"], *columns], names=group.column_names)
            yield from shared.filter(pa.array(np.diff(ends) > 0)).to_batches()

    def collect(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        listed = pc.equal(pc.binary_length(group["places"]), 0)
        names, group = group.filter(listed), group.filter(pc.invert(listed))
        text_ids, sizes = _values(names["ids"], "<i8"), _values(names["counts"], "<u4")
        ids, places = _values(group["ids"], "<u4").astype(np.uint64), _values(group["places"], "<u2")
        parts = np.repeat(group["part"].to_numpy().astype(np.uint64), pc.binary_length(group["ids"]).to_numpy() // 4)
        keys = places.astype(np.uint64) << np.uint64(48) | parts << np.uint64(32) | ids
        keys, first, tf = np.unique(keys, return_index=True, return_counts=True)
        weights = tf * np.log1p(n_texts / _values(group["counts"], "<u4")[first]) / scale
        places = (keys >> np.uint64(48)).astype(np.int64)
        shared = np.bincount(places, weights, len(text_ids))
        rest = sizes - np.bincount(places, tf, len(text_ids))
        kept = (shared > 0) & (shared >= similarity * (shared + rest) - 1e-9)
        # the shingle for the rest has a bit that no other has, and sorts last
        own = np.flatnonzero(kept & (rest > 0))
        alone = own.astype(np.uint64) << np.uint64(48) | _OWN | mix(text_ids[own].view(np.uint64)) >> np.uint64(20)
        inside = kept[places]
        keys, weights = np.r_[keys[inside], alone], np.r_[weights[inside], rest[own]]
        order = np.argsort(keys)
        ends = np.searchsorted(keys[order] >> np.uint64(48), np.r_[np.flatnonzero(kept), len(text_ids)]).astype(np.int32)
        ids = (keys[order] & _ID_BITS).view(np.int64)
        return pa.table(
            [
                pa.array(text_ids[kept]),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(weights[order].astype(np.float32))),
            ],
            names=["text_id", "ids", "weights"],
        )

    different = texts.filter("text IS NOT NULL").groupBy("text_id").agg(F.first("text").alias("text"))
    dealt = "batch long, part int, ids binary, places binary, counts binary"
    counted = different.mapInArrow(deal, dealt).repartition("part").sortWithinPartitions("part").mapInArrow(count, dealt)
    bags = counted.groupBy("batch").applyInArrow(collect, "text_id long, ids array<long>, weights array<float>")
    return stored(bags, run_folder(texts.sparkSession, "common-shingles"))


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``part`` in tables of ``COUNTED_TOGETHER`` bytes or more that hold all rows of their parts."""
    held, size = [], 0
    for batch in batches:
        if size >= COUNTED_TOGETHER:
            parts = batch.column("part").to_numpy()
            end = int(np.searchsorted(parts, held[-1].column("part")[-1].as_py(), "right"))
            held.append(batch.slice(0, end))
            if end == len(batch):
                continue
            yield pa.Table.from_batches(held)
            held, size, batch = [], 0, batch.slice(end)
        if len(batch):
            held.append(batch)
            size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _binaries(values: np.ndarray, ends: np.ndarray, *more: bytes) -> pa.Array:
    """Runs of ``values`` between ``ends`` as binary values, followed by ``more``."""
    offsets = np.r_[ends * values.itemsize, len(values) * values.itemsize + np.cumsum([len(m) for m in more], dtype=int)]
    data = pa.py_buffer(b"".join([values.tobytes(), *more]))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), data])


def _values(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """The numbers in all binary values of ``column``, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _bags(ids: pa.ListArray, weights: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, shingle and weight of every entry of the rows' lists."""
    rows = np.repeat(np.arange(len(ids)), pc.list_value_length(ids).to_numpy())
    return rows, ids.flatten().to_numpy().view(np.uint64), weights.flatten().to_numpy().astype(float)


def _ordered_bits(x: np.ndarray) -> np.ndarray:
    """Floats as integers of the same order, in the upper half of 64 bits."""
    bits = x.astype(np.float32).view(np.int32)
    bits = np.where(bits < 0, ~bits, bits | np.int32(-(1 << 31))).view(np.uint32)
    return bits.astype(np.uint64) << np.uint64(32)


_PLAIN_ORDER = _ordered_bits(_C + _R * _BETA - _R)


def weighted_samples(
    ids: np.ndarray, weights: np.ndarray, starts: np.ndarray, factors: np.ndarray = _FACTORS
) -> np.ndarray:
    """One consistent weighted sample per hash function (rows) and document (columns).

    For every shingle, random r, c and beta belong to its hash. The level
    t = floor(ln(weight) / r + beta) and the value ln c - r (t - beta) - r
    follow, and the shingle with the least value is sampled with its level. The
    result packs that value, shingle and level into 64 bits.
    """
    odd = np.flatnonzero(weights != 1)
    log_weights, spread = np.log(weights[odd]), mix(ids)
    samples = np.empty((len(factors), len(starts)), np.uint64)
    for k, factor in enumerate(factors):
        hashed = spread * factor
        draw = (hashed >> np.uint64(48)).astype(np.int64)
        value = _PLAIN_ORDER[draw]
        hashed &= _LOW
        if len(odd):
            r, beta = _R[draw[odd]], _BETA[draw[odd]]
            level = np.floor(log_weights / r + beta)
            value[odd] = _ordered_bits(_C[draw[odd]] - r * (level - beta) - r)
            hashed[odd] ^= (level.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1)) & _LOW
        value |= hashed
        samples[k] = np.minimum.reduceat(value, starts)
    return samples


def band_keys(bags: DataFrame) -> DataFrame:
    """``text_id`` and ``bands``, a key per band, of ``bags``."""

    def sketch(rows: pa.StructArray) -> dict[str, pa.Array]:
        bands = np.zeros((len(rows), BANDS), np.uint64)
        for lo in range(0, len(rows), 256):
            part = rows.slice(lo, 256)
            row, ids, weights = _bags(part.field("ids"), part.field("weights"))
            samples = weighted_samples(ids, weights, np.flatnonzero(np.r_[True, row[1:] != row[:-1]]))
            joined = (samples.reshape(BANDS, ROWS, -1) * _FACTORS[:ROWS, None]).sum(axis=1, dtype=np.uint64)
            bands[lo : lo + 256] = mix(joined + _FACTORS[:BANDS, None]).T
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * BANDS
        return {"bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))}

    return map_rows(bags, sketch, "bands array<long>", ["text_id"])


def text_sketches(bags: DataFrame) -> DataFrame:
    """``text_id`` and ``sketch``, the short forms of ``SKETCH`` more samples, of ``bags``."""

    def sketch(rows: pa.StructArray) -> dict[str, pa.Array]:
        sketches = np.zeros((len(rows), SKETCH // 6), np.uint64)
        for lo in range(0, len(rows), 256):
            part = rows.slice(lo, 256)
            row, ids, weights = _bags(part.field("ids"), part.field("weights"))
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            samples = weighted_samples(ids, weights, starts, _SKETCH_FACTORS)
            for k, short in enumerate(mix(samples) & np.uint64(127)):
                sketches[lo : lo + 256, k // 6] |= short << np.uint64(k % 6 * 8)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * (SKETCH // 6)
        return {"sketch": pa.ListArray.from_arrays(pa.array(offsets), pa.array(sketches.ravel().view(np.int64)))}

    return map_rows(bags, sketch, "sketch array<long>", ["text_id"])


def similar_pairs(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """(a, b) of the ``pairs`` with weighted Jaccard similarity of at least ``least``.

    a and b are each a ``text_id`` of ``bags``, or any names if the texts come along as text_a and text_b.
    """
    for c in "ab":
        text_id = F.xxhash64(f"text_{c}") if f"text_{c}" in pairs.columns else F.col(c)
        side = bags.select(F.col("text_id").alias("_id"), F.col("ids").alias(f"ids_{c}"), F.col("weights").alias(f"weights_{c}"))
        pairs = pairs.withColumn("_id", text_id).join(side, "_id").drop("_id", f"text_{c}")

    def compare(rows: pa.StructArray) -> dict[str, pa.Array]:
        result = np.zeros(len(rows))
        for lo in range(0, len(rows), 256):
            part = rows.slice(lo, 256)
            sides, total = [], np.zeros(len(part))
            for c in "ab":
                row, ids, weights = _bags(part.field(f"ids_{c}"), part.field(f"weights_{c}"))
                sides.append((row.astype(np.uint64) << np.uint64(48) | ids, weights))
                total += np.bincount(row, weights, len(part))
            (a, in_a), (b, in_b) = sides
            same, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            both = np.bincount((same >> np.uint64(48)).astype(np.int64), np.minimum(in_a[at_a], in_b[at_b]), len(part))
            result[lo : lo + 256] = both / np.maximum(total - both, 1e-12)
        return {"similarity": pa.array(result)}

    return map_rows(pairs, compare, "similarity double", ["a", "b"]).filter(F.col("similarity") >= least)


def meeting_points(members: DataFrame, similarity: float) -> DataFrame:
    """Replace ``band`` and ``n``, its number of texts, by the ``key`` of every group in which a text is compared.

    A band of up to ``CROWD`` texts is one group. Larger ones are split by p
    further samples, p growing with the logarithm of ``n``. Texts of the given
    similarity agree on these with a chance of similarity ** p, so the split is
    repeated with other samples until three meetings are expected in each band that they share.
    """
    p = F.when(F.col("n") > CROWD, F.ceil(F.log2(F.col("n") / CROWD)) + 4).otherwise(0).cast("int")
    turns = F.when(F.col("p") > 0, F.ceil(3 * F.pow(F.lit(1 / similarity), "p"))).otherwise(1).cast("int")

    def sample(i: Column) -> Column:
        place = F.pmod(F.xxhash64("band", "turn", i), F.lit(SKETCH)).cast("int")
        held = F.get("sketch", F.floor(place / 6).cast("int"))
        return F.call_function("shiftright", held, place % 6 * 8).bitwiseAND(F.lit(127))

    placed = members.withColumn("p", p).withColumn("turn", F.explode(F.sequence(F.lit(1), turns)))
    drawn = F.when(F.col("p") > 0, F.transform(F.sequence(F.lit(1), F.greatest("p", F.lit(1))), sample))
    return placed.withColumn("key", F.xxhash64("band", "turn", drawn)).drop("band", "n", "p", "turn")


def pairs_across_classes(
    members: DataFrame, bags: DataFrame, classes: DataFrame, similarity: float
) -> DataFrame:
    """(a, b) of different ``classes`` that share a band of ``members`` and whose sketches allow the ``similarity``.

    In each group the members of the largest class meet those of the others
    only, so a class of many near copies is not compared with itself.
    """
    placed = members.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    placed = placed.select("band", "n", "text_id", F.coalesce("component", "text_id").alias("class"))
    mixed = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    folder = run_folder(members.sparkSession, "mixed-bands")
    placed = stored(placed.join(mixed.select("band"), "band"), f"{folder}/members")
    sketches = text_sketches(bags.join(placed.select("text_id").distinct(), "text_id", "left_semi"))
    groups = stored(meeting_points(placed.join(sketches, "text_id"), similarity), f"{folder}/groups")

    sizes = groups.groupBy("key", "class").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.count("*").alias("classes"))
    groups = groups.join(largest.filter("classes > 1").drop("classes"), "key")
    others = groups.filter(F.col("class") != F.col("largest")).drop("largest")
    # four standard deviations more than the samples on which such texts differ on average
    most = SKETCH * (1 - similarity) + 4 * math.sqrt(SKETCH * similarity * (1 - similarity))
    differing = sum(
        F.bit_count((F.get("x.sketch", F.lit(i)).bitwiseXOR(F.get("y.sketch", F.lit(i))) + _SEVEN_BITS).bitwiseAND(F.lit(_EIGHTH_BITS)))
        for i in range(SKETCH // 6)
    )
    once = (F.col("y.class") == F.col("y.largest")) | (F.col("x.text_id") < F.col("y.text_id"))
    met = others.alias("x").join(
        groups.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.class") != F.col("y.class")) & once & (differing <= most)
    )
    return met.select(F.least("x.text_id", "y.text_id").alias("a"), F.greatest("x.text_id", "y.text_id").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``text_id`` and ``class_id`` of every row of ``docs``.

    Documents are linked when their weighted Jaccard similarity is at least
    ``similarity``; classes are the connected ones. Equal texts share a
    ``text_id`` (a 64-bit hash) and are compared once, whatever their number.
    Texts of fewer than five words, empty and null ones are in a class with
    their equals only. ``class_id`` is the smallest ``text_id`` of the class.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    bags = common_shingles(docs, similarity)
    members = stored(band_keys(bags), f"{folder}/bands").select("text_id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(members.join(sizes, "band"), f"{folder}/shared")
    # the text that stands in the largest bands is the likely origin of the others
    reach = stored(shared.groupBy("text_id").agg(F.sum("n").alias("reach")), f"{folder}/reach")
    ranked = shared.select("band", "text_id").join(reach, "text_id")
    hubs = ranked.groupBy("band").agg(F.max(F.struct("reach", "text_id"))["text_id"].alias("b"))
    pairs = (
        shared.select("band", F.col("text_id").alias("a")).join(hubs, "band").filter("a <> b").select("a", "b").distinct()
    )
    links = similar_pairs(pairs, bags, similarity).select("a", "b")
    classes = connected_components(links)
    more = similar_pairs(pairs_across_classes(shared, bags, classes, similarity), bags, similarity).select("a", "b")
    classes = connected_components(classes.toDF("a", "b").union(more))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"))
    return texts.join(classes, texts.text_id == classes.node, "left").select(
        "doc_id", "text_id", F.coalesce("component", "text_id").alias("class_id")
    )


def keep_one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with the smallest (doc_id, text hash) of their near-duplicate class, once each."""
    classes = near_duplicate_classes(docs, similarity)
    kept = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "text_id")).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_id").alias("kept_text"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_id"))
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_id") == F.col("kept_text"))
    return rows.join(kept, same).groupBy("kept_id", "kept_text").agg(F.first("row").alias("row")).select("row.*")


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
