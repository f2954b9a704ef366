"""Removal of long repeated byte strings with a distributed merge sort of suffixes.

Sorting every suffix would move the text many times over. So each possible
repeat is represented by an anchor, a position that depends only on the bytes
around it and therefore falls on the same place in every copy. Anchors whose
next bytes occur once are dropped early. The suffixes at the others are sorted
where they are, exchanged as front-coded runs, and merged by loser trees that
compare common-prefix lengths before any bytes.

No merge grows with a hot text or passage: of equal texts one is sorted, since
the others lose everything, and around anchors with very many copies the
strings are counted by hash, spread over all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.text_arrays import map_rows, rolling_hashes, small_batches, utf8_slices
from postlytics.session import run_folder, stored

LENGTH = 200
#: Bytes from an anchor on that its copies must share.
ANCHOR = 64
SEGMENT = 1 << 20
#: Suffixes at anchors with more copies are not merged in one task.
CROWD = 50_000
_POSITION = np.uint64((1 << 24) - 1)
_TAG = ("left", "doc_key", "at", "near", "far")
_RUN = pa.schema(
    [
        ("bucket", pa.int32()),
        ("shared", pa.list_(pa.int32())),
        ("rest", pa.list_(pa.binary())),
        ("tags", pa.list_(pa.struct(list(zip(_TAG, (pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32())))))),
    ]
)
_NONE = np.uint64(2**64 - 1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first and last start of the ``LENGTH``-byte strings it stands for, and the hash of its next bytes.

    The anchor of a string is its leftmost ``ANCHOR``-byte part with the least hash.
    """
    width = LENGTH - ANCHOR + 1
    valid = np.zeros(len(data), bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        valid[a : max(a, b - LENGTH + 1)] = True
    found = []
    for begin in range(0, len(data) - LENGTH + 1, SEGMENT):
        hashes = rolling_hashes(data[begin : begin + SEGMENT + LENGTH - 1], ANCHOR)
        n = len(hashes) - width + 1
        ranked = np.full(-(-len(hashes) // width) * width, _NONE)
        ranked[: len(hashes)] = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        blocks = ranked.reshape(-1, width)
        to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        to_left = np.minimum.accumulate(blocks, axis=1).ravel()
        at = (np.minimum(to_right[:n], to_left[width - 1 : width - 1 + n]) & _POSITION).astype(np.int64)
        starts = np.flatnonzero(valid[begin : begin + n])
        if len(starts):
            new = np.r_[True, (np.diff(at[starts]) != 0) | (np.diff(starts) != 1)]
            first, last = starts[new], starts[np.r_[new[1:], True]]
            found.append((at[first] + begin, first + begin, last + begin, hashes[at[first]]))
    if not found:
        return (*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))
    return tuple(map(np.concatenate, zip(*found)))


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known to agree."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    low, high = known, end
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(suffixes: Iterable[tuple[bytes, tuple]]) -> list[tuple[int, bytes, tuple]]:
    """Sorted (suffix, tag) pairs as (bytes shared with the one before, the other bytes, tag)."""
    coded, before = [], b""
    for suffix, tag in suffixes:
        shared = shared_prefix(before, suffix)
        coded.append((shared, suffix[shared:], tag))
        before = suffix
    return coded


def merge_runs(runs: list[list[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge front-coded sorted runs into (bytes shared with the one before, suffix, tag).

    A loser tree: every inner node keeps the loser of its last match with the
    length of the prefix it shares with the winner. Of two suffixes that follow
    the same winner, the one that shares more with it is smaller; only equal
    lengths need a look at the bytes, and then only behind that prefix.
    """
    size = 1
    while size < len(runs):
        size *= 2
    streams = [iter(run) for run in runs] + [iter(())] * (size - len(runs))
    heads: list[bytes | None] = [None] * size
    tags: list[tuple | None] = [None] * size
    shared = [0] * size

    def advance(i: int) -> None:
        item = next(streams[i], None)
        if item is None:
            heads[i] = None
        else:
            shared[i], rest, tags[i] = item
            heads[i] = (heads[i] or b"")[: shared[i]] + rest

    def match(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); both know what they share with the last winner."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        common = shared_prefix(heads[a], heads[b], shared[a])
        winner, loser = (a, b) if heads[a][common:] <= heads[b][common:] else (b, a)
        shared[loser] = common
        return winner, loser

    for i in range(size):
        advance(i)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    top = winners[1] if size > 1 else 0
    while heads[top] is not None:
        yield shared[top], heads[top], tags[top]
        advance(top)
        node = (top + size) // 2
        while node:
            top, losers[node] = match(top, losers[node])
            node //= 2


def repeated_ranges(group: list[tuple[bytes, tuple]]) -> Iterator[tuple[int, int, int]]:
    """(document, start, end) of the repeated strings around anchors with equal next bytes.

    ``group`` holds (suffix, (left bytes, document, anchor, least and most
    distance of a string's start from the anchor)).
    """
    contexts = defaultdict(list)
    for suffix, (left, document, at, near, far) in group:
        contexts[left, suffix, near, far].append((document, at))
    strings = defaultdict(int)
    for (left, suffix, near, far), places in contexts.items():
        whole = left + suffix
        for d in range(near, far + 1):
            strings[hash((d, whole[len(left) - d : len(left) - d + LENGTH]))] += len(places)
    for (left, suffix, near, far), places in contexts.items():
        whole = left + suffix
        again = [
            d for d in range(near, far + 1)
            if len(places) > 1 or strings[hash((d, whole[len(left) - d : len(left) - d + LENGTH]))] > 1
        ]
        if again:
            # all these strings hold the anchor, so together they cover one stretch
            for document, at in places:
                yield document, at - again[-1], at - again[0] + LENGTH


def sorted_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """Front-coded sorted runs of the suffixes at ``places`` of ``docs`` (doc_key, text, places), by anchor hash."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = batch.column("doc_key").to_pylist(), batch.column("places")
            runs = defaultdict(list)
            for lo, hi, data, offsets in utf8_slices(batch.column("text")):
                at, first, last, hashes = anchors(data, offsets)
                row = np.searchsorted(offsets, at, "right") - 1
                listed = [offsets[i] + places[lo + i].values.to_numpy() for i in range(hi - lo)]
                used = np.isin(at, np.concatenate(listed))
                text = data.tobytes()
                for q, a, b, i, h in zip(*(x[used].tolist() for x in (at, first, last, row, hashes))):
                    tag = (text[a:q], keys[lo + i], q - int(offsets[i]), q - b, q - a)
                    runs[h % buckets].append((text[q : b + LENGTH], tag))
            for bucket, found in runs.items():
                found.sort()
                shared, rest, tags = zip(*front_code(found))
                run = {"bucket": bucket, "shared": shared, "rest": rest, "tags": [dict(zip(_TAG, t)) for t in tags]}
                yield pa.RecordBatch.from_pylist([run], _RUN)

    return docs.select("doc_key", "text", "places").mapInArrow(
        sort,
        "bucket int, shared array<int>, rest array<binary>, "
        "tags array<struct<left: binary, doc_key: long, at: long, near: int, far: int>>",
    )


def merge_bucket(table: pa.Table) -> pa.Table:
    """Repeated ranges of all runs of one bucket."""
    runs = [
        list(zip(run["shared"], run["rest"], (tuple(tag.values()) for tag in run["tags"])))
        for run in table.select(["shared", "rest", "tags"]).to_pylist()
    ]
    found, group = [], []
    for shared, suffix, tag in merge_runs(runs):
        if shared < ANCHOR:
            found += repeated_ranges(group)
            group = []
        group.append((suffix, tag))
    found += repeated_ranges(group)
    columns = zip(*found) if found else ([], [], [])
    return pa.table({c: pa.array(x, pa.int64()) for c, x in zip(("doc_key", "start", "end"), columns)})


def crowded_strings(docs: DataFrame) -> DataFrame:
    """Hashes of all strings around the anchors at ``crowded`` of ``docs`` (doc_key, text, crowded): anchor, string, doc_key, at, start."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys, crowded = batch.column("doc_key").to_numpy(), batch.column("crowded")
            for lo, hi, data, offsets in utf8_slices(batch.column("text")):
                at, first, last, hashes = anchors(data, offsets)
                listed = [offsets[i] + crowded[lo + i].values.to_numpy() for i in range(hi - lo)]
                used = np.isin(at, np.concatenate(listed))
                at, first, hashes, counts = at[used], first[used], hashes[used], (last - first + 1)[used]
                ends = np.cumsum(counts)
                starts = np.arange(counts.sum()) + np.repeat(first - ends + counts, counts)
                at, hashes = np.repeat(at, counts), np.repeat(hashes, counts)
                for begin in range(0, len(data), SEGMENT):
                    a, b = np.searchsorted(starts, [begin, begin + SEGMENT])
                    if a == b:
                        continue
                    strings = rolling_hashes(data[begin : begin + SEGMENT + LENGTH - 1], LENGTH)[starts[a:b] - begin]
                    row = np.searchsorted(offsets, starts[a:b], "right") - 1
                    columns = hashes[a:b].view(np.int64), strings.view(np.int64), keys[lo + row], at[a:b] - offsets[row], starts[a:b] - offsets[row]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "string", "doc_key", "at", "start"])

    return docs.select("doc_key", "text", "crowded").mapInArrow(
        find, "anchor long, string long, doc_key long, at long, start long"
    )


def crowded_ranges(docs: DataFrame, folder: str) -> DataFrame:
    """Like ``merge_bucket``, the repeated ranges around the anchors at ``crowded`` of ``docs``."""
    strings = crowded_strings(docs.filter(F.size("crowded") > 0))
    again = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).filter("n > 1").select("anchor", "string")
    # all strings of an anchor hold it, so together they cover one stretch
    return (
        strings.join(stored(again, f"{folder}/crowded"), ["anchor", "string"])
        .groupBy("doc_key", "at").agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end"))
        .select("doc_key", "start", "end")
    )


def copied_texts(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_key``, ``n_bytes`` and ``surplus`` of the ``docs`` whose text occurs again; one of each text is not surplus."""
    texts = docs.select("doc_key", F.xxhash64("text").alias("text_id"), F.octet_length("text").cast("long").alias("n_bytes"))
    copied = texts.groupBy("text_id", "n_bytes").agg(F.min("doc_key").alias("kept"), F.count("*").alias("n")).filter("n > 1")
    copies = texts.join(stored(copied, f"{folder}/copied"), ["text_id", "n_bytes"])
    return stored(copies.select("doc_key", "n_bytes", (F.col("doc_key") != F.col("kept")).alias("surplus")).distinct(), f"{folder}/copies")


def remove_repeated_strings(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_key``, remaining ``text`` (binary), ``n_removed`` and ``n_spans`` of the documents that lose bytes.

    Removed is every byte inside a ``LENGTH``-byte string that starts at two
    places or more, in one document or in several; spans are the maximal runs
    of such bytes. ``doc_key`` is ``xxhash64(doc_id, text)``. Repeated rows
    repeat all their strings. Null, empty and shorter texts lose nothing.
    ``crowd`` only decides how copies are compared, never the result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-strings")
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), "text").filter(F.octet_length("text") >= LENGTH)
    copies = copied_texts(keyed, folder)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys = batch.column(0).to_numpy()
            for lo, _, data, offsets in utf8_slices(batch.column(1)):
                at, _, _, hashes = anchors(data, offsets)
                row = np.searchsorted(offsets, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(keys[lo + row]), pa.array(at - offsets[row])],
                    ["hash", "doc_key", "at"],
                )

    marks = stored(keyed.mapInArrow(find, "hash long, doc_key long, at long"), f"{folder}/anchors")
    again = marks.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    again = stored(again.select("hash", (F.col("n") > crowd).alias("crowd")), f"{folder}/again")
    places = marks.join(again, "hash").groupBy("doc_key").agg(
        F.collect_set(F.when(~F.col("crowd"), F.col("at"))).alias("places"),
        F.collect_set(F.when(F.col("crowd"), F.col("at"))).alias("crowded"),
    )
    places = places.join(copies.filter("surplus"), "doc_key", "left_anti")
    affected = stored(keyed.join(places, "doc_key"), f"{folder}/affected")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = sorted_runs(affected, buckets).groupBy("bucket").applyInArrow(merge_bucket, "doc_key long, start long, end long")
    if not again.filter("crowd").isEmpty():
        found = found.union(crowded_ranges(affected, folder))
    ranges = found.groupBy("doc_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))

    def cut(rows: pa.StructArray) -> dict[str, pa.Array]:
        left, removed, spans = [], [], []
        for text, found in zip(rows.field("text"), rows.field("ranges")):
            text = text.as_py().encode()
            pieces, end, n = [], 0, 0
            for start, stop in (x.values() for x in found.as_py()):
                if start > end or not n:
                    pieces.append(text[end:start])
                    n += 1
                end = max(end, stop)
            pieces.append(text[end:])
            left.append(b"".join(pieces))
            removed.append(len(text) - len(left[-1]))
            spans.append(n)
        return {"text": pa.array(left, pa.binary()), "n_removed": pa.array(removed), "n_spans": pa.array(spans)}

    rest = affected.select("doc_key", "text").join(copies, "doc_key", "left_anti").join(ranges, "doc_key")
    return map_rows(rest, cut, "text binary, n_removed long, n_spans long", ["doc_key"]).union(
        copies.select("doc_key", F.lit(b"").alias("text"), F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"))
    )


def documents_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses to repeated strings, and a checksum of the rest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("doc_key"),
        F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"),
    )
    cut = remove_repeated_strings(docs).select("doc_key", "n_removed", "n_spans", F.sha2("text", 256).alias("rest"))
    return whole.join(cut, "doc_key", "left").select(
        "doc_id", "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("rest", "sha256").alias("kept_sha256"),
    )
