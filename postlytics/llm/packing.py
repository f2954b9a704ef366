"""Best-fit-decreasing packing of tokenised documents into training sequences.

Only lengths decide where a piece goes, and there are at most ``capacity``
different ones. So the packing is planned on the histogram of lengths, a run of
equal pieces at a time, and gives exactly the bins of packing piece by piece.
Tokenising, ranking and placing the pieces stays distributed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.text_arrays import map_rows, run_hashes, utf8_slices
from postlytics.session import run_folder, stored

CAPACITY = 2048
END_OF_DOCUMENT = 0
KNOWN_UNITS = 500_000
# Letters outside ASCII that have one lower-case form and no other spelling.
_PLAIN_LETTERS = "À-ÖØ-öø-įı-ɏ"
_SPACE, _LETTER, _DIGIT, _MARK, _APOSTROPHE = range(5)
_KINDS = np.full(256, _MARK, np.uint8)
_KINDS[: ord(" ") + 1] = _SPACE
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_KINDS[ord("'")] = _APOSTROPHE
_BYTES = np.random.default_rng(12).integers(1, 1 << 63, 256, np.uint64)
_BYTES[: ord(" ") + 1] = 0
# _BEGINS[before, at]: a token always begins here. "'s" can be one token, so no unit ends after an apostrophe.
_BEGINS = ~np.eye(5, dtype=bool)
_BEGINS[_DIGIT, _DIGIT] = True
_BEGINS[:, _SPACE] = False
_BEGINS[_APOSTROPHE, _LETTER] = _BEGINS[_APOSTROPHE, _MARK] = _BEGINS[_MARK, _APOSTROPHE] = False


class UnitEncoder:
    """Token ids of texts, found once for each distinct unit that the tokenizer can't join to its neighbours.

    For tokenizers that lower-case texts, drop white space and split letters,
    single digits and marks. Units are known by 64-bit hashes; the memory is
    emptied when it holds ``KNOWN_UNITS``. Texts with unusual characters are
    encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.pool, self.used = np.zeros(0, np.int64), np.zeros(1 << 16, "<u4"), 0

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _unit_ids(self, units: list[bytes]) -> list[list[int]]:
        model = self.tokenizer.model
        hard = [i for i, unit in enumerate(units) if not (unit.isalpha() and unit.isascii())]
        ids = [[t.id for t in model.tokenize(unit.decode())] if unit.isalpha() else [] for unit in units]
        encoded = self.tokenizer.encode_batch_fast([units[i].decode() for i in hard], add_special_tokens=False)
        for i, found in zip(hard, encoded):
            ids[i] = found.ids
        return ids

    def _learn(self, hashes: np.ndarray, units: list[bytes]) -> None:
        ids = self._unit_ids(units)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        more = np.fromiter((t for unit in ids for t in unit), "<u4", counts.sum())
        while self.used + len(more) > len(self.pool):
            self.pool = np.r_[self.pool, np.zeros_like(self.pool)]
        self.pool[self.used : self.used + len(more)] = more
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(more)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-cased plain texts, and each text's offsets into them."""
        if len(self.hashes) > KNOWN_UNITS:
            self.forget()
        kinds = _KINDS[data]
        before = np.zeros_like(kinds)
        before[1:] = kinds[:-1]
        before[offsets[:-1][offsets[:-1] < len(data)]] = _SPACE
        starts = np.flatnonzero(_BEGINS.ravel()[before * np.uint8(5) + kinds])
        hashes, first, unit = np.unique(run_hashes(data, _BYTES, starts), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            ends = np.r_[starts[1:], len(data)][first[new]]
            self._learn(
                hashes[new], [data[a:b].tobytes().strip() for a, b in zip(starts[first[new]].tolist(), ends.tolist())]
            )
            at = np.searchsorted(self.hashes, hashes)
        counts = self.counts[at][unit]
        ends = np.r_[0, np.cumsum(counts)]
        ids = self.pool[np.arange(ends[-1]) + np.repeat(self.starts[at][unit] - ends[:-1], counts)]
        return ids, ends[np.searchsorted(starts, offsets)]


def encode_texts(texts: pa.Array, encoder: UnitEncoder) -> Iterator[bytes]:
    """Each text's token ids, then ``END_OF_DOCUMENT``, as little-endian 32-bit integers."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    unusual = pc.match_substring_regex(texts, rf"[^\t\n\r -~{_PLAIN_LETTERS}]").to_numpy(zero_copy_only=False)
    plain = pc.if_else(pa.array(unusual), "", pc.utf8_lower(texts))
    end = np.array([END_OF_DOCUMENT], "<u4")
    for lo, hi, data, offsets in utf8_slices(plain):
        ids, splits = encoder.encode(data, offsets)
        for i in range(lo, hi):
            found = encoder.whole(texts[i].as_py()) if unusual[i] else ids[splits[i - lo] : splits[i - lo + 1]]
            yield np.r_[found, end].astype("<u4").tobytes()


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: doc_id, piece, start, length, ids.

    ``ids`` are little-endian 32-bit token ids, the document's last one being
    ``END_OF_DOCUMENT``. A null or empty text is that one token. Rows with
    equal or null ids are separate documents.
    """

    # Each task gets its own copy of this list, so its encoder goes when the task ends.
    encoder: list[UnitEncoder] = []

    def encode(rows: pa.StructArray) -> dict[str, pa.Array]:
        if not encoder:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            encoder.append(UnitEncoder(tokenizer_file))
        return {"ids": pa.array(encode_texts(rows.field("text"), encoder[0]), pa.binary())}

    whole = map_rows(docs.select("doc_id", "text"), encode, "ids binary", keep=["doc_id"])
    n_tokens = (F.octet_length("ids") / 4).cast("int")
    cut = whole.select(
        "doc_id", "ids", F.posexplode(F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity))).alias("piece", "start")
    )
    return cut.select(
        "doc_id", "piece", F.col("start").cast("long").alias("start"),
        F.expr(f"substring(ids, 4 * start + 1, {4 * capacity})").alias("ids"),
    ).withColumn("length", (F.octet_length("ids") / 4).cast("long"))


class TightestFit:
    """A segment tree over remaining capacities that finds the smallest open one of at least a given size."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)

    def add(self, room: int, more: int) -> None:
        at = room + self.size
        while at:
            self.open[at] += more
            at >>= 1

    def find(self, need: int) -> int | None:
        """The smallest room >= ``need`` with an open bin."""
        at = need + self.size
        if self.open[at]:
            return need
        while at > 1:
            if at % 2 == 0 and self.open[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.open[2 * at] else 2 * at + 1
                return at - self.size
            at >>= 1
        return None


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit decreasing over ``histogram`` (pieces per length).

    Returns rows (length, first rank, per bin, first bin, offset): from that
    rank on, pieces of that length fill the bins from ``first bin`` on, ``per
    bin`` in each from ``offset`` on. Bins with the same room stand in runs, so
    the work and the plan are bounded by ``capacity``, not by the pieces.
    """
    tree = TightestFit(capacity)
    runs: dict[int, list[tuple[int, int]]] = {}
    plan, bins = [], 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            runs.setdefault(room, []).append((first, n))
            tree.add(room, 1)

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = tree.find(length)
            if room is None:
                room, first, n = capacity, bins, -(-left // (capacity // length))
                bins += n
            else:
                first, n = runs[room].pop()
                tree.add(room, -1)
            each = room // length
            full = min(n, left // each)
            rest = left - full * each if full < n else 0
            plan.append((length, rank, each, first, capacity - room))
            leave(room - each * length, first, full)
            if rest:
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + bool(rest), n - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    The rows are written once to the shared run folder, each with a number. Only
    lengths and numbers are ranked and placed, and the rows then join their
    places. Ranks come from counts per task and length, so neither a common
    length nor the whole table ever stands in one task.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = pieces.select(F.struct(*names).alias("row"), "length", F.monotonically_increasing_id().alias("number"))
    numbered = stored(numbered, run_folder(pieces.sparkSession, "packing"))
    # the upper bits of a number are those of the task that gave it
    lengths = numbered.select("length", "number", F.shiftright("number", 33).alias("task"))
    counts = lengths.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("length", "task").orderBy("number")) - 1
    ranked = lengths.withColumn("rank", within).join(bases, ["length", "task"]).select(
        "number", "length", (F.col("base") + F.col("rank")).alias("rank")
    )

    def place(rows: pa.StructArray) -> dict[str, pa.Array]:
        length, first_rank, each, first_bin, offset = plan.value.T
        lengths, ranks = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
        keys = (capacity - length << 48) + first_rank
        step = np.searchsorted(keys, (capacity - lengths << 48) + ranks, "right") - 1
        ranks = ranks - first_rank[step]
        return {
            "sequence_id": pa.array(first_bin[step] + ranks // each[step]),
            "offset": pa.array(offset[step] + ranks % each[step] * lengths),
        }

    places = map_rows(ranked, place, "sequence_id long, offset long", keep=["number"])
    return numbered.join(places, "number").select("row.*", "sequence_id", "offset")


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(
    spark: SparkSession, base_dir: str, tokenizer_file: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, with a checksum of its ids.

    ``tokenizer_file`` defaults to ``default_tokenizer()``.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    pieces = tokenized_pieces(docs, tokenizer_file or default_tokenizer(), capacity)
    return pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity
    )
