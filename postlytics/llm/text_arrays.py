"""Vectorised access to text columns inside Arrow map tasks.

Texts stay UTF-8 bytes in Arrow buffers; words become 64-bit hashes computed
with a handful of numpy passes per slice, so no Python object exists per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
_BASE = 0x9E3779B97F4A7C15
WORD_BYTES = np.zeros(256, np.uint64)
_letters = np.r_[48:58, 97:123, 128:256]
WORD_BYTES[_letters] = np.random.default_rng(11).integers(1, 1 << 63, len(_letters), np.uint64)
_ANY_BYTES = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64)
_powers: dict[int, np.ndarray] = {}


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES``, so that copies made on the way stay small."""
    for batch in batches:
        rows = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        pa.default_memory_pool().release_unused()


def map_rows(
    df: DataFrame,
    fn: Callable[[pa.StructArray], dict[str, pa.Array]],
    results: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """``df``'s columns in ``keep`` (default: all) plus the columns that ``fn`` computes.

    ``fn`` gets the rows of an Arrow batch as one struct array. A result column
    replaces an input column of the same name.
    """
    added = _parse_datatype_string(results)
    names = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    packed = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"))
    kept = StructType([StructField(f"c{i}", df.schema[c].dataType) for i, c in enumerate(names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = batch.column(0)
            made = fn(rows)
            yield pa.RecordBatch.from_arrays(
                [rows.field(c) for c in names] + [made[c] for c in added.names],
                [f"c{i}" for i in range(len(names))] + [f"r{i}" for i in range(len(added))],
            )

    schema = StructType(
        kept.fields + [StructField(f"r{i}", f.dataType) for i, f in enumerate(added)]
    )
    return packed.mapInArrow(run, schema).toDF(*names, *added.names)


def utf8_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``slice_bytes``: first row, end row, bytes, row offsets.

    Null texts count as empty. A text longer than a slice comes alone.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + slice_bytes, "right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, base & (2**64 - 1), np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over all 64."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(data: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start up to the next one; bytes whose value in ``values`` is 0 don't count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    terms = values[data]
    terms *= _power_table(_BASE, len(data))[: len(data)]
    hashes = np.add.reduceat(terms, starts)
    hashes *= _power_table(pow(_BASE, -1, 2**64), len(data))[starts]
    return mix(hashes)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from every position on that has so many."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_ANY_BYTES[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    hashes = sums[width:] - sums[:-width]
    hashes *= _power_table(pow(_BASE, -1, 2**64), len(data))[:n]
    return mix(hashes)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin in lower-cased ``data``.

    A word is a run of ASCII letters, digits and non-ASCII characters; words
    never cross rows.
    """
    word = WORD_BYTES[data] != 0
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = word[firsts]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower-cased ``data``, and each row's offsets into them."""
    starts = word_starts(data, offsets)
    return run_hashes(data, WORD_BYTES, starts), np.searchsorted(starts, offsets)


def beginning_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` bytes: which words are longer than that, and the hashes of their first bytes."""
    inside = np.arange(len(starts))
    total = np.zeros(len(starts), np.uint64)
    for i in range(longest):
        total += WORD_BYTES[data[starts + i]] * np.uint64(pow(_BASE, i, 2**64))
        goes_on = starts + i + 1 < ends
        goes_on[goes_on] = WORD_BYTES[data[starts[goes_on] + i + 1]] != 0
        inside, starts, ends, total = inside[goes_on], starts[goes_on], ends[goes_on], total[goes_on]
        yield inside, mix(total + np.uint64(i))


def word_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Like ``utf8_slices`` with word hashes of the lower-cased texts in place of bytes."""
    lowered = pc.utf8_lower(column.cast(pa.large_string()))
    for lo, hi, data, offsets in utf8_slices(lowered):
        yield lo, hi, *word_hashes(data, offsets)


def windows(hashes: np.ndarray, splits: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all ``width``-word windows inside a row, and each row's offsets into them."""
    counts = np.maximum(np.diff(splits) - width + 1, 0)
    rows = np.r_[0, np.cumsum(counts)]
    starts = np.arange(rows[-1]) + np.repeat(splits[:-1] - rows[:-1], counts)
    return starts, rows


def shingles(hashes: np.ndarray, splits: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order-sensitive hashes of all ``width``-word windows, and each row's offsets into them."""
    starts, rows = windows(hashes, splits, width)
    total = np.zeros(len(starts), np.uint64)
    for i in range(width):
        total += hashes[starts + i] * np.uint64(2 * (i * 0x51ED270B7A649C1B % 2**62) + 1)
    return mix(total), rows
