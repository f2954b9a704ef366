"""Line deduplication over overlapping three-line windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3


def _with(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn(value)`` with ``value`` evaluated once per row, however often ``fn`` uses it."""
    return F.transform(F.array(value), fn)[0]


def _text_line_places(lines: Column) -> Column:
    """Indexes of the lines that hold more than white space."""
    places = F.transform(lines, lambda line, i: F.when(line.rlike(r"[^\x20\x09-\x0D]"), i))
    return F.array_compact(places)


def window_hashes(text: Column) -> Column:
    """(hash, place) of every window of three consecutive lines of ``text``, blank lines left out.

    A text of one or two lines has one window over all of them.
    """
    hashes = F.transform(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line)
    )
    return _with(
        hashes,
        lambda h: F.when(
            F.size(h) > 0,
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(h) - WINDOW, F.lit(0))),
                # lines past the end are null and don't count in the hash
                lambda i: F.struct(
                    F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]).alias("window"), i.alias("place")
                ),
            ),
        ),
    )


def _without_windows(text: Column, places: Column) -> Column:
    """``text`` without the lines that the windows at ``places`` cover."""
    covered = F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + WINDOW - 1))))

    def rest(lines: Column) -> Column:
        cut = _with(_text_line_places(lines), lambda at: F.transform(covered, lambda k: F.get(at, k)))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return _with(F.split(text, "\n"), rest)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines covered by three-line windows that occurred earlier.

    Windows run over the lines that hold more than white space. Of equal
    windows the one with the smallest (doc_id, text hash, place) stays; the
    lines of all later ones are merged and cut from the text. Adds
    ``n_removed_lines``, replacing a column of that name.

    A null text stays null; a null ``doc_id`` sorts first. Rows with equal
    ``doc_id`` and text are one document and get the same result. A text of
    fewer than three lines is one window: it goes if another such text has the
    same lines, and stays if they only occur within a longer text.

    Finding repeats shuffles hashes only, pre-aggregated per window, so that a
    passage shared by a third of all documents costs one row per task there.
    """
    spot = F.struct("doc_id", "text_hash", "place")
    windows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.inline(window_hashes(F.col("text")))
    )
    repeated = (
        windows.groupBy("window")
        .agg(F.min(spot).alias("first"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .select("window", "first")
    )
    cuts = (
        windows.join(repeated, "window")
        .filter(spot != F.col("first"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("place").alias("cut"))
        .select(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), "cut")
    )
    names = [c for c in docs.columns if c != "n_removed_lines"]
    same = F.col("row.doc_id").eqNullSafe(F.col("cut_id")) & (F.xxhash64("row.text") == F.col("cut_hash"))
    joined = docs.select(F.struct(*names).alias("row")).join(cuts, same, "left")
    text = F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(
        _without_windows(F.col("row.text"), F.col("cut"))
    )
    covered = F.array_distinct(F.flatten(F.transform("cut", lambda p: F.sequence(p, p + WINDOW - 1))))
    n_lines = F.size(_text_line_places(F.split("row.text", "\n")))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names],
        F.when(F.col("cut").isNull(), 0).otherwise(F.least(F.size(covered), n_lines)).alias("n_removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with later occurrences of repeated passages cut out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeated_lines(docs.select("doc_id", "text"))
