"""Lexicon sentiment: word lists, per-post word counts and per-hashtag scores.

Word lists of up to ``MAX_LEXICON_WORDS`` words are held as literal sets:
membership compiles to a hash-set lookup inside each task and scoring a post
never shuffles. Longer lists stay a table, which the words of the posts are
joined to; the scores are the same. Hashtag scores are a
ratio of sums, aggregated per tag with partial aggregation before the
shuffle, so a tag carried by a third of all posts costs one partial row per
partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from postlytics.functions.text import HASHTAG_TOKEN, extract_hashtags, split_space, split_whitespace
from postlytics.session import run_folder, stored

# Largest word list held as a literal set in every task.
MAX_LEXICON_WORDS = 50_000
# The two lists a line can belong to.
LISTS = ("positive", "negative")


class MissingWordList(ValueError):
    """A word list has no lines at all."""


def lexicon_entries(lines: DataFrame) -> DataFrame:
    """Usable entries of raw list lines: ``(polarity, word, added_at)``.

    One trailing carriage return is removed; empty lines and lines starting
    with ';' are skipped; nothing else changes.
    """
    word = F.regexp_replace(F.col("line"), "\r\\z", "")
    return (
        lines.select("polarity", word.alias("word"), "added_at")
        .filter((F.col("word") != "") & ~F.col("word").startswith(";"))
    )


def load_lexicon(lines: DataFrame) -> DataFrame:
    """One row per distinct word with its list memberships ``(word, is_pos, is_neg)``."""
    return (
        lexicon_entries(lines)
        .groupBy("word")
        .agg(
            F.bool_or(F.col("polarity") == "positive").alias("is_pos"),
            F.bool_or(F.col("polarity") == "negative").alias("is_neg"),
        )
    )


def check_lists_present(lines: DataFrame) -> None:
    """Raise ``MissingWordList`` when the positive or negative list has no lines."""
    listed = lines.filter(F.col("polarity").isin(*LISTS))
    present = {r["polarity"] for r in listed.groupBy("polarity").count().collect()}
    missing = set(LISTS) - present
    if missing:
        raise MissingWordList(f"word list has no lines: {', '.join(sorted(missing))}")


@dataclass(frozen=True)
class WordLists:
    """Positive and negative words, each with the instant it applies from.

    ``None`` means the word applies from the start. Long lists are kept in
    ``table``, one row per list and word, and the sets are empty.
    """

    positive: dict[str, datetime | None]
    negative: dict[str, datetime | None]
    table: DataFrame | None = None

    @classmethod
    def from_lines(cls, lines: DataFrame, require_both: bool = True) -> "WordLists":
        """Load both lists in one job: each word with its start, plus which lists have lines.

        At most ``MAX_LEXICON_WORDS`` entries reach the driver; longer lists stay a table.
        """
        lists = F.col("polarity").isin(*LISTS)
        since = (
            lexicon_entries(lines.filter(lists))
            .groupBy("polarity", "word")
            .agg(
                F.when(F.count_if(F.col("added_at").isNull()) > 0, F.lit(None))
                .otherwise(F.min("added_at"))
                .alias("since")
            )
        )
        present = lines.filter(lists).groupBy("polarity").agg(
            F.lit(None).cast("string").alias("word"), F.lit(None).cast("timestamp").alias("since")
        )
        rows = present.unionByName(since).limit(MAX_LEXICON_WORDS + len(LISTS) + 1).collect()
        words = [r for r in rows if r["word"] is not None]
        if len(words) > MAX_LEXICON_WORDS:
            if require_both:
                check_lists_present(lines)
            return cls({}, {}, since)
        if require_both:
            missing = set(LISTS) - {r["polarity"] for r in rows if r["word"] is None}
            if missing:
                raise MissingWordList(f"word list has no lines: {', '.join(sorted(missing))}")
        pos: dict[str, datetime | None] = {}
        neg: dict[str, datetime | None] = {}
        for r in words:
            (pos if r["polarity"] == "positive" else neg)[r["word"]] = r["since"]
        return cls(pos, neg)

    @classmethod
    def of(cls, positive, negative) -> "WordLists":
        return cls({w: None for w in positive}, {w: None for w in negative})


def _text_literal(word: str) -> str:
    """``word`` in SQL; with signs that the parser may replace, it is given by its bytes."""
    return f"cast(X'{word.encode().hex()}' AS STRING)" if set(word) & set("'\\$") else f"'{word}'"


def _member(words: dict[str, datetime | None], timed: bool) -> str:
    """SQL that is true when token ``t`` is in ``words`` (and, if ``timed``, already applies at ``_at``).

    A list is sent to Spark as one text, since one call per word takes far longer than scoring.
    """
    groups: dict[datetime | None, list[str]] = {}
    for w, since in words.items():
        groups.setdefault(since if timed else None, []).append(w)
    parts = []
    for since, ws in groups.items():
        part = f"t IN ({', '.join(map(_text_literal, sorted(ws)))})"
        if since is not None:
            part += f" AND _at >= timestamp_micros({TimestampType().toInternal(since)})"
        parts.append(f"({part})")
    return " OR ".join(parts) or "false"


def count_words(df: DataFrame, lists: WordLists, overlap: str = "positive", timed: bool = False) -> DataFrame:
    """``df`` with ``pos``, ``neg`` and ``n_words`` of its token array ``_toks`` in place of that array.

    ``overlap='positive'``: a word in both lists counts as positive only.
    ``overlap='both'``: it counts in both, so it cancels out.
    ``timed``: words added after the row's time ``_at`` do not count.
    """
    if overlap not in ("positive", "both"):
        raise ValueError(f"unknown overlap rule {overlap!r}")
    kept = [c for c in df.columns if c not in ("_toks", "_at")]
    if lists.table is not None:
        return _count_joined_words(df, lists.table, overlap, timed, kept)
    negative = _member(lists.negative, timed)
    if overlap == "positive":
        both = {w: since for w, since in lists.positive.items() if w in lists.negative}
        negative = f"({negative}) AND NOT ({_member(both, timed)})"
    return df.select(
        *kept,
        F.expr(f"size(filter(_toks, t -> {_member(lists.positive, timed)}))").alias("pos"),
        F.expr(f"size(filter(_toks, t -> {negative}))").alias("neg"),
        F.size("_toks").cast("int").alias("n_words"),
    )


def _count_joined_words(df: DataFrame, table: DataFrame, overlap: str, timed: bool, kept: list[str]) -> DataFrame:
    """``count_words`` for long lists: each row's distinct words are joined to the word table."""
    # Row numbers differ from run to run, so they are stored with the rows.
    rows = stored(df.withColumn("_row", F.monotonically_increasing_id()), run_folder(df.sparkSession, "tokens"))
    at = ["_at"] if timed else []
    words = rows.select("_row", *at, F.explode("_toks").alias("word"))
    words = words.groupBy("_row", *at, "word").agg(F.count(F.lit(1)).alias("_n"))
    applies = F.col("since").isNull() | (F.col("_at") >= F.col("since")) if timed else F.lit(True)
    found = words.join(table, "word").filter(applies).groupBy("_row", "word").agg(
        F.max("_n").alias("_n"),
        F.bool_or(F.col("polarity") == "positive").alias("_pos"),
        F.bool_or(F.col("polarity") == "negative").alias("_neg"),
    )
    negative = F.col("_neg") & ~F.col("_pos") if overlap == "positive" else F.col("_neg")
    counts = found.groupBy("_row").agg(
        F.sum(F.when(F.col("_pos"), F.col("_n"))).alias("pos"), F.sum(F.when(negative, F.col("_n"))).alias("neg")
    )
    return rows.join(counts, "_row", "left").select(
        *kept,
        F.coalesce("pos", F.lit(0)).cast("int").alias("pos"),
        F.coalesce("neg", F.lit(0)).cast("int").alias("neg"),
        F.size("_toks").cast("int").alias("n_words"),
    )


def score_sentiment(
    df: DataFrame,
    lists: WordLists,
    *keep: str,
    text_col: str = "text",
    mode: str = "token",
    at: Column | None = None,
) -> DataFrame:
    """Each row's positive, negative and total token counts.

    ``mode='token'``: single-space tokens, a word in both lists is positive.
    ``mode='scan'``: whitespace-run tokens, a word in both lists cancels out.
    ``at``: a timestamp column; words added later than it do not count yet.
    """
    if mode == "token":
        toks, overlap = split_space(text_col), "positive"
    elif mode == "scan":
        toks, overlap = split_whitespace(text_col), "both"
    else:
        raise ValueError(f"unknown sentiment mode {mode!r}")
    # Tokens are cut once per row in their own projection; every count reads them.
    staged = df.select(*keep, *([at.alias("_at")] if at is not None else []), toks.alias("_toks"))
    return count_words(staged, lists, overlap, timed=at is not None)


def hashtag_sentiment(
    df: DataFrame, lists: WordLists, mode: str = "token", text_col: str = "text", lower: bool = False
) -> DataFrame:
    """``sum(pos - neg) / sum(n_words)`` per hashtag: ``(tag, score)``.

    ``token``: distinct whole-token tags of a row, each once; ``scan``: every
    hashtag match, each occurrence adding again. ``lower`` lower-cases the
    text first, merging tags that differ only in case.
    """
    text = F.lower(F.col(text_col)) if lower else F.col(text_col)
    if mode == "token":
        staged = df.select(split_space(text).alias("_toks"))
        tags = F.array_distinct(F.filter("_toks", lambda x: x.rlike(HASHTAG_TOKEN)))
        overlap = "positive"
    elif mode == "scan":
        staged = df.select(text.alias("_text")).select("_text", split_whitespace("_text").alias("_toks"))
        tags = extract_hashtags("_text", "scan")
        overlap = "both"
    else:
        raise ValueError(f"unknown sentiment mode {mode!r}")
    scored = count_words(staged.select(tags.alias("tags"), "_toks"), lists, overlap)
    return tag_scores(scored.select(F.explode("tags").alias("tag"), "pos", "neg", "n_words"))


def tag_scores(tagged: DataFrame, *group: str) -> DataFrame:
    """Ratio of sums per tag (and ``group``) from rows ``(tag, pos, neg, n_words)``."""
    sums = tagged.groupBy(*group, "tag").agg(
        F.sum(F.col("pos") - F.col("neg")).alias("net"), F.sum("n_words").alias("words")
    )
    score = F.when(F.col("words") != 0, F.col("net") / F.col("words"))
    return sums.select(*group, "tag", score.cast("double").alias("score"))
