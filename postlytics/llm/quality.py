"""Document quality rules: a threshold table compiled into one Spark projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is for it on as are was this by from or an at not "
    "der die das und ist von zu den mit sich auf für ein eine nicht im dem des als auch "
    "le la les de des et un une est que qui dans pour pas sur au par en du avec "
    "el los las y en que por con para una su se del no lo como más es"
).split()


class Rule(NamedTuple):
    """Keep a document while ``low <= measure <= high``; a null bound is open."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("mean_word_length", 2, 14),
    Rule("symbol_ratio", None, 0.1),
    Rule("repeat_word_ratio", None, 0.5),
    Rule("duplicate_line_ratio", None, 0.5),
    Rule("stop_word_ratio", 0.02, None),
    Rule("shout_ratio", None, 0.3),
)


def measures(text: Column) -> dict[str, Column]:
    """Counts over the whole ``text``; a null text counts as empty.

    Words are runs without ASCII white space.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "words": words,
        "n_words": F.size(words).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_shouts": F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
        "n_lines": F.size(lines),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def sorted_windows(words: Column) -> Column:
    """(hash, position) of every 3-word window of ``words``, equal windows side by side."""
    return F.when(
        F.size(words) > 3,
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.size(words) - 3),
                lambda i: F.struct(
                    F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
                ),
            )
        ),
    )


def repeated_positions(windows: Column) -> Column:
    """Positions, in order, of the windows that have an equal neighbour."""
    repeated = F.filter(
        windows,
        lambda w, j: w["h"].eqNullSafe(F.get(windows, j + 1)["h"]) | w["h"].eqNullSafe(F.get(windows, j - 1)["h"]),
    )
    return F.sort_array(F.transform(repeated, lambda w: w["i"]))


def covered_words(positions: Column) -> Column:
    """Words covered by 3-word windows at ``positions``: three each, fewer where the next one overlaps."""
    return F.aggregate(
        F.transform(positions, lambda i, j: F.least(F.lit(3), F.coalesce(F.get(positions, j + 1) - i, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda n, more: n + more,
    )


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression that holds where every rule does."""
    held = F.lit(True)
    for rule in rules:
        value = F.col(rule.measure)
        if rule.low is not None:
            held &= value >= rule.low
        if rule.high is not None:
            held &= value <= rule.high
    return held


def measure_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``n_repeat_words`` counts the words inside 3-word windows that occur twice
    or more in the text. Null and empty texts have no words and fail. Repeated rows are judged one
    by one, each with the same result. Other columns of ``docs`` play no part.
    """
    counted = docs.select("doc_id", *[c.alias(n) for n, c in measures(F.col("text")).items()])
    # one step each, so that no later expression repeats the sort
    counted = counted.withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
    counted = counted.withColumn("windows", sorted_windows(F.col("words")))
    counted = counted.withColumn("positions", repeated_positions(F.col("windows")))
    counted = counted.withColumn(
        "n_repeat_words", F.coalesce(covered_words(F.col("positions")), F.lit(0)).cast("long")
    )
    n_words = F.greatest("n_words", F.lit(1))
    stop_words = F.filter("words", lambda w: w.isin(STOP_WORDS))
    rated = counted.withColumns(
        {
            "mean_word_length": F.col("word_chars") / n_words,
            "symbol_ratio": F.col("n_symbols") / n_words,
            "repeat_word_ratio": F.col("n_repeat_words") / n_words,
            "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "stop_word_ratio": F.size(stop_words) / n_words,
            "shout_ratio": F.col("n_shouts") / n_words,
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        }
    )
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & compile_rules(rules)).alias("kept"),
        "mean_word_length", "symbol_ratio", "duplicate_line_ratio", "stop_word_ratio",
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return measure_quality(spark.read.parquet(f"{base_dir}/documents.parquet"))
