"""Language identification from character-trigram profiles trained on Spark.

Training counts trigrams per language over labelled samples and keeps the
``top_k`` most frequent of each, weighted ``top_k + 1 - rank``. A text is
scored by summing, per language, the weights of its trigrams found in that
language's profile; the highest sum wins, ties going to the smaller code.

Detection uses ``top_k`` trigrams of each of ``LANGUAGES``, which go with the
code to every task, so it needs no shuffle.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode White_Space characters, as a Java character class.
UNICODE_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

# Trigrams kept per language.
TOP_K = 300

# Characters whose trigrams are looked up at a time.
CHARACTERS_TOGETHER = 1_000_000

# Languages that texts are told apart in; others have a profile but are never detected.
LANGUAGES = ("de", "en", "es", "fr", "ja", "pt")


def normalize_for_trigrams(text: Column | str) -> Column:
    """Lower-case, collapse whitespace runs to one space, pad with a space at each end."""
    t = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(t), UNICODE_WS, " "), F.lit(" "))


def trigrams_of_normalized(norm: Column) -> Column:
    """All runs of three consecutive code points of an already normalised text."""
    n = F.char_length(norm)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(norm, i, 3))
    return F.when(n >= 3, grams).otherwise(F.array().cast("array<string>"))


def trigrams(text: Column | str) -> Column:
    """All runs of three consecutive code points of the normalised text.

    For large inputs prefer ``explode_trigrams``, which normalises each text
    once instead of once per trigram.
    """
    return trigrams_of_normalized(normalize_for_trigrams(text))


def explode_trigrams(df: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """One row per trigram occurrence of ``text_col``, with ``keep`` columns.

    The text is normalised in its own projection and materialised before the
    trigram lambda reads it, so the regular expression runs once per text.
    """
    normed = df.select(*keep, normalize_for_trigrams(text_col).alias("_norm"))
    normed = normed.select(*keep, "_norm", F.char_length("_norm").alias("_len"))
    return normed.select(
        *keep,
        F.explode(
            F.when(
                F.col("_len") >= 3,
                F.transform(F.sequence(F.lit(1), F.greatest(F.col("_len") - 2, F.lit(1))),
                            lambda i: F.substring(F.col("_norm"), i, 3)),
            ).otherwise(F.array().cast("array<string>"))
        ).alias("trigram"),
    )


def train_profiles(samples: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Per language the ``top_k`` most frequent trigrams: ``(lang, trigram, cnt, rank, weight)``."""
    from postlytics.operators.ranking import top_per_group

    labelled = samples.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = (
        explode_trigrams(labelled, "text", "lang")
        .groupBy("lang", "trigram")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = top_per_group(counts, "lang", "trigram", top_k)
    return ranked.select(
        "lang", "trigram", "cnt", F.col("rank").cast("int"), (top_k + 1 - F.col("rank")).cast("int").alias("weight")
    )


def has_letters(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.rlike(r"\p{L}"), F.lit(False))


def detect_language(
    df: DataFrame, profiles: DataFrame, *keep: str, text_col: str = "text"
) -> DataFrame:
    """``keep`` columns of every row with ``detected``, the language of its text; null without letters.

    Rows are labelled one by one, in time proportional to their length. A text
    with letters but no profile trigram scores zero everywhere and so takes the
    smallest language code.
    """
    rows = profiles.filter(F.col("lang").isin(*LANGUAGES)).select("trigram", "lang", "weight").collect()
    languages = np.array(sorted({r.lang for r in rows}), object)
    grams = sorted({r.trigram for r in rows})
    weights = np.zeros((len(grams), len(languages)), np.int64)
    for r in rows:
        weights[bisect_left(grams, r.trigram), np.searchsorted(languages, r.lang)] = r.weight
    known = _trigram_codes(_code_points("".join(grams)))[::3]

    @F.pandas_udf("string")
    def label(texts: pd.Series) -> pd.Series:
        found = pd.Series(None, texts.index, object)
        lettered = texts.notna().to_numpy()
        if len(known) and lettered.any():
            sums = _profile_sums(texts[lettered], known, weights)
            found[lettered] = languages[sums.argmax(axis=1)]
        return found

    lettered = F.when(has_letters(text_col), normalize_for_trigrams(text_col))
    return df.select(*keep, text_col, label(lettered).alias("detected"))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _trigram_codes(points: np.ndarray) -> np.ndarray:
    """One number per run of three code points, in the order of the trigrams themselves."""
    wide = points.astype(np.uint64)
    return wide[:-2] << np.uint64(42) | wide[1:-1] << np.uint64(21) | wide[2:]


def _profile_sums(texts: pd.Series, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per text and language, the ``weights`` of the text's trigrams among the sorted ``known`` ones."""
    sums = np.zeros((len(texts), weights.shape[1]), np.int64)
    points = _code_points("".join(texts))
    ends = np.cumsum(texts.str.len().to_numpy())
    for lo in range(0, len(points) - 2, CHARACTERS_TOGETHER):
        codes = _trigram_codes(points[lo : lo + CHARACTERS_TOGETHER + 2])
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        hits = np.flatnonzero(known[at] == codes)
        text = np.searchsorted(ends, hits + lo, "right")
        within = hits + lo + 3 <= ends[text]
        text, gram = text[within], at[hits[within]]
        for language in range(weights.shape[1]):
            sums[:, language] += np.bincount(text, weights[gram, language], len(texts)).astype(np.int64)
    return sums


def accuracy_report(predicted: DataFrame) -> DataFrame:
    """Per label and overall: ``(lang, n, correct, accuracy)`` from ``(lang, detected)``."""
    hit = F.coalesce((F.col("detected") == F.col("lang")).cast("int"), F.lit(0))
    per = predicted.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum(hit).cast("bigint").alias("correct"))
    total = predicted.agg(F.count(F.lit(1)).alias("n"), F.sum(hit).cast("bigint").alias("correct")).select(
        F.lit("all").alias("lang"), "n", "correct"
    )
    both = per.unionByName(total)
    return both.select("lang", "n", "correct", (F.col("correct") / F.col("n")).cast("double").alias("accuracy"))
