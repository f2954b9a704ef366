"""Secrets in documents: candidates by shape, false positives removed by a random forest.

Everything runs inside Spark's JVM: candidates and features are column
expressions, the forest is Spark ML's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Long enough and with a digit: what a generated key looks like, and much else.
CANDIDATE = r"[A-Za-z0-9_+/=.\-]{16,}"
# Words that name a secret, and words that name other long values.
SECRET_WORDS = r"(?i)(token|secret|passw|pwd|api|key|auth|bearer|credential|private)"
OTHER_WORDS = r"(?i)(commit|sha|md5|hash|digest|checksum|revision|uuid|order|card|phone|tel|id)$"
SAMPLE_PATHS = r"(?i)(test|example|sample|fixture|mock|demo|doc)"
FEATURES = [
    "length", "transitions", "digit_share", "upper_share", "distinct_share", "hex", "dictionary_coverage",
    "sample_path", "assigned", "secret_word_before", "other_word_before", "letters_after",
]


def _word_candidates(word: Column) -> Column:
    """(candidate, lead) of every candidate in ``word``; ``lead`` is what stands in front of it there.

    A name assigned to in the word belongs to ``lead``: ``key=value`` gives
    ``value``. Where no side of the equals signs is a candidate alone, the last one counts.
    """
    # words hold no white space, so every second piece is a run of candidate characters
    pieces = F.split(F.regexp_replace(word, f"({CANDIDATE})", " $1 "), " ")

    def in_run(run: Column, i: Column, pieces: Column) -> Column:
        lead = F.concat(F.when(i > 1, F.get(pieces, i - 2)).otherwise(""), F.get(pieces, i - 1))
        sides = F.transform(
            F.array(F.split(run, "(?<==)(?=[^=])")),
            lambda sides: F.transform(
                sides,
                lambda side, k: F.struct(
                    F.when(k < F.size(sides) - 1, F.regexp_replace(side, "=$", "")).otherwise(side).alias("candidate"),
                    F.concat(lead, F.array_join(F.slice(sides, 1, k), "")).alias("lead"),
                ),
            ),
        )[0]
        alone = F.filter(sides, lambda s: (F.length(s["candidate"]) >= 16) & s["candidate"].rlike("[0-9]"))
        return F.when(F.size(alone) > 0, alone).otherwise(F.slice(sides, -1, 1))

    found = F.transform(
        F.array(pieces),
        lambda pieces: F.transform(
            pieces, lambda run, i: F.when((i % 2 == 1) & run.rlike("[0-9]"), in_run(run, i, pieces))
        ),
    )[0]
    return F.flatten(F.array_compact(found))


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """One row per candidate in ``docs``: doc_id, path, place (word number from 0), candidate, before, after.

    A word can hold several candidates. ``before`` holds the two words in front
    and what leads to the candidate in its own word. ``path`` names the column
    that tells where a document comes from. Null texts have no candidates;
    repeated rows and repeated candidates are reported each time.
    """
    words = F.split("text", r"\s+")

    def near(words: Column) -> Column:
        found = F.transform(
            words,
            lambda w, i: F.when(
                (F.length(w) >= 16) & w.rlike(CANDIDATE) & w.rlike("[0-9]"),
                F.transform(
                    _word_candidates(w),
                    lambda c: F.struct(
                        i.alias("place"),
                        c["candidate"].alias("candidate"),
                        F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1), c["lead"]).alias("before"),
                        F.get(words, i + 1).alias("after"),
                    ),
                ),
            ),
        )
        return F.flatten(F.array_compact(found))

    where = F.col(path) if path else F.lit(None).cast("string")
    return docs.select("doc_id", where.alias("path"), F.inline(F.transform(F.array(words), near)[0]))


def common_words(docs: DataFrame, n: int = 300) -> list[str]:
    """The ``n`` most frequent words of four letters or more in ``docs``."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter(F.length("word") >= 4)
    ranked = words.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(n)
    return [r.word for r in ranked.collect()]


def candidate_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add ``FEATURES`` to ``candidates``; null neighbours and paths count as absent."""
    candidate, size = F.col("candidate"), F.length("candidate")
    count: Callable[[str], Column] = lambda pattern: F.regexp_count(candidate, F.lit(pattern))
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w)))
    plain = F.regexp_replace(F.lower(candidate), words, "") if words else candidate
    before, path = F.coalesce("before", F.lit("")), F.coalesce("path", F.lit(""))
    names = F.regexp_replace(before, r"[^\p{L}\p{N}]+$", "")
    values = {
        "length": size,
        "transitions": count("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") / size,
        "digit_share": count("[0-9]") / size,
        "upper_share": count("[A-Z]") / size,
        "distinct_share": F.size(F.array_distinct(F.split(candidate, ""))) / size,
        "hex": candidate.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "dictionary_coverage": 1 - F.length(plain) / size,
        "sample_path": path.rlike(SAMPLE_PATHS),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "secret_word_before": before.rlike(SECRET_WORDS),
        "other_word_before": names.rlike(OTHER_WORDS),
        "letters_after": F.coalesce(F.col("after").rlike(r"^\p{L}"), F.lit(False)),
    }
    return candidates.withColumns({name: values[name].cast("double") for name in FEATURES})


def train_secret_filter(findings: DataFrame, trees: int = 30, depth: int = 6) -> PipelineModel | None:
    """Fit the forest on ``findings``: ``FEATURES`` and ``is_secret`` (0 or 1) of reviewed candidates.

    Rows without a verdict teach nothing; without any other row there is no model.
    """
    known = findings.filter(F.col("is_secret").isNotNull()).withColumn("label", F.col("is_secret").cast("double"))
    if known.isEmpty():
        return None
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=17, subsamplingRate=0.8
    )
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(known)


def judge_candidates(candidates: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """Add ``p_secret`` and the verdict ``is_secret`` to candidates with ``FEATURES``.

    Without a model no candidate is known to be a false positive, so all stay, with probability 1.
    """
    if model is None:
        return candidates.withColumns({"p_secret": F.lit(1.0), "is_secret": F.lit(True)})
    # a forest that saw no secret gives one probability only
    p_secret = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    judged = model.transform(candidates).withColumn("p_secret", p_secret)
    return judged.withColumn("is_secret", F.col("p_secret") >= threshold).drop(
        "features", "rawPrediction", "probability", "prediction"
    )
