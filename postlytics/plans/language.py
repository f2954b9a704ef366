"""Language identification jobs trained on the labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import language as ops
from postlytics.session import run_folder, stored
from postlytics.sources.tables import read_posts, read_table

LANGS = ("en", "es", "fr", "de", "pt", "ja")

_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

# Top 300 trigrams per language, weight 301 - rank.
LANGUAGE_PROFILES_SQL = f"""
WITH s AS (
  SELECT lang, ' ' || regexp_replace(lower(text), '{_WS}', ' ', 'g') || ' ' AS t
  FROM lang_samples WHERE lang IS NOT NULL AND text IS NOT NULL
),
g AS (SELECT lang, substring(t, i, 3) AS trigram FROM s, unnest(range(1, length(t) - 1)) AS r(i)),
c AS (SELECT lang, trigram, count(*) AS cnt FROM g GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY lang ORDER BY cnt DESC, trigram) AS INTEGER) AS rank FROM c)
SELECT lang, trigram, cnt, rank, CAST(301 - rank AS INTEGER) AS weight FROM r WHERE rank <= 300
"""


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lang_samples")


def trained_profiles(spark: SparkSession, base_dir: str, train: DataFrame | None = None) -> DataFrame:
    """Profiles trained on ``train`` (all samples by default), stored once."""
    data = samples(spark, base_dir) if train is None else train
    folder = run_folder(spark, "lang_profiles")
    return stored(ops.train_profiles(data), folder)


def language_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character-trigram profile of each language."""
    return ops.train_profiles(samples(spark, base_dir))


def detect_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every post, from profiles trained on the labelled samples only."""
    profiles = trained_profiles(spark, base_dir)
    posts = read_posts(spark, base_dir).select("id_str", "text")
    return ops.detect_language(posts, profiles, "id_str").select("id_str", "detected")


def language_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy on the held-out fifth (sample_id % 5 = 0), per label and overall."""
    labelled = samples(spark, base_dir).filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    held = F.col("sample_id") % 5 == 0
    profiles = trained_profiles(spark, base_dir, labelled.filter(~held))
    test = labelled.filter(held).select("sample_id", "lang", "text")
    predicted = ops.detect_language(test, profiles, "sample_id", "lang")
    return ops.accuracy_report(predicted)
