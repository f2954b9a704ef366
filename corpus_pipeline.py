"""From raw documents to packed training sequences.

Every stage takes and returns a DataFrame; its result is written before the
next one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm.contamination import remove_contaminated
from postlytics.llm.language import UNDETERMINED, held_out, identify_language, learn_languages
from postlytics.llm.lines import remove_repeated_lines
from postlytics.llm.near_duplicates import keep_one_of_each_class
from postlytics.llm.packing import default_tokenizer, pack_pieces, tokenized_pieces
from postlytics.session import run_folder, stored


def _set_apart(docs: DataFrame, *made: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named like those a stage makes under other names, and what each was called."""
    names = {f"{c} of the input": c for c in docs.columns if c in made}
    return docs.withColumnsRenamed({c: n for n, c in names.items()}), names


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, with the language found as ``lang``."""
    tables = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    apart, names = _set_apart(docs, "lang_pred", "score")
    known = identify_language(apart, tables).filter(F.col("lang_pred") != UNDETERMINED)
    known = known.withColumn("lang", F.col("lang_pred")).select(*apart.columns)
    return known.withColumnsRenamed(names)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred before; a document that holds nothing else goes."""
    apart, names = _set_apart(docs, "n_removed_lines")
    left = remove_repeated_lines(apart).filter((F.col("n_removed_lines") == 0) | (F.trim("text") != ""))
    left = left.withColumn("n_chars", F.length("text").cast("long")).select(*apart.columns)
    return left.withColumnsRenamed(names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_of_each_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    apart, names = _set_apart(docs, "overlaps")
    return remove_contaminated(apart, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).withColumnsRenamed(names)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all pieces, and their places in the training sequences."""
    return pack_pieces(tokenized_pieces(docs, default_tokenizer()))


STAGES = [
    ("identify_language", identify),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
