"""Word, bigram and hashtag counts, corpus totals and TF-IDF.

All counts are ``explode`` + ``groupBy().count()``: Spark aggregates each
partition before the shuffle, so a very common word or tag costs one partial
row per partition, not one shuffled row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import (
    ASCII_WS,
    STOP_WORDS,
    bigrams,
    extract_hashtags,
    split_whitespace,
    terms,
    tokenize,
)


def word_count(texts: DataFrame, mode: str = "space", text_col: str = "text") -> DataFrame:
    """Occurrences of every token: ``(word, cnt)``."""
    return (
        texts.select(F.explode(tokenize(text_col, mode)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def prepare_tokens(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Lower-cased whitespace tokens without English stop words, one row each."""
    words = F.transform(split_whitespace(text_col), lambda x: F.lower(x))
    kept = F.filter(words, lambda x: ~x.isin(*STOP_WORDS))
    return texts.select(F.explode(kept).alias("word"))


def bigram_count(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of adjacent space-separated token pairs: ``(w1, w2, cnt)``."""
    tokens = texts.select(tokenize(text_col, "space").alias("tokens"))
    return (
        tokens.select(F.inline(bigrams("tokens")))
        .groupBy("w1", "w2")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def hashtag_count(texts: DataFrame, mode: str = "scan", text_col: str = "text") -> DataFrame:
    """Occurrences of each hashtag, case-sensitive: ``(tag, cnt)``."""
    return (
        texts.select(F.explode(extract_hashtags(text_col, mode)).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the row count."""
    return df.agg(F.count(F.lit(1)).alias("cnt"))


def corpus_size(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Lines, non-empty documents, whitespace-separated words and UTF-8 bytes."""
    t = F.col(text_col)
    words = F.size(F.filter(F.split(t, ASCII_WS + "+", -1), lambda x: x != ""))
    return texts.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(t != "", 1)).alias("documents"),
        F.coalesce(F.sum(words), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum(F.octet_length(t) + 1), F.lit(0)).cast("bigint").alias("bytes"),
    )


def term_frequency(docs: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Raw count of each term in each document: ``(term, doc_id, tf)``."""
    return (
        docs.select(F.col(doc_col).alias("doc_id"), F.explode(terms(text_col)).alias("term"))
        .groupBy("term", "doc_id")
        .agg(F.count(F.lit(1)).alias("tf"))
        .select("term", "doc_id", "tf")
    )


def document_frequency(tf: DataFrame) -> DataFrame:
    """Number of documents containing each term: ``(term, df)``.

    ``tf`` has one row per (term, doc_id), so counting rows per term counts
    distinct documents without a second distinct pass.
    """
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def attach_document_frequency(tf: DataFrame) -> DataFrame:
    """Each (term, doc_id, tf) row with its term's document count.

    Aggregate-then-join rather than a window over ``term``: a term found in
    most documents would otherwise put most rows into one window task. The
    join side is one row per term, and adaptive execution splits a skewed
    term's partition on the large side.
    """
    return tf.join(document_frequency(tf), "term").select("term", "doc_id", "tf", "df")


def idf_factor(n_docs, df, idf: str = "plus_one"):
    """The inverse document frequency factor for the chosen formula.

    ``plus_one``: 1 + ln(N / df); ``floor``: 1 + ln(N div df);
    ``plain``: ln(N / df).
    """
    if idf == "plus_one":
        return 1 + F.log(n_docs / df)
    if idf == "floor":
        return 1 + F.log(F.floor(n_docs / df))
    if idf == "plain":
        return F.log(n_docs / df)
    raise ValueError(f"unknown idf formula {idf!r}")


def tf_idf(tf_df: DataFrame, n_docs: int, idf: str = "plus_one") -> DataFrame:
    """Score rows ``(term, doc_id, tf, df)`` with ``tf * idf`` for a corpus of ``n_docs`` documents."""
    return tf_df.withColumn("tf_idf", F.col("tf") * idf_factor(F.lit(float(n_docs)), F.col("df"), idf))


def count_documents(docs: DataFrame, doc_col: str = "doc_id") -> int:
    """The number of distinct documents."""
    return docs.agg(F.count_distinct(F.col(doc_col)).alias("n")).first()["n"]
