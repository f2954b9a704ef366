"""Word, bigram, hashtag and TF-IDF jobs over post texts and the raw feed.

Jobs with a sink step write their result once as Parquet in a run folder,
produce the requested text or Avro output from that stored copy, and return
a scan of it, so no plan is computed twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.text import HASHTAG_SCAN
from postlytics.operators import hashtags as tag_ops
from postlytics.operators import reports
from postlytics.operators import text_stats as ops
from postlytics.session import run_database, run_folder, stored
from postlytics.sources import files
from postlytics.sources.feed import json_string, parsed_json
from postlytics.sources.tables import read_feed, read_posts

# Token arrays in SQL. Single-space tokens: trailing empties dropped, an
# empty text is one empty token, a text of spaces none.
_SPACE_TOKENS = """CASE WHEN text = '' THEN ['']
       WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
       ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END"""
# Tokens split on runs of ASCII whitespace, same edge rules.
_WS_TOKENS = r"""CASE WHEN text = '' THEN ['']
       WHEN regexp_replace(text, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''),
                                  '[ \t\n\x0B\f\r]+') END"""
# TF-IDF terms: LF deleted, lower-cased, whitespace split, empties dropped.
_TERMS = r"""list_filter(regexp_split_to_array(lower(replace(text, chr(10), '')),
                                         '[ \t\n\x0B\f\r]+'), lambda x: x <> '')"""

# Occurrences of every single-space token.
WORD_COUNT_SQL = f"""
WITH toks AS (SELECT unnest({_SPACE_TOKENS}) AS word FROM posts)
SELECT word, count(*) AS cnt FROM toks GROUP BY word
"""

# Occurrences of every whitespace-run token.
WORD_COUNT_WHITESPACE_SQL = f"""
WITH toks AS (SELECT unnest({_WS_TOKENS}) AS word FROM posts)
SELECT word, count(*) AS cnt FROM toks GROUP BY word
"""

# Occurrences of every tab-separated field of every line, trimmed.
WORD_COUNT_TAB_SQL = r"""
WITH fields AS (SELECT unnest(regexp_split_to_array(text, '[\t\n]')) AS field FROM posts)
SELECT regexp_replace(field, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS word, count(*) AS cnt FROM fields GROUP BY word
"""

# Lower-cased whitespace tokens without the 34 stop words.
PREPARE_TOKENS_SQL = f"""
WITH toks AS (SELECT lower(unnest({_WS_TOKENS})) AS word FROM posts)
SELECT word FROM toks
WHERE word NOT IN ('a','and','are','as','at','be','but','by','for','if','in','into','is','it',
                   'no','not','of','on','or','s','such','t','that','the','their','then','there',
                   'these','they','this','to','was','will','with')
"""

# Adjacent single-space token pairs.
BIGRAM_COUNT_SQL = f"""
WITH t AS (SELECT {_SPACE_TOKENS} AS toks FROM posts),
p AS (SELECT toks[i] AS w1, toks[i + 1] AS w2 FROM t, unnest(range(1, len(toks))) AS r(i))
SELECT w1, w2, count(*) AS cnt FROM p GROUP BY w1, w2
"""

# Hashtags found anywhere in texts, with their '#'.
HASHTAG_COUNT_SQL = r"""
WITH tags AS (
  SELECT unnest(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS tag
  FROM posts
)
SELECT tag, count(*) AS cnt FROM tags GROUP BY tag
"""

# Whole single-space tokens that are hashtags.
HASHTAG_COUNT_TOKEN_SQL = f"""
WITH toks AS (SELECT unnest({_SPACE_TOKENS}) AS tag FROM posts)
SELECT tag, count(*) AS cnt FROM toks
WHERE regexp_full_match(tag, '#+[A-Za-z0-9_-]+')
GROUP BY tag
"""

# The ten most frequent whole-token hashtags, ties by tag.
TOP_TEN_HASHTAGS_SQL = f"""
WITH toks AS (SELECT unnest({_SPACE_TOKENS}) AS tag FROM posts)
SELECT tag, count(*) AS cnt FROM toks
WHERE regexp_full_match(tag, '#+[A-Za-z0-9_-]+')
GROUP BY tag ORDER BY cnt DESC, tag LIMIT 10
"""

# Lines, non-empty documents, words and UTF-8 bytes of the corpus.
CORPUS_SIZE_SQL = r"""
SELECT count(*) AS lines,
       count(*) FILTER (WHERE text <> '') AS documents,
       CAST(coalesce(sum(len(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+'))), 0) AS BIGINT) AS words,
       CAST(coalesce(sum(strlen(text) + 1), 0) AS BIGINT) AS bytes
FROM posts
"""

# Raw count of each term in each post id.
TERM_FREQUENCY_SQL = f"""
WITH t AS (SELECT id_str AS doc_id, unnest({_TERMS}) AS term FROM posts)
SELECT term, doc_id, count(*) AS tf FROM t GROUP BY term, doc_id
"""

# Number of distinct post ids containing each term.
DOCUMENT_FREQUENCY_SQL = f"""
WITH t AS (SELECT id_str AS doc_id, unnest({_TERMS}) AS term FROM posts)
SELECT term, count(DISTINCT doc_id) AS df FROM t GROUP BY term
"""

# Term frequency rows with their term's document frequency.
ATTACH_DOCUMENT_FREQUENCY_SQL = f"""
WITH t AS (SELECT id_str AS doc_id, unnest({_TERMS}) AS term FROM posts),
tf AS (SELECT term, doc_id, count(*) AS tf FROM t GROUP BY term, doc_id)
SELECT term, doc_id, tf, count(*) OVER (PARTITION BY term) AS df FROM tf
"""

# Wordings that several posts share, apart from case, spacing, digits, mentions and links.
COPIED_MESSAGES_SQL = r"""
WITH w AS (
  SELECT id_str, "user".id AS user_id, text, try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AS posted,
         array_to_string(list_filter(list_transform(
           list_filter(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+'),
                       lambda t: NOT regexp_matches(t, '^(@|https?://)')),
           lambda t: regexp_replace(t, '[0-9]', '', 'g')), lambda t: t <> ''), ' ') AS wording
  FROM posts
)
SELECT wording, count(DISTINCT id_str) AS posts, count(DISTINCT user_id) AS users, count(DISTINCT text) AS texts,
       min(posted) AS first_at, max(posted) AS last_at
FROM w WHERE wording <> '' GROUP BY wording HAVING count(DISTINCT id_str) > 1
"""


def _posts_tfidf_sql(formula: str) -> str:
    return f"""
WITH t AS (SELECT id_str AS doc_id, unnest({_TERMS}) AS term FROM posts),
tf AS (SELECT term, doc_id, count(*) AS tf FROM t GROUP BY term, doc_id),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT id_str) AS n FROM posts)
SELECT term, doc_id, tf * ({formula}) AS tf_idf
FROM tf JOIN d USING (term), n
"""


# tf * (1 + ln(N div df)) with N the number of distinct post ids.
TF_IDF_FLOOR_SQL = _posts_tfidf_sql("1 + ln(n // df)")
# tf * ln(N / df).
TF_IDF_PLAIN_SQL = _posts_tfidf_sql("ln(n / df)")

# TF-IDF over accepted feed messages: JSON objects with a non-empty string
# id_str and a string text; N counts their distinct ids.
TF_IDF_SQL = r"""
WITH valid AS (SELECT msg_id, value FROM post_feed WHERE value IS NOT NULL AND json_valid(value)),
acc AS (
  SELECT json_extract_string(value, '$.id_str') AS doc_id, json_extract_string(value, '$.text') AS text
  FROM valid
  WHERE json_type(value) = 'OBJECT'
    AND json_type(value, '$.text') = 'VARCHAR'
    AND json_type(value, '$.id_str') = 'VARCHAR'
    AND json_extract_string(value, '$.id_str') <> ''
),
t AS (SELECT doc_id, unnest(list_filter(regexp_split_to_array(lower(replace(text, chr(10), '')),
                                         '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS term FROM acc),
tf AS (SELECT term, doc_id, count(*) AS tf FROM t GROUP BY term, doc_id),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT doc_id) AS n FROM acc)
SELECT term, doc_id, tf, df, tf * (1 + ln(n / df)) AS tf_idf
FROM tf JOIN d USING (term), n
"""

# Ten most frequent hashtags in feed posts, through a view.
TOP_HASHTAGS_SQL_SQL = r"""
WITH valid AS (SELECT value FROM post_feed WHERE value IS NOT NULL AND json_valid(value)),
posts_v AS (
  SELECT json_extract_string(value, '$.text') AS text FROM valid
  WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR'
),
tags AS (
  SELECT unnest(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS hashtag
  FROM posts_v
)
SELECT hashtag, count(*) AS frequency FROM tags GROUP BY hashtag
ORDER BY frequency DESC, hashtag LIMIT 10
"""

# Distinct first hashtag (without '#', '' when none) and its 32-bit string hash.
# Tags are ASCII, so each character is one UTF-16 unit.
HASHTAG_LOOKUP_SQL = r"""
WITH firsts AS (
  SELECT DISTINCT coalesce(regexp_extract(text, '(?:^|[ \t\n\x0B\f\r])#+([A-Za-z0-9_-]+)', 1), '') AS tag
  FROM posts
),
h AS (
  SELECT tag, list_reduce(list_transform(range(1, len(tag) + 1), lambda i: ascii(tag[i])),
                          lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT) AS u
  FROM firsts
)
SELECT tag, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS BIGINT) AS tag_id FROM h
"""


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_posts(spark, base_dir).select("text")


def _post_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_posts(spark, base_dir).select(F.col("id_str").alias("doc_id"), "text")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of single-space tokens, also written as ``word<TAB>count`` lines."""
    folder = run_folder(spark, "word_count")
    counts = stored(ops.word_count(_texts(spark, base_dir), "space"), f"{folder}/counts")
    files.write_text(counts, f"{folder}/lines", sep="\t")
    return counts


def word_count_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of tokens split on whitespace runs, case and punctuation kept."""
    return ops.word_count(_texts(spark, base_dir), "whitespace")


def word_count_tab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the tab-separated fields of every line, trimmed."""
    return ops.word_count(_texts(spark, base_dir), "tab")


def prepare_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased tokens without English stop words, one row per occurrence."""
    return ops.prepare_tokens(_texts(spark, base_dir))


def bigram_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of adjacent single-space token pairs within each text."""
    return ops.bigram_count(_texts(spark, base_dir))


def hashtag_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of hashtags found anywhere in texts, case-sensitive."""
    return ops.hashtag_count(_texts(spark, base_dir), "scan")


def hashtag_count_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of hashtags that are whole single-space tokens."""
    return ops.hashtag_count(_texts(spark, base_dir), "token")


def top_ten_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-token hashtag counts stored as text lines, then the top ten of them."""
    folder = run_folder(spark, "top_ten_hashtags")
    files.write_text(ops.hashtag_count(_texts(spark, base_dir), "token"), f"{folder}/counts")
    return tag_ops.top_ten_from_lines(files.read_text(spark, f"{folder}/counts"), n=10)


def corpus_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, non-empty documents, words and bytes of all post texts."""
    return ops.corpus_size(_texts(spark, base_dir))


def term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of each lower-cased term in each post id."""
    return ops.term_frequency(_post_docs(spark, base_dir))


def document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of post ids containing each term."""
    return ops.document_frequency(ops.term_frequency(_post_docs(spark, base_dir)))


def attach_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term frequency rows with their term's document frequency."""
    tf = stored(ops.term_frequency(_post_docs(spark, base_dir)), run_folder(spark, "term_frequency"))
    return ops.attach_document_frequency(tf)


def _posts_tf_idf(spark: SparkSession, base_dir: str, idf: str) -> DataFrame:
    docs = _post_docs(spark, base_dir)
    tf_df = ops.attach_document_frequency(stored(ops.term_frequency(docs), run_folder(spark, "term_frequency")))
    return ops.tf_idf(tf_df, ops.count_documents(docs), idf).select("term", "doc_id", "tf_idf")


def tf_idf_floor(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF with integer division inside the log, stored as Avro files."""
    folder = run_folder(spark, "tf_idf_floor")
    files.write_avro(_posts_tf_idf(spark, base_dir, "floor"), f"{folder}/avro")
    return files.read_avro(spark, f"{folder}/avro")


def tf_idf_plain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Textbook TF-IDF, ``tf * ln(N / df)``."""
    return _posts_tf_idf(spark, base_dir, "plain")


def accepted_feed_documents(feed: DataFrame) -> DataFrame:
    """Feed messages with a usable id and text, plus an ``accepted`` flag.

    Accepted: a JSON object with a non-empty string ``id_str`` and a string
    ``text``. Rejected rows keep their ``msg_id`` and raw ``value``.
    """
    v = parsed_json("value")
    return feed.select("msg_id", "value", v.alias("v")).select(
        "msg_id",
        "value",
        json_string(F.col("v"), "$.id_str").alias("doc_id"),
        json_string(F.col("v"), "$.text").alias("text"),
    ).withColumn(
        "accepted",
        F.coalesce(F.col("doc_id").isNotNull() & (F.col("doc_id") != "") & F.col("text").isNotNull(),
                   F.lit(False)),
    )


def tf_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of every term in every post of the raw feed.

    Writes the rejected lines with their message ids, the term frequencies,
    the ``term, doc_id, tf, df`` rows and the scored rows as tab-separated
    text, and returns the scored rows.
    """
    folder = run_folder(spark, "tf_idf")
    classified = stored(accepted_feed_documents(read_feed(spark, base_dir)), f"{folder}/classified")
    files.write_delimited(
        classified.filter(~F.col("accepted")).select("msg_id", "value"), f"{folder}/rejected", sep="\t"
    )
    docs = classified.filter("accepted").select("doc_id", "text")
    tf = stored(ops.term_frequency(docs), f"{folder}/tf")
    files.write_text(tf, f"{folder}/tf_lines")
    tf_df = ops.attach_document_frequency(tf)
    scored = stored(ops.tf_idf(tf_df, ops.count_documents(docs), "plus_one"), f"{folder}/tf_idf")
    files.write_text(scored.select("term", "doc_id", "tf", "df"), f"{folder}/tf_df_lines")
    files.write_text(scored, f"{folder}/tf_idf_lines")
    return scored.select("term", "doc_id", "tf", "df", "tf_idf")


def top_hashtags_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent hashtags of feed posts, queried in SQL over a view."""
    view = f"feed_posts_{uuid.uuid4().hex}"
    v = parsed_json("value")
    feed = read_feed(spark, base_dir)
    texts = feed.select(json_string(v, "$.text").alias("text")).filter("text IS NOT NULL")
    texts.createOrReplaceTempView(view)
    return spark.sql(
        f"""SELECT hashtag, count(*) AS frequency
            FROM {view} LATERAL VIEW explode(regexp_extract_all(text, ?, 1)) t AS hashtag
            GROUP BY hashtag ORDER BY frequency DESC, hashtag LIMIT 10""",
        args=[HASHTAG_SCAN],
    )


def hashtag_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """First hashtag of each post to a 32-bit id, replacing the lookup table."""
    db = run_database(spark, "hashtags")
    table = f"{db}.lookuptable"
    tag_ops.hashtag_lookup(_texts(spark, base_dir)).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def copied_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages posted over and over in nearly the same words, by one account or by many."""
    return reports.copied_messages(read_posts(spark, base_dir))
