"""Sentiment jobs over stored posts and the two stored word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import reports
from postlytics.operators import sentiment as ops
from postlytics.session import run_folder, stored
from postlytics.sources import files
from postlytics.sources.tables import read_posts, read_table

# Word lists: one trailing CR removed, blank and ';' lines skipped.
_WORDS = """
lex AS (
  SELECT polarity,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS word
  FROM lexicon_lines
),
words AS (
  SELECT word, bool_or(polarity = 'positive') AS is_pos, bool_or(polarity = 'negative') AS is_neg
  FROM lex WHERE word <> '' AND NOT starts_with(word, ';') GROUP BY word
)"""

_SPACE = """CASE WHEN {t} = '' THEN ['']
       WHEN regexp_replace({t}, ' +$', '') = '' THEN []::VARCHAR[]
       ELSE string_split(regexp_replace({t}, ' +$', ''), ' ') END"""
_WS = r"""CASE WHEN {t} = '' THEN ['']
       WHEN regexp_replace({t}, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace({t}, '[ \t\n\x0B\f\r]+$', ''),
                                  '[ \t\n\x0B\f\r]+') END"""

# Distinct words with their list memberships.
LOAD_LEXICON_SQL = f"WITH {_WORDS}\nSELECT word, is_pos, is_neg FROM words"


def _scored(text: str, tokens: str, neg_rule: str, carried: str = "id_str") -> str:
    return f"""
t AS (SELECT row_number() OVER () AS rid, {carried}, {text} AS text,
             {tokens.format(t=text)} AS toks FROM posts),
u AS (SELECT rid, unnest(toks) AS tok FROM t),
m AS (SELECT u.rid, count(*) FILTER (WHERE w.is_pos) AS pos,
             count(*) FILTER (WHERE {neg_rule}) AS neg
      FROM u JOIN words w ON u.tok = w.word GROUP BY u.rid),
s AS (SELECT t.*, CAST(coalesce(m.pos, 0) AS INTEGER) AS pos,
             CAST(coalesce(m.neg, 0) AS INTEGER) AS neg, CAST(len(t.toks) AS INTEGER) AS n_words
      FROM t LEFT JOIN m USING (rid))"""


# Positive, negative and total single-space tokens of every post.
SCORE_SENTIMENT_SQL = f"""WITH {_WORDS},
{_scored("text", _SPACE, "w.is_neg AND NOT w.is_pos")}
SELECT id_str, pos, neg, n_words FROM s
"""

_TAG_SCORE = """
SELECT tag, sum(pos - neg) / nullif(sum(n_words), 0) AS score
FROM tagged GROUP BY tag
"""

# Whole-token hashtags scored by the ratio of net positive words to words.
HASHTAG_SENTIMENT_SQL = f"""WITH {_WORDS},
{_scored("text", _SPACE, "w.is_neg AND NOT w.is_pos")},
tagged AS (SELECT unnest(list_distinct(list_filter(toks, lambda x: regexp_full_match(x, '#+[A-Za-z0-9_-]+')))) AS tag,
                  pos, neg, n_words FROM s)
{_TAG_SCORE}"""

# The same on lower-cased texts.
HASHTAG_SENTIMENT_LOWER_SQL = f"""WITH {_WORDS},
{_scored("lower(text)", _SPACE, "w.is_neg AND NOT w.is_pos")},
tagged AS (SELECT unnest(list_distinct(list_filter(toks, lambda x: regexp_full_match(x, '#+[A-Za-z0-9_-]+')))) AS tag,
                  pos, neg, n_words FROM s)
{_TAG_SCORE}"""

# Hashtags found anywhere, whitespace tokens, words in both lists cancelling.
HASHTAG_SENTIMENT_SCAN_SQL = f"""WITH {_WORDS},
{_scored("text", _WS, "w.is_neg")},
tagged AS (SELECT unnest(regexp_extract_all(text, '(?:^|[ \\t\\n\\x0B\\f\\r])(#+[A-Za-z0-9_-]+)', 1)) AS tag,
                  pos, neg, n_words FROM s)
{_TAG_SCORE}"""

# Posts, authors, replies and leaning of each day, country and language, with subtotals.
DAILY_REPORT_SQL = f"""WITH {_WORDS},
{_scored("text", _SPACE, "w.is_neg AND NOT w.is_pos", """CAST(try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')
             AT TIME ZONE 'UTC' AS DATE) AS day, place.country_code AS country, lang,
             "user".id AS author, in_reply_to_status_id_str AS target""")}
SELECT CASE grouping(day, country, lang) WHEN 7 THEN 'all' WHEN 3 THEN 'day' WHEN 1 THEN 'day_country'
            WHEN 2 THEN 'day_lang' ELSE 'day_country_lang' END AS level,
       day, country, lang, count(*) AS posts, count(DISTINCT author) AS authors, count(target) AS replies,
       count(*) FILTER (WHERE pos > neg) AS positive, count(*) FILTER (WHERE neg > pos) AS negative
FROM s GROUP BY GROUPING SETS ((), (day), (day, country), (day, lang), (day, country, lang))
"""

# Words that accounts use in posts leaning one way, against all accounts with such posts.
LEXICON_CANDIDATES_SQL = f"""WITH {_WORDS},
{_scored("text", _SPACE, "w.is_neg AND NOT w.is_pos", '"user".id AS author')},
l AS (SELECT author, pos > neg AS up, text FROM s WHERE author IS NOT NULL AND pos <> neg),
c AS (SELECT count(DISTINCT author) FILTER (WHERE up) AS p, count(DISTINCT author) FILTER (WHERE NOT up) AS n FROM l),
used AS (SELECT author, up, unnest(regexp_split_to_array(lower(replace(text, chr(10), '')), '[ \\t\\n\\x0B\\f\\r]+')) AS word FROM l),
k AS (SELECT word, count(DISTINCT author) FILTER (WHERE up) AS positive, count(DISTINCT author) FILTER (WHERE NOT up) AS negative
      FROM used WHERE word <> '' AND word NOT IN (SELECT lower(trim(word)) FROM words) GROUP BY word)
SELECT word, positive, negative, ((positive + 1) / (p + 2)) / ((negative + 1) / (n + 2)) AS lean FROM k, c
"""


def _lexicon_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon_lines")


def word_lists(spark: SparkSession, base_dir: str) -> ops.WordLists:
    """Both word lists, all lines whatever their ``added_at``."""
    return ops.WordLists.from_lines(_lexicon_lines(spark, base_dir))


def load_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct words of both lists with their memberships; fails on a missing list."""
    lines = _lexicon_lines(spark, base_dir)
    ops.check_lists_present(lines)
    return ops.load_lexicon(lines)


def score_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive, negative and total tokens of every post."""
    posts = read_posts(spark, base_dir).select("id_str", "text")
    return ops.score_sentiment(posts, word_lists(spark, base_dir), "id_str")


def hashtag_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-token hashtags scored by net positive word share."""
    posts = read_posts(spark, base_dir).select("text")
    return ops.hashtag_sentiment(posts, word_lists(spark, base_dir), "token")


def hashtag_sentiment_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags found anywhere, scored with words in both lists cancelling."""
    posts = read_posts(spark, base_dir).select("text")
    return ops.hashtag_sentiment(posts, word_lists(spark, base_dir), "scan")


def hashtag_sentiment_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased texts scored per whole-token hashtag, written as text lines."""
    folder = run_folder(spark, "hashtag_sentiment_lower")
    posts = read_posts(spark, base_dir).select("text")
    scores = stored(
        ops.hashtag_sentiment(posts, word_lists(spark, base_dir), "token", lower=True),
        f"{folder}/scores",
    )
    files.write_text(scores, f"{folder}/lines", sep="\t")
    return scores


def daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's posts, authors, replies and sentiment by country and language, with subtotals."""
    return reports.daily_report(read_posts(spark, base_dir), word_lists(spark, base_dir))


def lexicon_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that accounts use mostly in positive or mostly in negative posts and that no list holds."""
    lines = _lexicon_lines(spark, base_dir)
    return reports.lexicon_candidates(read_posts(spark, base_dir), ops.WordLists.from_lines(lines), ops.load_lexicon(lines))
