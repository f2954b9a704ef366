"""Streaming jobs over the raw feed and the posts table, run until drained.

Each job starts a Structured Streaming query on the stored table folder
(with ``trigger(availableNow=True)``), keeps its progress in a checkpoint in
a fresh run folder, and returns a batch read of what the stream wrote. Run
against a landing folder with the same checkpoint, the same code keeps
processing new files where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.functions.time import parse_post_time, utc_minute_key
from postlytics.operators import entities
from postlytics.operators import language as lang_ops
from postlytics.operators import sentiment
from postlytics.session import remove_folder, run_folder, stored
from postlytics.sources.feed import is_post, parsed_json, post_fields
from postlytics.sources.tables import FEED, POST, accept_repeated_keys, read_table
from postlytics.streaming import operators as ops
from postlytics.streaming.tables import KeyedTable
from postlytics.streaming.runner import (
    is_missing,
    read_batches,
    read_stream,
    run_batches,
    run_to_files,
    write_batch,
)

_POST_MSG = """CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                    THEN coalesce(json_type(value, '$.text') = 'VARCHAR', false) ELSE false END"""

# Every feed message unchanged.
STREAM_RELAY_SQL = "SELECT msg_id, feed_partition, msg_offset, arrived_at, value FROM post_feed"
# Text of every post message.
STREAM_PARSE_TEXT_SQL = f"""
SELECT msg_id, json_extract_string(value, '$.text') AS text FROM post_feed WHERE {_POST_MSG}"""
# Text of every posts row.
STREAM_ECHO_SQL = "SELECT id_str, text FROM posts"
# Author of every posts row.
STREAM_USERS_SQL = 'SELECT "user".id AS user_id, "user".name AS name FROM posts'
# Posts per five-second window of arrival.
STREAM_WINDOW_COUNT_SQL = f"""
SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrived_at) + INTERVAL 5 SECOND AS window_end, count(*) AS cnt
FROM post_feed WHERE {_POST_MSG} GROUP BY 1, 2"""

# Word lists with the instant each entry applies from (null: from the start).
_LISTS = """
lex AS (
  SELECT polarity, added_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS word
  FROM lexicon_lines
),
lists AS (
  SELECT polarity, word, CASE WHEN bool_or(added_at IS NULL) THEN NULL ELSE min(added_at) END AS since
  FROM lex WHERE word <> '' AND NOT starts_with(word, ';') GROUP BY 1, 2
)"""

_SCORED = f"""{_LISTS},
msgs AS (
  SELECT msg_id, arrived_at, json_extract_string(value, '$.text') AS text FROM post_feed WHERE {_POST_MSG}
),
t AS (
  SELECT msg_id, arrived_at,
         CASE WHEN text = '' THEN ['']
              WHEN regexp_replace(text, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END AS toks
  FROM msgs
),
u AS (SELECT msg_id, arrived_at, unnest(toks) AS tok FROM t),
flags AS (
  SELECT u.msg_id,
         bool_or(l.polarity = 'positive' AND (l.since IS NULL OR l.since <= u.arrived_at)) AS p,
         bool_or(l.polarity = 'negative' AND (l.since IS NULL OR l.since <= u.arrived_at)) AS n,
         u.tok, count(*) AS occ
  FROM (SELECT msg_id, arrived_at, tok, row_number() OVER () AS occ_id FROM u) u
  JOIN lists l ON u.tok = l.word GROUP BY u.msg_id, u.occ_id, u.tok
),
m AS (
  SELECT msg_id, count(*) FILTER (WHERE p) AS pos, count(*) FILTER (WHERE n AND NOT p) AS neg
  FROM flags GROUP BY msg_id
),
scored AS (
  SELECT t.msg_id, t.arrived_at, CAST(coalesce(m.pos, 0) AS INTEGER) AS pos,
         CAST(coalesce(m.neg, 0) AS INTEGER) AS neg, CAST(len(t.toks) AS INTEGER) AS n_words
  FROM t LEFT JOIN m USING (msg_id)
)"""

# Positive, negative and total tokens of each post, lists in force at arrival.
STREAM_SCORE_SENTIMENT_SQL = f"WITH {_SCORED}\nSELECT msg_id, pos, neg, n_words FROM scored"

_STATS = """
stats AS (
  SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS window_start, count(*) AS tweets,
         count(*) FILTER (WHERE pos > neg) AS positive, count(*) FILTER (WHERE neg > pos) AS negative,
         CAST(max(pos) AS INTEGER) AS max_positive, CAST(max(neg) AS INTEGER) AS max_negative
  FROM scored GROUP BY 1
)"""

# Per five-second window: posts, leaning positive or negative, largest counts.
STREAM_SENTIMENT_STATS_SQL = f"WITH {_SCORED},{_STATS}\nSELECT * FROM stats"

# The same with running all-time maxima by window start.
STREAM_LIFETIME_SENTIMENT_SQL = f"""WITH {_SCORED},{_STATS}
SELECT *, CAST(max(max_positive) OVER w AS INTEGER) AS lifetime_max_positive,
          CAST(max(max_negative) OVER w AS INTEGER) AS lifetime_max_negative
FROM stats
WINDOW w AS (ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# Feed posts flattened under a key from their five-minute arrival interval.
INGEST_INCREMENTAL_SQL = f"""
SELECT msg_id,
       CAST(strftime(time_bucket(INTERVAL 5 MINUTE, arrived_at AT TIME ZONE 'UTC') - INTERVAL 1 DAY,
                     '%Y%m%d%H%M') AS BIGINT) AS partition_key,
       try_strptime(json_extract_string(value, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created_at,
       json_extract_string(value, '$.id_str') AS tweet_id_str,
       json_extract_string(value, '$.text') AS text,
       json_extract_string(value, '$.in_reply_to_status_id_str') AS in_reply_to,
       TRY_CAST(json_extract_string(value, '$.retweeted') AS BOOLEAN) AS is_retweeted,
       json_extract_string(value, '$.user.id_str') AS user_id,
       json_extract_string(value, '$.place.id') AS place_id
FROM post_feed WHERE {_POST_MSG}"""

# Decayed hourly hashtag score: sum over hours t of x(t) * 0.9^(T - t + 1).
STREAM_HASHTAG_TREND_SQL = r"""
WITH lex AS (
  SELECT polarity, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS word
  FROM lexicon_lines
),
words AS (
  SELECT word, bool_or(polarity = 'positive') AS is_pos, bool_or(polarity = 'negative') AS is_neg
  FROM lex WHERE word <> '' AND NOT starts_with(word, ';') GROUP BY word
),
msgs AS (
  SELECT row_number() OVER () AS rid, CAST(floor(epoch(arrived_at) / 3600) AS BIGINT) AS iv,
         json_extract_string(value, '$.text') AS text
  FROM post_feed
  WHERE CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
             THEN coalesce(json_type(value, '$.text') = 'VARCHAR', false) ELSE false END
),
t AS (
  SELECT rid, iv, text,
         CASE WHEN text = '' THEN ['']
              WHEN regexp_replace(text, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END
         AS toks
  FROM msgs
),
u AS (SELECT rid, unnest(toks) AS tok FROM t),
m AS (SELECT u.rid, count(*) FILTER (WHERE w.is_pos) AS pos, count(*) FILTER (WHERE w.is_neg) AS neg
      FROM u JOIN words w ON u.tok = w.word GROUP BY u.rid),
s AS (SELECT t.rid, t.iv, t.text, coalesce(m.pos, 0) AS pos, coalesce(m.neg, 0) AS neg, len(t.toks) AS n
      FROM t LEFT JOIN m USING (rid)),
tagged AS (SELECT iv, unnest(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS tag,
                  pos, neg, n FROM s),
x AS (SELECT tag, iv, CASE WHEN sum(n) <> 0 THEN sum(pos - neg) / sum(n) ELSE 0 END AS x
      FROM tagged GROUP BY 1, 2),
last AS (SELECT max(iv) AS T FROM msgs)
SELECT tag, sum(x * pow(0.9, T - iv + 1)) AS score FROM x, last GROUP BY tag
"""

# Newest delivery of every post that no notice deletes.
STREAM_CURRENT_POSTS_SQL = f"""
WITH p AS (
  SELECT json_extract_string(value, '$.id_str') AS id_str, msg_id, arrived_at, json_extract_string(value, '$.text') AS text
  FROM post_feed WHERE {_POST_MSG} AND json_type(value, '$.id_str') = 'VARCHAR'
),
d AS (SELECT json_extract_string(value, '$.delete.status.id_str') AS id_str FROM post_feed
      WHERE CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value, '$.delete.status.id_str') = 'VARCHAR' ELSE false END)
SELECT id_str, arg_max(msg_id, (arrived_at, msg_id)) AS msg_id, max(arrived_at) AS arrived_at,
       arg_max(text, (arrived_at, msg_id)) AS text, count(*) AS deliveries
FROM p WHERE id_str <> '' AND id_str NOT IN (SELECT id_str FROM d) GROUP BY id_str
"""

# Each reply with the post it answers, first deliveries on both sides.
STREAM_REPLY_PAIRS_SQL = f"""
WITH m AS (
  SELECT json_extract_string(value, '$.id_str') AS id, msg_id, arrived_at, json_extract_string(value, '$.text') AS text,
         CASE WHEN json_type(value, '$.in_reply_to_status_id_str') = 'VARCHAR'
              THEN json_extract_string(value, '$.in_reply_to_status_id_str') END AS target
  FROM post_feed WHERE {_POST_MSG} AND json_type(value, '$.id_str') = 'VARCHAR'
),
p AS (SELECT * FROM m WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, msg_id) = 1)
SELECT r.id AS reply_id, t.id AS post_id, r.text AS reply_text, t.text AS post_text,
       greatest(r.arrived_at, t.arrived_at) AS complete_at
FROM p r JOIN p t ON r.target = t.id
"""


def _feed_stream(spark: SparkSession, base_dir: str):
    accept_repeated_keys(spark)
    return read_stream(spark, f"{base_dir}/post_feed.parquet", FEED)


def _posts_stream(spark: SparkSession, base_dir: str):
    return read_stream(spark, f"{base_dir}/posts.parquet", POST)


def _lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon_lines")


def relay(stream: DataFrame, sink: str, checkpoint: str, start: str = "earliest") -> None:
    """Copy every message unchanged to ``sink``, exactly once across restarts.

    ``start='latest'`` relays only messages that arrive after the job first
    started; that start instant is kept beside the checkpoint so a restart
    keeps it.
    """
    if start == "latest":
        spark = stream.sparkSession
        marker = checkpoint.rstrip("/") + "_start"
        try:
            started = spark.read.parquet(marker).first()["started"]
        except AnalysisException as error:
            if not is_missing(error):
                raise
            spark.range(1).select(F.current_timestamp().alias("started")).write.mode("errorifexists").parquet(marker)
            started = spark.read.parquet(marker).first()["started"]
        stream = stream.filter(F.col("arrived_at") >= F.lit(started))
    elif start != "earliest":
        raise ValueError(f"unknown start position {start!r}")
    run_to_files(stream, sink, checkpoint)


def stream_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw feed message relayed unchanged from the earliest offset."""
    folder = run_folder(spark, "stream_relay")
    relay(_feed_stream(spark, base_dir), f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.schema(FEED).parquet(f"{folder}/sink")


def stream_parse_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of each post message of the stream; other messages dropped."""
    folder = run_folder(spark, "stream_parse_text")
    run_to_files(ops.parse_text(_feed_stream(spark, base_dir)), f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.schema("msg_id bigint, text string").parquet(f"{folder}/sink")


def stream_echo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of each post arriving on the posts stream."""
    folder = run_folder(spark, "stream_echo")
    run_to_files(_posts_stream(spark, base_dir).select("id_str", "text"), f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.schema("id_str string, text string").parquet(f"{folder}/sink")


def stream_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author of each post arriving on the posts stream, without deduplication."""
    folder = run_folder(spark, "stream_users")
    authors = _posts_stream(spark, base_dir).select(
        F.col("user.id").alias("user_id"), F.col("user.name").alias("name")
    )
    run_to_files(authors, f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.schema("user_id bigint, name string").parquet(f"{folder}/sink")


# Statement run on each micro-batch; {batch} names the batch's view.
DEFAULT_BATCH_SQL = (
    "SELECT lower(get_json_object(value, '$.lang')) AS lang, count(*) AS messages, "
    "min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival "
    "FROM {batch} WHERE value IS NOT NULL GROUP BY 1"
)


def run_sql_per_batch(stream: DataFrame, sql: str, sink: str, checkpoint: str) -> None:
    """Run ``sql`` (with ``{batch}`` for the micro-batch view) on every micro-batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        view = f"batch_{uuid.uuid4().hex}"
        batch.createOrReplaceTempView(view)
        write_batch(batch.sparkSession.sql(sql.format(batch=view)), sink, batch_id)
        batch.sparkSession.catalog.dropTempView(view)

    run_batches(stream, each, checkpoint)


def stream_sql(spark: SparkSession, base_dir: str, sql: str = DEFAULT_BATCH_SQL) -> DataFrame:
    """A user SQL statement run over each micro-batch of the feed; rows of every batch."""
    folder = run_folder(spark, "stream_sql")
    run_sql_per_batch(_feed_stream(spark, base_dir), sql, f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/sink")


def stream_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per five-second arrival window; late posts still count."""
    folder = run_folder(spark, "stream_window_count")

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(ops.window_counts(ops.parse_text(batch, "arrived_at")), f"{folder}/partials", batch_id)

    run_batches(_feed_stream(spark, base_dir), each, f"{folder}/checkpoint")
    schema = T._parse_datatype_string("window_start timestamp, cnt bigint")
    return ops.merge_window_counts(read_batches(spark, f"{folder}/partials", schema))


def _scoring_batches(spark: SparkSession, base_dir: str, folder: str, english_only: bool = False,
                     outputs: tuple[str, ...] = ("stats",)):
    """A ``foreachBatch`` function writing scored posts and/or window statistics.

    ``outputs`` names what each batch writes: ``scored`` (one row per post)
    and ``stats`` (one partial row per window).

    The word lists are loaded (and checked) before the stream starts; each
    batch reloads them, so lines added to the lists while the stream runs
    apply to messages arriving at or after their ``added_at``.
    """
    sentiment.WordLists.from_lines(_lexicon(spark, base_dir))
    profiles = None
    if english_only:
        profiles = stored(lang_ops.train_profiles(read_table(spark, base_dir, "lang_samples")),
                          f"{folder}/profiles")

    def each(batch: DataFrame, batch_id: int) -> None:
        lists = sentiment.WordLists.from_lines(_lexicon(spark, base_dir))
        posts = ops.parse_text(batch, "arrived_at")
        if profiles is not None:
            posts = english(posts, profiles)
        scored = ops.score_at_arrival(posts, lists)
        if "scored" in outputs:
            write_batch(scored, f"{folder}/scored", batch_id)
        if "stats" in outputs:
            write_batch(ops.window_stats(scored), f"{folder}/stats", batch_id)

    return each


def stream_score_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post of the stream scored against the word lists in force at its arrival."""
    folder = run_folder(spark, "stream_score_sentiment")
    run_batches(_feed_stream(spark, base_dir), _scoring_batches(spark, base_dir, folder, outputs=("scored",)),
                f"{folder}/checkpoint")
    schema = T._parse_datatype_string("msg_id bigint, arrived_at timestamp, pos int, neg int, n_words int")
    return read_batches(spark, f"{folder}/scored", schema).select("msg_id", "pos", "neg", "n_words")


def stream_sentiment_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per five-second window: posts, leaning positive or negative, largest counts."""
    folder = run_folder(spark, "stream_sentiment_stats")
    run_batches(_feed_stream(spark, base_dir), _scoring_batches(spark, base_dir, folder), f"{folder}/checkpoint")
    schema = T._parse_datatype_string(ops.STATS_PARTIAL_SCHEMA)
    return ops.merge_window_stats(read_batches(spark, f"{folder}/stats", schema))


def lifetime_sentiment(spark: SparkSession, feed: DataFrame, base_dir: str, folder: str) -> DataFrame:
    """Window statistics with all-time maxima, which stream state carries from day to day.

    A first query writes per-batch window statistics; a second one folds them
    into the largest counts of each day. Both resume from their checkpoints.
    """
    run_batches(feed, _scoring_batches(spark, base_dir, folder), f"{folder}/checkpoint")
    stats_schema = T._parse_datatype_string(ops.STATS_PARTIAL_SCHEMA)
    merged = ops.merge_window_stats(read_batches(spark, f"{folder}/stats", stats_schema))
    days_schema = T._parse_datatype_string(ops.DAY_MAXIMA_SCHEMA)
    if merged.isEmpty():
        return ops.with_lifetime_maxima(merged, spark.createDataFrame([], days_schema))
    rows = spark.readStream.schema(stats_schema.add("batch_id", "long")).parquet(f"{folder}/stats")
    run_to_files(ops.day_maxima_stream(rows.drop("batch_id")), f"{folder}/days", f"{folder}/days_checkpoint")
    return ops.with_lifetime_maxima(merged, spark.read.schema(days_schema).parquet(f"{folder}/days"))


def stream_lifetime_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window sentiment statistics with all-time maxima that survive restarts."""
    folder = run_folder(spark, "stream_lifetime_sentiment")
    return lifetime_sentiment(spark, _feed_stream(spark, base_dir), base_dir, folder)


def hashtag_trend(spark: SparkSession, feed: DataFrame, lexicon: DataFrame, folder: str) -> DataFrame:
    """Decaying hourly hashtag sentiment, the score of each tag kept in stream state.

    A first query writes each batch's ``(hour, tag, net, words)`` sums. A second
    one adds them to the state of their tags and updates a table of scores. Both
    resume from their checkpoints under ``folder``.
    """
    lists = sentiment.WordLists.from_lines(lexicon)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(ops.trend_partials(ops.parse_text(batch, "arrived_at"), lists), f"{folder}/partials", batch_id)

    run_batches(feed, each, f"{folder}/checkpoint")
    schema = T._parse_datatype_string(ops.TREND_PARTIAL_SCHEMA)
    trend = KeyedTable(spark, f"{folder}/trend", "tag", ops.TREND_SCHEMA)
    if not read_batches(spark, f"{folder}/partials", schema).isEmpty():
        sums = spark.readStream.schema(schema.add("batch_id", "long")).parquet(f"{folder}/partials").drop("batch_id")
        run_batches(ops.trend_stream(sums), lambda b, i: trend.update(b, i, ops.newest_trend), f"{folder}/trend_checkpoint", "update")
    return ops.trend_report(trend.read())


def stream_hashtag_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decaying hourly sentiment score per hashtag of the feed."""
    folder = run_folder(spark, "stream_hashtag_trend")
    return hashtag_trend(spark, _feed_stream(spark, base_dir), _lexicon(spark, base_dir), folder)


def current_posts(spark: SparkSession, feed: DataFrame, folder: str) -> DataFrame:
    """Keep the table of current posts under ``folder`` up to date from ``feed``, and return it.

    Every batch updates the rows of its ids: the newest delivery stays, and a
    deleted post's text goes from the table for good. A stopped job resumes from
    its checkpoint; the table is the same in whatever order messages are read.
    """
    table = KeyedTable(spark, f"{folder}/posts", "id_str", ops.CURRENT_POSTS_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        table.update(ops.merge_current_posts(ops.post_changes(batch)), batch_id, ops.merge_current_posts)

    run_batches(feed, each, f"{folder}/checkpoint")
    return table.read().filter(~F.col("deleted")).select("id_str", "newest.msg_id", "newest.arrived_at", "newest.text", "deliveries")


def stream_current_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest delivery of each post on the feed, deleted posts taken out."""
    return current_posts(spark, _feed_stream(spark, base_dir), run_folder(spark, "stream_current_posts"))


def reply_pairs(spark: SparkSession, feed: DataFrame, folder: str) -> DataFrame:
    """Write replies with the posts they answer under ``folder`` as soon as both are there, and return the pairs so far."""
    run_to_files(ops.reply_pairs_stream(feed), f"{folder}/pairs", f"{folder}/checkpoint")
    return ops.first_reply_pairs(spark.read.schema(ops.REPLY_PAIRS_SCHEMA).parquet(f"{folder}/pairs"))


def stream_reply_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reply on the feed with the post it answers."""
    return reply_pairs(spark, _feed_stream(spark, base_dir), run_folder(spark, "stream_reply_pairs"))


def english(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Posts whose text is identified as English, lower-cased: ``msg_id, ..., text``."""
    keep = [c for c in posts.columns if c != "text"]
    labelled = lang_ops.detect_language(posts, profiles, *keep)
    return labelled.filter(F.col("detected") == "en").select(*keep, F.lower("text").alias("text"))


def stream_clean_english(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post texts of the stream identified as English, lower-cased."""
    folder = run_folder(spark, "stream_clean_english")
    profiles = stored(lang_ops.train_profiles(read_table(spark, base_dir, "lang_samples")), f"{folder}/profiles")

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(english(ops.parse_text(batch), profiles), f"{folder}/sink", batch_id)

    run_batches(_feed_stream(spark, base_dir), each, f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/sink", T._parse_datatype_string("msg_id bigint, text string"))


def stream_english_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole chain: parse, keep English, score, and report per-window statistics."""
    folder = run_folder(spark, "stream_english_sentiment")
    run_batches(_feed_stream(spark, base_dir), _scoring_batches(spark, base_dir, folder, english_only=True),
                f"{folder}/checkpoint")
    schema = T._parse_datatype_string(ops.STATS_PARTIAL_SCHEMA)
    return ops.merge_window_stats(read_batches(spark, f"{folder}/stats", schema))


def stream_top_hashtags_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hour's frequent hashtags from bounded per-batch summaries."""
    folder = run_folder(spark, "stream_top_hashtags_approx")

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(ops.hourly_tag_partials(ops.parse_text(batch, "arrived_at")), f"{folder}/partials", batch_id)

    run_batches(_feed_stream(spark, base_dir), each, f"{folder}/checkpoint")
    schema = T._parse_datatype_string("window_start timestamp, tag string, cnt bigint, total bigint")
    return ops.frequent_tags(read_batches(spark, f"{folder}/partials", schema))


INCREMENTAL_COLUMNS = ["msg_id", "partition_key", *entities.TWEET_COLUMNS]


def partition_key_of(arrived_at: str = "arrived_at"):
    """Start of the five-minute arrival interval minus one day, as ``yyyyMMddHHmm``."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(arrived_at)) / 300) * 300 - 86400)
    return utc_minute_key(start)


def ingest_feed_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch of feed posts into the partitioned warehouse folders."""
    v = parsed_json("value")
    posts = batch.select("msg_id", "arrived_at", v.alias("_v")).filter(is_post(F.col("_v")))
    keyed = posts.select("msg_id", partition_key_of().alias("partition_key"), *post_fields(F.col("_v")),
                         F.col("_v"))
    copy = run_folder(batch.sparkSession, "ingest-batch")
    keyed = stored(keyed, copy)
    write_batch(keyed.select(*INCREMENTAL_COLUMNS), f"{root}/tweets", batch_id, ["partition_key"])
    places = keyed.select(
        "partition_key",
        *[F.try_variant_get("_v", f"$.place.{f}", "string").alias(n)
          for f, n in zip(["id", "country_code", "country", "name", "full_name", "place_type"],
                          entities.PLACE_COLUMNS)],
    ).filter(F.col("country_code").isNotNull() & (F.col("country_code") != "")).distinct()
    write_batch(_not_written(places, f"{root}/places", batch_id), f"{root}/places", batch_id, ["partition_key"])
    users = keyed.select("partition_key", *user_fields(F.col("_v"))).distinct()
    write_batch(_not_written(users, f"{root}/users", batch_id), f"{root}/users", batch_id, ["partition_key"])
    all_users = read_batches(batch.sparkSession, f"{root}/users", users.schema)
    (
        entities.unique_users(all_users)
        .write.mode("overwrite")
        .parquet(f"{root}/unique_users")
    )
    remove_folder(batch.sparkSession, copy)


def _not_written(rows: DataFrame, sink: str, batch_id: int) -> DataFrame:
    """``rows`` that no other batch has written to ``sink`` under the same partition key."""
    schema = T.StructType([*rows.schema, T.StructField("batch_id", T.LongType())])
    try:
        written = rows.sparkSession.read.schema(schema).parquet(sink).filter(F.col("batch_id") != batch_id)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return rows
    keys = rows.select("partition_key").distinct()
    return rows.subtract(written.join(keys, "partition_key", "left_semi").select(*rows.columns))


def user_fields(v):
    """The ten flat user columns read from a parsed feed post."""

    def s(path):
        return F.try_variant_get(v, path, "string")

    def n(path):
        return F.try_variant_get(v, path, "bigint")

    return [
        parse_post_time(s("$.user.created_at")).alias("created_at"),
        s("$.user.id_str").alias("user_id"),
        s("$.user.location").alias("location"),
        s("$.user.name").alias("name"),
        s("$.user.description").alias("description"),
        n("$.user.followers_count").alias("followers_count"),
        n("$.user.friends_count").alias("friends_count"),
        n("$.user.favourites_count").alias("favourites_count"),
        s("$.user.screen_name").alias("screen_name"),
        n("$.user.listed_count").alias("listed_count"),
    ]


def ingest_incremental_into(feed_stream: DataFrame, root: str) -> DataFrame:
    """Ingest newly arrived feed messages under ``root``; resumes from its checkpoint."""
    spark = feed_stream.sparkSession
    run_batches(feed_stream, lambda b, i: ingest_feed_batch(b, i, root), f"{root}/_checkpoint")
    schema = T.StructType(
        [T.StructField("msg_id", T.LongType()), T.StructField("created_at", T.TimestampType())]
        + [T.StructField(c, T.StringType()) for c in ["tweet_id_str", "text", "in_reply_to"]]
        + [T.StructField("is_retweeted", T.BooleanType())]
        + [T.StructField(c, T.StringType()) for c in ["user_id", "place_id"]]
        + [T.StructField("partition_key", T.LongType()), T.StructField("batch_id", T.LongType())]
    )
    try:
        tweets = spark.read.schema(schema).parquet(f"{root}/tweets")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        tweets = spark.createDataFrame([], schema)
    return tweets.select(*INCREMENTAL_COLUMNS)


def ingest_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed posts ingested into partitioned tweets, places and users folders."""
    folder = run_folder(spark, "ingest_incremental")
    return ingest_incremental_into(_feed_stream(spark, base_dir), folder)
