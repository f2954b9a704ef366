"""Feed jobs: parsing with quarantine, first records, collector capture, inferred JSON."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import feed as ops
from postlytics.operators.sampling import sample_exact
from postlytics.session import run_folder
from postlytics.sources.feed import distinct_names, parsed_json
from postlytics.sources.tables import read_feed, read_posts

_OBJ = "CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END"
_POST = f"""CASE WHEN {_OBJ} THEN coalesce(json_type(value, '$.text') = 'VARCHAR', false) ELSE false END"""

# Each message parsed or rejected, with its raw value when rejected.
PARSE_JSON_RECORDS_SQL = f"""
WITH c AS (SELECT msg_id, value, {_POST} AS ok FROM post_feed)
SELECT msg_id, CASE WHEN ok THEN 'parsed' ELSE 'rejected' END AS status,
       CASE WHEN ok AND json_type(value, '$.id_str') = 'VARCHAR'
            THEN json_extract_string(value, '$.id_str') END AS id_str,
       CASE WHEN ok THEN json_extract_string(value, '$.text') END AS text,
       CASE WHEN NOT ok THEN value END AS raw
FROM c"""

# The first ten JSON objects in arrival order.
HEAD_RECORDS_SQL = f"""
SELECT msg_id, arrived_at, value FROM post_feed WHERE {_OBJ}
ORDER BY arrived_at, feed_partition, msg_offset LIMIT 10"""

# The first 1000 objects with a text key, text right-trimmed of ASCII whitespace.
CAPTURE_POSTS_SQL = f"""
WITH k AS (
  SELECT msg_id, value, arrived_at, feed_partition, msg_offset FROM post_feed
  WHERE CASE WHEN {_OBJ} THEN json_exists(value, '$.text') ELSE false END
  ORDER BY arrived_at, feed_partition, msg_offset LIMIT 1000
)
SELECT msg_id, CASE WHEN json_type(value, '$.text') = 'VARCHAR'
                    THEN rtrim(json_extract_string(value, '$.text'),
                               ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS text
FROM k"""

# Messages by kind, repeated deliveries and the median delay of each hour.
FEED_QUALITY_SQL = f"""
WITH k AS (
  SELECT msg_id, arrived_at, date_trunc('hour', arrived_at) AS hour, value,
         CASE WHEN {_POST} THEN 'post' WHEN NOT {_OBJ} THEN 'other' WHEN json_exists(value, '$.delete') THEN 'delete'
              WHEN json_exists(value, '$.limit') THEN 'limit' ELSE 'other' END AS kind
  FROM post_feed
),
p AS (
  SELECT *, CASE WHEN kind = 'post' AND json_type(value, '$.id_str') = 'VARCHAR'
                 THEN json_extract_string(value, '$.id_str') END AS id_str,
         CASE WHEN kind = 'post'
              THEN epoch_us(arrived_at) - epoch_us(try_strptime(json_extract_string(value, '$.created_at'),
                                                                '%a %b %d %H:%M:%S %z %Y')) END AS delay
  FROM k
),
r AS (SELECT *, id_str IS NOT NULL AND row_number() OVER (PARTITION BY id_str ORDER BY arrived_at, msg_id) > 1 AS again FROM p)
SELECT hour, count(*) AS messages, count(*) FILTER (WHERE kind = 'post') AS posts,
       count(*) FILTER (WHERE kind = 'delete') AS deletes, count(*) FILTER (WHERE kind = 'limit') AS limits,
       count(*) FILTER (WHERE kind = 'other') AS other, count(*) FILTER (WHERE again) AS repeats,
       median(delay) / 1e6 AS median_delay
FROM r GROUP BY hour
"""


def parse_json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed message, parsed as a post or set aside with its raw value."""
    return ops.parse_json_records(read_feed(spark, base_dir))


def head_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten JSON records of the feed in arrival order."""
    return ops.head_records(read_feed(spark, base_dir), 10)


def capture_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of the first 1000 feed messages carrying a text field."""
    return ops.capture_posts(read_feed(spark, base_dir), 1000)


def feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed's health for each hour: messages by kind, repeated deliveries and the usual delay."""
    return ops.feed_quality(read_feed(spark, base_dir))


def read_json_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed messages read as JSON with an inferred schema, exposed as a SQL view.

    Values are written once as text and read back with schema inference over
    all of them; messages that are not JSON land in ``_corrupt_record``. A
    message may hold line breaks, so messages are set apart by a mark that is
    new in every run. Of a repeated key, the last value stays; keys that differ
    only in case become columns of their own, numbered from the second on. The
    view is named ``feed_json_<run id>`` and reads a stored table, so queries on
    it parse no JSON.
    """
    folder = run_folder(spark, "feed_json")
    run_id = uuid.uuid4().hex
    mark = f"\n{run_id}\n"
    feed = read_feed(spark, base_dir).filter(F.col("value").isNotNull())
    values = feed.select(F.coalesce(F.to_json(parsed_json("value")), "value").alias("value"))
    values.write.text(f"{folder}/messages", lineSep=mark)
    # Only a session that tells names apart by case reads such keys.
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", True)
    inferred = distinct_names(
        exact.read.json(f"{folder}/messages", mode="PERMISSIVE", lineSep=mark, allowSingleQuotes=False)
    )
    view = f"feed_json_{run_id}"
    if inferred.columns:
        inferred.write.parquet(f"{folder}/table")
        spark.read.parquet(f"{folder}/table").createOrReplaceTempView(view)
    else:  # no message holds a key
        spark.createDataFrame([], inferred.schema).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


# Share of posts kept by the sample and its seed.
SAMPLE_FRACTION = 0.2
SAMPLE_SEED = 17


def sample_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fifth of all posts, exactly ``ceil(0.2 * N)`` rows, the same rows on every run."""
    return sample_exact(read_posts(spark, base_dir), SAMPLE_FRACTION, SAMPLE_SEED)
