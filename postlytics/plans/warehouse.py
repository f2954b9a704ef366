"""Warehouse jobs: flat tables, partitions and storage-format round trips."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.operators import entities
from postlytics.operators import warehouse as ops
from postlytics.session import run_database, run_folder, stored
from postlytics.sources import files
from postlytics.sources.tables import read_posts, read_posts_json

# Partition key of the batch loads and appends.
BATCH_KEY = 202611011700

_TS = "try_strptime({c}, '%a %b %d %H:%M:%S %z %Y')"
_TWEETS = f"""
SELECT {_TS.format(c='created_at')} AS created_at, id_str AS tweet_id_str, text,
       in_reply_to_status_id_str AS in_reply_to, retweeted AS is_retweeted,
       "user".id_str AS user_id, place.id AS place_id
FROM posts"""
_USERS = f"""
SELECT DISTINCT {_TS.format(c='"user".created_at')} AS created_at, "user".id_str AS user_id,
       "user".location AS location, "user".name AS name, "user".description AS description,
       "user".followers_count AS followers_count, "user".friends_count AS friends_count,
       "user".favourites_count AS favourites_count, "user".screen_name AS screen_name,
       "user".listed_count AS listed_count
FROM posts"""
_PLACES = """
SELECT DISTINCT place.id AS place_id, place.country_code AS country_code, place.country AS country,
       place.name AS name, place.full_name AS full_name, place.place_type AS place_type
FROM posts WHERE place.country_code IS NOT NULL AND place.country_code <> ''"""

# Seven flat typed columns per post, every row kept.
EXTRACT_TWEETS_SQL = _TWEETS
# Distinct places with a non-empty country code.
EXTRACT_PLACES_SQL = _PLACES
# Distinct author snapshots over ten columns.
EXTRACT_USERS_SQL = _USERS
# Distinct (user_id, name, description, screen_name).
UNIQUE_USERS_SQL = f"SELECT DISTINCT user_id, name, description, screen_name FROM ({_USERS})"
# Snapshots with the UTC date of account creation.
USERS_BY_SIGNUP_DATE_SQL = f"""
SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_at_date FROM ({_USERS})"""
# Every tweet row twice, in partition 202611011700.
APPEND_PARTITION_SQL = f"""
SELECT CAST(202611011700 AS BIGINT) AS partition_key, t.* FROM ({_TWEETS}) t, range(2)"""
# Rows per table after one load of all posts.
INGEST_BATCH_SQL = f"""
SELECT 'tweets' AS table_name, count(*) AS rows FROM ({_TWEETS})
UNION ALL SELECT 'places', count(*) FROM ({_PLACES})
UNION ALL SELECT 'users', count(*) FROM ({_USERS})
UNION ALL SELECT 'unique_users', count(*) FROM
  (SELECT DISTINCT user_id, name, description, screen_name FROM ({_USERS}))"""
# Tweets read back from delimited text equal the extracted tweets.
DELIMITED_ROUND_TRIP_SQL = _TWEETS
# Version-1 rows (before 2026-11-15 UTC) get the default, the rest 'v2'.
READ_AVRO_EVOLVED_SQL = f"""
SELECT t.*, CASE WHEN created_at < TIMESTAMPTZ '2026-11-15 00:00:00+00' THEN 'wow!' ELSE 'v2' END
       AS new_feature
FROM ({_TWEETS}) t"""
# The unique users read back from SequenceFile storage.
SEQUENCEFILE_TABLE_SQL = UNIQUE_USERS_SQL


def extract_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven flat typed columns per post."""
    return entities.extract_tweets(read_posts(spark, base_dir))


def extract_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tagged places with a country code."""
    return entities.extract_places(read_posts(spark, base_dir))


def extract_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct author snapshots."""
    return entities.extract_users(read_posts(spark, base_dir))


def unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct user identities, replacing the unique_users table."""
    db = run_database(spark, "warehouse")
    spark.sql(f"CREATE TABLE {db}.unique_users ({ops.UNIQUE_USERS_DDL}) USING parquet")
    users = entities.extract_users(read_posts(spark, base_dir))
    ops.overwrite_table(entities.unique_users(users), f"{db}.unique_users")
    return spark.table(f"{db}.unique_users")


def users_by_signup_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """User snapshots written into a table partitioned by account creation date."""
    db = run_database(spark, "warehouse")
    users = entities.extract_users(read_posts(spark, base_dir))
    return ops.users_by_signup_date(users, f"{db}.partitioned_user")


def append_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat tweets appended twice to one partition of an empty table."""
    db = run_database(spark, "warehouse")
    ops.ensure_tables(spark, db)
    folder = run_folder(spark, "append_batch")
    tweets = stored(entities.extract_tweets(read_posts(spark, base_dir)), folder)
    ops.append_partition(tweets, f"{db}.tweets", BATCH_KEY)
    ops.append_partition(tweets, f"{db}.tweets", BATCH_KEY)
    t = spark.table(f"{db}.tweets").filter(F.col("partition_key") == BATCH_KEY)
    return t.select("partition_key", *entities.TWEET_COLUMNS)


def ingest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """One batch loaded into partition 202611011700 of fresh tables."""
    return ops.ingest_batch(read_posts(spark, base_dir), run_database(spark, "warehouse"), BATCH_KEY)


def ingest_json_files(spark: SparkSession, path: str, db: str, key: int) -> DataFrame:
    """Posts collected as JSON lines, parsed once and loaded into partition ``key`` of ``db``."""
    batch = stored(read_posts_json(spark, path), run_folder(spark, "ingest_json"))
    return ops.ingest_batch(batch, db, key)


def delimited_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweets, places and users through Ctrl-A text and external tables.

    Places and users read back are checked against their sources by row
    count and an order-free row-hash sum; the tweets read back are returned.
    """
    posts = read_posts(spark, base_dir)
    folder = run_folder(spark, "delimited")
    db = run_database(spark, "delimited")
    sources = {
        "tweets": stored(entities.extract_tweets(posts), f"{folder}/src_tweets"),
        "places": stored(entities.extract_places(posts), f"{folder}/src_places"),
        "users": stored(entities.extract_users(posts), f"{folder}/src_users"),
    }
    back = {}
    for name, df in sources.items():
        files.write_delimited(df, f"{folder}/{name}")
        back[name] = files.external_table(spark, f"{db}.{name}", df.schema, f"{folder}/{name}")
    for name in ("places", "users"):
        if ops.multiset_digest(back[name]) != ops.multiset_digest(sources[name]):
            raise AssertionError(f"{name} read back from delimited text differs from its source")
    return back["tweets"]


def _avro_field(name: str, avro_type) -> dict:
    return {"name": name, "type": ["null", avro_type], "default": None}


def tweet_avro_schema(version: int) -> str:
    """Avro schema of flat tweets: version 1, or version 2 with ``new_feature``."""
    ts = {"type": "long", "logicalType": "timestamp-micros"}
    fields = [
        _avro_field("created_at", ts),
        _avro_field("tweet_id_str", "string"),
        _avro_field("text", "string"),
        _avro_field("in_reply_to", "string"),
        _avro_field("is_retweeted", "boolean"),
        _avro_field("user_id", "string"),
        _avro_field("place_id", "string"),
    ]
    if version >= 2:
        fields.append({"name": "new_feature", "type": "string", "default": "wow!"})
    return json.dumps({"type": "record", "name": "tweets_avro", "namespace": "postlytics", "fields": fields})


def read_avro_evolved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweets written under schema versions 1 and 2, read together with version 2."""
    folder = run_folder(spark, "avro_evolved")
    tweets = stored(entities.extract_tweets(read_posts(spark, base_dir)), f"{folder}/tweets")
    cut = F.lit("2026-11-15 00:00:00+00:00").cast("timestamp")
    old = F.coalesce(F.col("created_at") < cut, F.lit(False))
    files.write_avro(tweets.filter(old), f"{folder}/v1", schema_json=tweet_avro_schema(1))
    files.write_avro(
        tweets.filter(~old).withColumn("new_feature", F.lit("v2")),
        f"{folder}/v2",
        schema_json=tweet_avro_schema(2),
    )
    return files.read_avro(spark, [f"{folder}/v1", f"{folder}/v2"], schema_json=tweet_avro_schema(2))


def sequencefile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique users kept as SequenceFile storage and read back.

    With Hive support the rows go to a ``STORED AS SEQUENCEFILE`` catalog
    table; without it they are written with Spark's SequenceFile writer and
    exposed to SQL as a view.
    """
    users = entities.unique_users(entities.extract_users(read_posts(spark, base_dir)))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in entities.UNIQUE_USER_COLUMNS])
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
        db = run_database(spark, "seqfile")
        spark.sql(f"CREATE TABLE {db}.unique_users ({ops.UNIQUE_USERS_DDL}) STORED AS SEQUENCEFILE")
        ops.overwrite_table(users, f"{db}.unique_users")
        return spark.table(f"{db}.unique_users")
    folder = run_folder(spark, "seqfile")
    files.write_sequencefile(users, folder)
    back = files.read_sequencefile(spark, folder, schema)
    back.createOrReplaceTempView(f"unique_users_seq_{folder.rsplit('-', 1)[-1]}")
    return back
