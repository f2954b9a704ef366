"""Readers for the stored input tables and the nested post schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HASHTAG = T.StructType([T.StructField("text", T.StringType())])

PLACE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("place_type", T.StringType()),
    ]
)

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("favourites_count", T.LongType()),
        T.StructField("listed_count", T.LongType()),
    ]
)

# The post fields the jobs read, as the platform delivers them.
POST = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweeted", T.BooleanType()),
        T.StructField("in_reply_to_status_id_str", T.StringType()),
        T.StructField("in_reply_to_user_id_str", T.StringType()),
        T.StructField(
            "entities",
            T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG))]),
        ),
        T.StructField("place", PLACE),
        T.StructField("user", USER),
    ]
)

# One raw message of the streaming source.
FEED = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posts")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let messages repeat a key of an object, as JSON allows; its last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    accept_repeated_keys(spark)
    return read_table(spark, base_dir, "post_feed")


def read_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """Read posts stored as JSON lines with the declared nested schema."""
    return spark.read.schema(POST).json(path)
