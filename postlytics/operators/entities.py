"""Flattening raw nested posts into the flat tweets, places and users tables.

These are narrow projections over the post struct; only the distinct place and
user lists shuffle, and Spark pre-aggregates them per partition first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.time import parse_post_time

TWEET_COLUMNS = [
    "created_at",
    "tweet_id_str",
    "text",
    "in_reply_to",
    "is_retweeted",
    "user_id",
    "place_id",
]
PLACE_COLUMNS = ["place_id", "country_code", "country", "name", "full_name", "place_type"]
USER_COLUMNS = [
    "created_at",
    "user_id",
    "location",
    "name",
    "description",
    "followers_count",
    "friends_count",
    "favourites_count",
    "screen_name",
    "listed_count",
]
UNIQUE_USER_COLUMNS = ["user_id", "name", "description", "screen_name"]


def select_nested(posts: DataFrame, *paths: str) -> DataFrame:
    """Project nested fields by dotted path, e.g. ``'text', 'user.id'``."""
    return posts.select(*[F.col(p).alias(p.replace(".", "_")) for p in paths])


def filter_language(posts: DataFrame, lang: str) -> DataFrame:
    """Posts whose declared language is exactly ``lang``."""
    return posts.filter(F.col("lang") == lang)


def extract_tweets(posts: DataFrame) -> DataFrame:
    """Seven flat, typed columns per post; every row kept."""
    return posts.select(
        parse_post_time("created_at").alias("created_at"),
        F.col("id_str").alias("tweet_id_str"),
        F.col("text"),
        F.col("in_reply_to_status_id_str").alias("in_reply_to"),
        F.col("retweeted").alias("is_retweeted"),
        F.col("user.id_str").alias("user_id"),
        F.col("place.id").alias("place_id"),
    )


def extract_places(posts: DataFrame) -> DataFrame:
    """Distinct tagged places that have a non-empty country code."""
    return (
        posts.select(
            F.col("place.id").alias("place_id"),
            F.col("place.country_code").alias("country_code"),
            F.col("place.country").alias("country"),
            F.col("place.name").alias("name"),
            F.col("place.full_name").alias("full_name"),
            F.col("place.place_type").alias("place_type"),
        )
        .filter(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
        .distinct()
    )


def user_snapshots(posts: DataFrame) -> DataFrame:
    """The ten flat user columns of every post, duplicates kept."""
    return posts.select(
        parse_post_time("user.created_at").alias("created_at"),
        F.col("user.id_str").alias("user_id"),
        F.col("user.location").alias("location"),
        F.col("user.name").alias("name"),
        F.col("user.description").alias("description"),
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.friends_count").alias("friends_count"),
        F.col("user.favourites_count").alias("favourites_count"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.listed_count").alias("listed_count"),
    )


def extract_users(posts: DataFrame) -> DataFrame:
    """Distinct author snapshots over all ten user columns."""
    return user_snapshots(posts).distinct()


def unique_users(users: DataFrame) -> DataFrame:
    """Distinct ``(user_id, name, description, screen_name)`` identities."""
    return users.select(*UNIQUE_USER_COLUMNS).distinct()
