"""User activity: hourly volume, most active users and inactivity sessions.

Sessions need each user's events in time order, but one automated account can
write a large share of all posts, so a window over ``user_id`` alone would put
that share into one task. Sessions are therefore computed in two levels:

1. events are windowed per ``(user_id, time bucket)`` (an hour by default),
   which splits a heavy user into many independent groups;
2. a small table with one row per ``(user_id, bucket)`` carries what crosses
   bucket edges: whether the bucket's first event starts a session (its gap
   to the previous non-empty bucket) and the number of sessions started
   before the bucket.

Both levels are ordinary windows and a join on ``(user_id, bucket)``; the
events are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.time import parse_post_time, utc_hour
from postlytics.operators.ranking import top_counts


def post_events(posts: DataFrame) -> DataFrame:
    """Rows ``(dt, user_id, id_str)`` of posts whose time parses; duplicates kept."""
    return posts.select(
        parse_post_time("created_at").alias("dt"),
        F.col("user.id").alias("user_id"),
        F.col("id_str"),
    ).filter(F.col("dt").isNotNull())


def hourly_counts(posts: DataFrame) -> DataFrame:
    """Posts per UTC hour of day; a null hour counts unparsable times."""
    return posts.groupBy(utc_hour(parse_post_time("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def sessionize(
    events: DataFrame,
    gap_seconds: int = 15 * 60,
    bucket_seconds: int = 3600,
    user_col: str = "user_id",
    time_col: str = "dt",
    order_col: str = "id_str",
) -> DataFrame:
    """Label events with per-user session ordinals, from 1.

    A session starts at a user's first event and wherever the gap to the
    user's previous event is strictly more than ``gap_seconds``.

    Events are shuffled once, by ``(user, bucket)``. Inside a bucket a window
    finds the gaps and counts the sessions that start after the bucket's
    first event. Whether that first event starts a session, and how many
    sessions the user started in earlier buckets, comes from a table of one
    row per ``(user, bucket)``, joined back on the same keys.
    """
    gap = gap_seconds * 1_000_000
    us = F.unix_micros(F.col(time_col))
    ev = events.withColumn("_b", F.floor(us / (bucket_seconds * 1_000_000)))
    # The join below asks for these filters on one side only; stated here, both sides share one shuffle.
    ev = ev.filter(F.col(user_col).isNotNull() & F.col("_b").isNotNull())
    in_bucket = Window.partitionBy(user_col, "_b").orderBy(time_col, order_col)
    prev = F.lag(time_col).over(in_bucket)
    inner_start = F.when(prev.isNotNull() & (us - F.unix_micros(prev) > gap), 1).otherwise(0)
    marked = ev.withColumn("_inner", inner_start).withColumn(
        "_run", F.sum("_inner").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_user = Window.partitionBy(user_col).orderBy("_b")
    buckets = (
        marked.groupBy(user_col, "_b")
        .agg(
            F.min(time_col).alias("_first"),
            F.max(time_col).alias("_last"),
            F.sum("_inner").alias("_inner_n"),
        )
        .withColumn("_prev_last", F.lag("_last").over(per_user))
        .withColumn(
            "_first_start",
            F.when(
                F.col("_prev_last").isNull()
                | (F.unix_micros("_first") - F.unix_micros("_prev_last") > gap),
                1,
            ).otherwise(0),
        )
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_first_start") + F.col("_inner_n")).over(
                    per_user.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(user_col, "_b", (F.col("_offset") + F.col("_first_start")).alias("_base"))
    )
    return (
        marked.join(buckets, [user_col, "_b"])
        .withColumn("session_id", (F.col("_base") + F.col("_run")).cast("int"))
        .drop("_b", "_inner", "_run", "_base")
    )


def session_stats(sessions: DataFrame, user_col: str = "user_id", time_col: str = "dt") -> DataFrame:
    """Per user: events, sessions, largest session and total active seconds."""
    per_session = sessions.groupBy(user_col, "session_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.unix_seconds(F.max(time_col)) - F.unix_seconds(F.min(time_col))).alias("span"),
    )
    return per_session.groupBy(user_col).agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.max("n").cast("bigint").alias("max_session_events"),
        F.sum("span").cast("bigint").alias("active_seconds"),
    )


def top_users(tweets: DataFrame, n: int = 10) -> DataFrame:
    """Most active users by row count: ``(user_id, cnt)``."""
    counts = tweets.groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt"))
    return top_counts(counts, "user_id", n)


def top_users_named(tweets: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Most active ``(user_id, name)`` pairs: each name a user had gets the full count.

    Rows are counted per user before the join, which gives the same counts as
    joining every row to every name but shuffles one row per user.
    """
    per_user = tweets.groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt"))
    names = users.select("user_id", "name").distinct()
    counts = names.join(per_user, "user_id").select("user_id", "name", "cnt")
    return top_counts(counts, ["user_id", "name"], n)
