"""Who talks with whom: conversations that replies tie together, and the replies each author draws."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.time import parse_post_time
from postlytics.operators.components import connected_components
from postlytics.operators.medians import group_medians
from postlytics.session import run_folder, stored


def conversation_threads(posts: DataFrame) -> DataFrame:
    """Each post with its conversation: ``(id_str, thread_id, thread_posts, thread_users)``.

    Replies link posts in either direction over any number of steps, through
    posts that were never collected as well. The smallest id names the
    conversation. Only ids are shuffled, never texts.
    """
    spark = posts.sparkSession
    links = posts.select(F.col("id_str").alias("a"), F.col("in_reply_to_status_id_str").alias("b")).dropna().distinct()
    threads = connected_components(links).select(F.col("node").alias("id_str"), F.col("component").alias("thread_id"))
    authors = posts.select("id_str", F.col("user.id").alias("user_id")).distinct()
    placed = stored(
        authors.join(threads, "id_str", "left").withColumn("thread_id", F.coalesce("thread_id", "id_str")),
        f"{run_folder(spark, 'threads')}/placed",
    )
    ids = placed.select("thread_id", "id_str").distinct()
    sizes = ids.groupBy("thread_id").agg(F.count(F.lit(1)).alias("thread_posts"))
    users = placed.groupBy("thread_id").agg(F.countDistinct("user_id").alias("thread_users"))
    return ids.join(sizes.join(users, "thread_id"), "thread_id").select(
        "id_str", "thread_id", "thread_posts", "thread_users"
    )


def author_engagement(posts: DataFrame) -> DataFrame:
    """Per author: posts, answered posts, answers by others, who answered, and the usual wait for the first answer.

    Rows that share an id are one post, with the smallest usable author, time
    and reply target among them. Answers are counted per post and answering
    author before they meet the post, so a post that draws a large share of all
    replies sends on one row for each person, not for each reply. ``median_wait``
    is in seconds; posts or answers without a time don't count for it.
    """
    one = posts.groupBy("id_str").agg(
        F.min("user.id").alias("user_id"),
        F.min(F.unix_seconds(parse_post_time("created_at"))).alias("at"),
        F.min("in_reply_to_status_id_str").alias("target"),
    ).filter(F.col("user_id").isNotNull())
    one = stored(one, f"{run_folder(posts.sparkSession, 'engagement')}/posts")
    answers = one.filter(F.col("target").isNotNull()).groupBy(F.col("target").alias("id_str"), F.col("user_id").alias("replier")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first")
    )
    met = one.select("id_str", "user_id", "at").join(answers, "id_str").filter("user_id <> replier")
    answered = met.groupBy("user_id", "id_str").agg(
        F.sum("n").alias("n"), (F.min("first") - F.first("at")).alias("wait")
    )
    totals = answered.groupBy("user_id").agg(F.count(F.lit(1)).alias("answered"), F.sum("n").alias("replies"))
    people = met.groupBy("user_id").agg(F.countDistinct("replier").alias("repliers"))
    waits = group_medians(answered, "user_id", "wait", grain=1024)
    authors = one.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    joined = authors.join(totals, "user_id", "left").join(people, "user_id", "left").join(waits, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "user_id",
        "posts",
        *[F.coalesce(c, zero).alias(c) for c in ("answered", "replies", "repliers")],
        F.col("median").alias("median_wait"),
    )
