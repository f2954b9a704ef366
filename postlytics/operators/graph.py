"""Pseudonymised reply graph, topic edges, adjacency lists and topic quantiles.

The graph has one row per hashtag of each tagged post, joined to the hashtags
of the post it replies to. Most posts reply to nothing; a null key would send
them all to one shuffle partition, so they are dealt by their own id instead
and match nothing. The join runs on the raw ids, which are shorter than their
hashes; hashing happens after it and gives the same matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.hashing import salted_hash
from postlytics.functions.time import parse_post_time

GRAPH_COLUMNS = [
    "dt",
    "tweet_id",
    "reply_to_tweet_id",
    "source",
    "destination",
    "topic",
    "country",
    "topic_replied",
]

# Probabilities of the topic quantile report.
QUANTILE_PROBS = ("0.5", "0.9", "0.95", "0.99")


def pseudonymize(posts: DataFrame, salt: str) -> DataFrame:
    """Posts with user, post and reply ids replaced by salted hashes; nulls kept."""
    return posts.select(
        salted_hash("id_str", salt).alias("tweet_id"),
        salted_hash(F.col("user.id"), salt).alias("source"),
        salted_hash("in_reply_to_status_id_str", salt).alias("reply_to_tweet_id"),
        salted_hash("in_reply_to_user_id_str", salt).alias("destination"),
        parse_post_time("created_at").alias("dt"),
        F.col("lang"),
        F.col("place.country_code").alias("country"),
        F.col("text"),
    )


def _tagged_rows(posts: DataFrame) -> DataFrame:
    return posts.select(
        F.col("created_at"),
        F.col("id_str"),
        F.col("in_reply_to_status_id_str").alias("reply_to"),
        F.col("user.id").alias("user_id"),
        F.col("in_reply_to_user_id_str").alias("reply_user"),
        F.col("place.country_code").alias("country"),
        F.explode(F.col("entities.hashtags.text")).alias("topic"),
    )


def reply_graph(posts: DataFrame, salt: str, drop_null: bool = False) -> DataFrame:
    """One row per hashtag of each tagged post, with each topic of the replied post.

    A reply with ``m`` tags to a post with ``n`` tags gives ``m * n`` rows; a
    row without a match keeps a null ``topic_replied`` unless ``drop_null``.
    """
    rows = _tagged_rows(posts)
    targets = rows.select(F.col("id_str").alias("_target"), F.col("topic").alias("topic_replied"))
    if drop_null:
        graph = rows.join(targets, F.col("reply_to") == F.col("_target")).filter("topic_replied IS NOT NULL")
    else:
        dealt = rows.withColumn("_key", F.coalesce("reply_to", "id_str"))
        replied = (F.col("_key") == F.col("_target")) & F.col("reply_to").isNotNull()
        graph = dealt.join(targets, replied, "left")
    return graph.select(
        parse_post_time("created_at").alias("dt"),
        salted_hash("id_str", salt).alias("tweet_id"),
        salted_hash("reply_to", salt).alias("reply_to_tweet_id"),
        salted_hash("user_id", salt).alias("source"),
        salted_hash("reply_user", salt).alias("destination"),
        F.col("topic"),
        F.col("country"),
        F.col("topic_replied"),
    )


def filter_reply_edges(graph: DataFrame) -> DataFrame:
    """Graph rows that have both a destination and a topic."""
    return graph.filter(F.col("destination").isNotNull() & F.col("topic").isNotNull())


def topic_edges(graph: DataFrame) -> DataFrame:
    """Edge weight per ``(topic, source, destination)``: the number of graph rows."""
    return (
        filter_reply_edges(graph)
        .groupBy("topic", "source", "destination")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Each ``(topic, source)`` with its out-edges sorted by destination."""
    return edges.groupBy("topic", "source").agg(
        F.sort_array(F.collect_list(F.struct("destination", "w"))).alias("edges")
    )


def topic_row_counts(graph: DataFrame) -> DataFrame:
    """Graph rows per ``topic_replied``, the null group included."""
    return graph.groupBy("topic_replied").agg(F.count(F.lit(1)).alias("cnt"))


def exact_quantiles(values: DataFrame, col: str = "cnt", probs=QUANTILE_PROBS) -> DataFrame:
    """Hyndman-Fan type 2 quantiles of an integer column: ``(p, q)``.

    q is the mean of the sorted values at positions ``ceil(N*p)`` and
    ``floor(N*p) + 1``, clamped to ``1..N``, with ``N*p`` in exact decimal.
    Values are first reduced to a histogram of distinct values; k distinct
    positive counts sum to at least k(k+1)/2, so the histogram holds at most
    sqrt(2 * total) rows and its running sum is small enough for one task.
    """
    hist = values.groupBy(col).agg(F.count(F.lit(1)).alias("_f"))
    upto = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    ordered = hist.select(
        col, F.sum("_f").over(upto).alias("_hi"), F.sum("_f").over(Window.partitionBy()).alias("_n")
    )

    def value_at(position):
        clamped = F.least(F.greatest(position, F.lit(1)), F.col("_n"))
        return F.min(F.when(F.col("_hi") >= clamped, F.col(col)))

    found = []
    for p in probs:
        rank = F.col("_n") * F.lit(p).cast("decimal(10,6)")
        q = (value_at(F.ceil(rank)) + value_at(F.floor(rank) + 1)) / 2.0
        found.append(F.struct(F.lit(float(p)).alias("p"), q.cast("double").alias("q")))
    return ordered.agg(F.array(*found).alias("_q")).select(F.inline("_q")).filter("q IS NOT NULL")


def approx_quantiles(
    values: DataFrame, col: str = "cnt", probs=QUANTILE_PROBS, rank_error: float = 0.01
) -> DataFrame:
    """Quantiles within a rank error of ``rank_error * N``, from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so memory does not grow with the number of values; the accuracy is
    set ten times finer than the stated bound.
    """
    accuracy = int(round(10 / rank_error))
    arr = F.percentile_approx(F.col(col), [float(p) for p in probs], accuracy)
    out = values.agg(arr.alias("_q"))
    idx = F.posexplode("_q")
    spark = values.sparkSession
    ps = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "pos int, p double")
    return out.select(idx.alias("pos", "q")).join(ps, "pos").select("p", F.col("q").cast("double"))
