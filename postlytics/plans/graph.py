"""Reply graph and influence jobs: pseudonymised edges, topic quantiles, PageRank."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.hashing import string_to_int
from postlytics.operators import graph as ops
from postlytics.operators import pagerank
from postlytics.operators.ranking import top_counts, top_per_group
from postlytics.operators.warehouse import digest_when_read, multiset_digest
from postlytics.session import run_database, run_folder, stored
from postlytics.sources import files
from postlytics.sources.tables import read_posts

# Salt of the pseudonymising hash.
SALT = "SALT"

# Avro schema of stored ranks: integer topic and source ids, single-precision rank.
RANK_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "pagerank",
        "fields": [
            {"name": "topic", "type": "int"},
            {"name": "source", "type": "int"},
            {"name": "rank", "type": "float"},
        ],
    }
)

_H = "sha256('SALT' || {x})"
_GRAPH = f"""
rows AS (
  SELECT created_at, id_str, in_reply_to_status_id_str AS reply_to, CAST("user".id AS VARCHAR) AS user_id,
         in_reply_to_user_id_str AS reply_user, place.country_code AS country,
         unnest(entities.hashtags) AS h
  FROM posts
),
g AS (
  SELECT try_strptime(a.created_at, '%a %b %d %H:%M:%S %z %Y') AS dt,
         {_H.format(x='a.id_str')} AS tweet_id, {_H.format(x='a.reply_to')} AS reply_to_tweet_id,
         {_H.format(x='a.user_id')} AS source, {_H.format(x='a.reply_user')} AS destination,
         a.h.text AS topic, a.country, b.h.text AS topic_replied
  FROM rows a LEFT JOIN rows b ON a.reply_to = b.id_str
)"""

# The pseudonymised reply graph.
REPLY_GRAPH_SQL = f"WITH {_GRAPH}\nSELECT * FROM g"
AVRO_ROUND_TRIP_SQL = REPLY_GRAPH_SQL

# Every post with hashed ids.
PSEUDONYMIZE_POSTS_SQL = f"""
SELECT {_H.format(x='id_str')} AS tweet_id, {_H.format(x='CAST("user".id AS VARCHAR)')} AS source,
       {_H.format(x='in_reply_to_status_id_str')} AS reply_to_tweet_id,
       {_H.format(x='in_reply_to_user_id_str')} AS destination,
       try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AS dt, lang,
       place.country_code AS country, text
FROM posts"""

# Ten replied topics with the most graph rows, the null group competing.
TOP_REPLIED_TOPICS_SQL = f"""WITH {_GRAPH}
SELECT topic_replied, count(*) AS cnt FROM g GROUP BY 1
ORDER BY cnt DESC, topic_replied NULLS LAST LIMIT 10"""

# Type-2 quantiles of graph rows per replied topic.
TOPIC_QUANTILES_SQL = f"""WITH {_GRAPH},
c AS (SELECT topic_replied, count(*) AS cnt FROM g GROUP BY 1),
s AS (SELECT cnt, row_number() OVER (ORDER BY cnt) AS pos FROM c),
n AS (SELECT count(*) AS n FROM c),
ps AS (SELECT unnest([0.5, 0.9, 0.95, 0.99]) AS p)
SELECT CAST(p AS DOUBLE) AS p,
       ((SELECT cnt FROM s WHERE pos = least(greatest(ceil(n * p), 1), n))
        + (SELECT cnt FROM s WHERE pos = least(greatest(floor(n * p) + 1, 1), n))) / 2.0 AS q
FROM ps, n"""

# Weighted edges per topic.
TOPIC_EDGES_SQL = f"""WITH {_GRAPH}
SELECT topic, source, destination, CAST(count(*) AS DOUBLE) AS w FROM g
WHERE destination IS NOT NULL AND topic IS NOT NULL GROUP BY 1, 2, 3"""

# Out-edges of each (topic, source), sorted by destination.
ADJACENCY_LISTS_SQL = f"""WITH {_GRAPH},
e AS (SELECT topic, source, destination, CAST(count(*) AS DOUBLE) AS w FROM g
      WHERE destination IS NOT NULL AND topic IS NOT NULL GROUP BY 1, 2, 3)
SELECT topic, source, list({{'destination': destination, 'w': w}} ORDER BY destination, w) AS edges
FROM e GROUP BY 1, 2"""


def _graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.reply_graph(read_posts(spark, base_dir), SALT)


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.topic_edges(_graph(spark, base_dir))


def pseudonymize_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts with salted-hash ids; nulls stay null."""
    return ops.pseudonymize(read_posts(spark, base_dir), SALT)


def reply_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pseudonymised reply graph, stored as Avro files and read back."""
    folder = run_folder(spark, "reply_graph")
    files.write_avro(_graph(spark, base_dir), folder, codec="deflate")
    return files.read_avro(spark, folder)


def avro_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reply graph through compressed Avro, read by embedded schema and as a table."""
    folder = run_folder(spark, "graph_avro")
    graph, written = digest_when_read(stored(_graph(spark, base_dir), f"{folder}/graph"))
    files.write_avro(graph, f"{folder}/avro", codec="snappy")
    by_schema = files.read_avro(spark, f"{folder}/avro")
    db = run_database(spark, "graph")
    as_table = files.avro_table(spark, f"{db}.reply_graph", f"{folder}/avro")
    if multiset_digest(by_schema) != written():
        raise AssertionError("reply graph read from Avro differs from what was written")
    return as_table.select(*ops.GRAPH_COLUMNS)


def top_replied_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten replied topics with the most graph rows, null group included."""
    return top_counts(ops.topic_row_counts(_graph(spark, base_dir)), "topic_replied", 10)


def topic_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact type-2 quantiles of graph rows per replied topic."""
    return ops.exact_quantiles(ops.topic_row_counts(_graph(spark, base_dir)))


def topic_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of graph rows per replied topic within 1% rank error."""
    return ops.approx_quantiles(ops.topic_row_counts(_graph(spark, base_dir)), rank_error=0.01)


def topic_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted reply edges per topic."""
    return _edges(spark, base_dir)


def adjacency_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's weighted out-edges per topic as one sorted list."""
    return ops.adjacency_lists(_edges(spark, base_dir))


def topic_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted PageRank of users within each topic."""
    return pagerank.topic_pagerank(_edges(spark, base_dir))


def topic_top_influencers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten highest-ranked users of each topic, with their position."""
    ranks = pagerank.topic_pagerank(_edges(spark, base_dir))
    return top_per_group(ranks, "topic", "source", 10, score_col="rank", rank_col="position").select(
        "topic", "source", "rank", F.col("position").cast("int")
    )


def influencer_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the reply graph as Avro, rank users per topic from it, store the ranks.

    Ranks are stored as Avro with integer ids (the 32-bit string hash of topic
    and source) and a single-precision rank; the returned rows keep the
    string keys and the double rank.
    """
    folder = run_folder(spark, "influencers")
    files.write_avro(_graph(spark, base_dir), f"{folder}/graph", codec="deflate")
    graph = files.read_avro(spark, f"{folder}/graph")
    ranks = pagerank.topic_pagerank(ops.topic_edges(graph))
    with_ids = ranks.select(
        "topic", "source",
        string_to_int("topic").alias("topic_id"),
        string_to_int("source").alias("source_id"),
        "rank",
    )
    with_ids = stored(with_ids, f"{folder}/ranks")
    files.write_avro(
        with_ids.select(F.col("topic_id").alias("topic"), F.col("source_id").alias("source"),
                        F.col("rank").cast("float").alias("rank")),
        f"{folder}/ranks_avro",
        schema_json=RANK_AVRO_SCHEMA,
    )
    return with_ids
