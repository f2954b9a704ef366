"""Jobs on conversations: threads of replies and how others engage with each author."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import conversations as ops
from postlytics.sources.tables import read_posts

# Replies by others that each author's posts draw, and the usual wait for the first.
AUTHOR_ENGAGEMENT_SQL = """
WITH p AS (
  SELECT id_str, min("user".id) AS author, min(try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS at,
         min(in_reply_to_status_id_str) AS target
  FROM posts GROUP BY id_str HAVING min("user".id) IS NOT NULL
),
m AS (SELECT t.id_str, t.author, r.author AS replier, t.at AS posted, r.at AS answered
      FROM p r JOIN p t ON r.target = t.id_str AND r.author <> t.author),
w AS (SELECT author, id_str, epoch(min(answered)) - epoch(any_value(posted)) AS wait FROM m GROUP BY 1, 2),
n AS (SELECT author, count(*) AS posts FROM p GROUP BY 1),
a AS (SELECT author, count(DISTINCT id_str) AS answered, count(*) AS replies, count(DISTINCT replier) AS repliers FROM m GROUP BY 1),
d AS (SELECT author, median(wait) AS median_wait FROM w GROUP BY 1)
SELECT author AS user_id, posts, coalesce(answered, 0) AS answered, coalesce(replies, 0) AS replies,
       coalesce(repliers, 0) AS repliers, median_wait
FROM n LEFT JOIN a USING (author) LEFT JOIN d USING (author)
"""


def conversation_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts grouped into conversations by following replies, with each conversation's size."""
    return ops.conversation_threads(read_posts(spark, base_dir))


def author_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many replies by others each author draws, from how many people, and how soon."""
    return ops.author_engagement(read_posts(spark, base_dir))
