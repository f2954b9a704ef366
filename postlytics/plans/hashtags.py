"""Hashtag reports over the stored posts table.

Each job takes the folder holding the tables and returns a DataFrame; the
``*_SQL`` constants state the same result in plain SQL over views named
after the tables, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import hashtags as ops
from postlytics.sources.tables import read_posts

# Ten most used hashtag entities among posts declared exactly 'en'.
TOP_HASHTAGS_SQL = """
WITH tags AS (
  SELECT unnest(entities.hashtags) AS h FROM posts WHERE lang = 'en'
)
SELECT h.text AS tag, count(*) AS cnt
FROM tags
GROUP BY 1
ORDER BY cnt DESC, tag ASC NULLS LAST
LIMIT 10
"""

# Ten most used hashtag entities per place country code (null and '' apart).
TOP_HASHTAGS_BY_COUNTRY_SQL = """
WITH tags AS (
  SELECT place.country_code AS country, unnest(entities.hashtags) AS h FROM posts
), counts AS (
  SELECT country, h.text AS tag, count(*) AS cnt FROM tags GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country
                                    ORDER BY cnt DESC, tag ASC NULLS LAST) AS INTEGER) AS rank
  FROM counts
)
SELECT country, tag, cnt, rank FROM ranked WHERE rank <= 10
"""

_TAGS = "list_transform(coalesce(entities.hashtags, []), lambda h: h.text)"

# Pairs of tags that posts carry together, with the share of posts that carry both.
RELATED_HASHTAGS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, {_TAGS} AS tags FROM posts),
t AS (SELECT DISTINCT rid, tag FROM (SELECT rid, unnest(tags) AS tag FROM p) WHERE tag IS NOT NULL),
n AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
b AS (SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS posts
      FROM t x JOIN t y ON x.rid = y.rid AND x.tag < y.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, posts, na.n AS posts_a, nb.n AS posts_b, posts / (na.n + nb.n - posts) AS similarity
FROM b JOIN n na ON na.tag = tag_a JOIN n nb ON nb.tag = tag_b
"""

# Uses of each tag on each day against the seven days before.
HASHTAG_BURSTS_SQL = f"""
WITH p AS (
  SELECT CAST(try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' AS DATE) AS day, {_TAGS} AS tags
  FROM posts
),
c AS (SELECT day, tag, count(*) AS cnt FROM (SELECT day, unnest(tags) AS tag FROM p WHERE day IS NOT NULL)
      WHERE tag IS NOT NULL GROUP BY 1, 2),
w AS (SELECT c.day, c.tag, c.cnt, CAST(coalesce(sum(b.cnt), 0) AS BIGINT) AS week_before
      FROM c LEFT JOIN c b ON b.tag = c.tag AND b.day >= c.day - 7 AND b.day < c.day GROUP BY ALL)
SELECT day, tag, cnt, week_before,
       CASE WHEN day - (SELECT min(day) FROM p) >= 7 THEN (cnt + 1) / (week_before / 7 + 1) END AS score
FROM w
"""


def top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most used hashtags in English posts: ``(tag, cnt)``."""
    return ops.top_hashtags(read_posts(spark, base_dir), lang="en", n=10)


def top_hashtags_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most used hashtags in each country: ``(country, tag, cnt, rank)``."""
    return ops.top_hashtags_by_country(read_posts(spark, base_dir), n=10)


def related_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which hashtags posts carry together, and how closely each pair is tied."""
    return ops.related_hashtags(read_posts(spark, base_dir))


def hashtag_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is trending: each hashtag's use on each day against the week before."""
    return ops.hashtag_bursts(read_posts(spark, base_dir))
