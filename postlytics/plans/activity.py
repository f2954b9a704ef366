"""Activity jobs: hourly volume, sessions and most active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import activity as ops
from postlytics.operators import entities
from postlytics.sources.tables import read_posts

_TS = "try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')"

# Posts per UTC hour of day, null hour for unparsable times.
HOURLY_COUNTS_SQL = f"""
SELECT CAST(extract('hour' FROM ({_TS} AT TIME ZONE 'UTC')) AS INTEGER) AS hour, count(*) AS cnt
FROM posts GROUP BY 1
"""

_SESSIONS = f"""
ev AS (SELECT {_TS} AS dt, "user".id AS user_id, id_str FROM posts WHERE {_TS} IS NOT NULL),
g AS (SELECT *, lag(dt) OVER (PARTITION BY user_id ORDER BY dt, id_str) AS prev FROM ev),
s AS (SELECT dt, user_id, id_str,
             CAST(sum(CASE WHEN prev IS NULL OR dt - prev > INTERVAL 15 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY dt, id_str
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_id
      FROM g)"""

# Session ordinal of every event; a gap of more than 15 minutes starts one.
SESSIONIZE_SQL = f"WITH {_SESSIONS}\nSELECT dt, user_id, id_str, session_id FROM s"

# Per-user session summary.
USER_SESSION_STATS_SQL = f"""WITH {_SESSIONS},
p AS (SELECT user_id, session_id, count(*) AS n,
             epoch(max(dt)) - epoch(min(dt)) AS span FROM s GROUP BY 1, 2)
SELECT user_id, CAST(sum(n) AS BIGINT) AS events, CAST(count(*) AS BIGINT) AS sessions,
       CAST(max(n) AS BIGINT) AS max_session_events, CAST(floor(sum(span)) AS BIGINT) AS active_seconds
FROM p GROUP BY user_id
"""

# Ten users with the most rows, ties by id text.
TOP_USERS_SQL = """
SELECT "user".id_str AS user_id, count(*) AS cnt FROM posts
GROUP BY 1 ORDER BY cnt DESC, user_id LIMIT 10
"""

# Ten (user_id, name) pairs with the most rows of that user.
TOP_USERS_NAMED_SQL = """
WITH names AS (SELECT DISTINCT "user".id_str AS user_id, "user".name AS name FROM posts),
t AS (SELECT "user".id_str AS user_id FROM posts)
SELECT n.user_id, n.name, count(*) AS cnt FROM t JOIN names n ON t.user_id = n.user_id
GROUP BY 1, 2 ORDER BY cnt DESC, user_id, name NULLS LAST LIMIT 10
"""


def hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per UTC hour of day, across all dates."""
    return ops.hourly_counts(read_posts(spark, base_dir).select("created_at"))


def sessionize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post event with its user's session ordinal (15-minute strict gap)."""
    events = ops.post_events(read_posts(spark, base_dir))
    return ops.sessionize(events).select("dt", "user_id", "id_str", "session_id")


def user_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, sessions, largest session and active seconds per user."""
    events = ops.post_events(read_posts(spark, base_dir))
    return ops.session_stats(ops.sessionize(events))


def top_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten users with the most posts."""
    return ops.top_users(entities.extract_tweets(read_posts(spark, base_dir)))


def top_users_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most active users with each name they used."""
    posts = read_posts(spark, base_dir)
    return ops.top_users_named(entities.extract_tweets(posts), entities.user_snapshots(posts))
