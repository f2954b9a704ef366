"""Jobs on users over time: profile history and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import users as ops
from postlytics.sources.tables import read_posts

_TS = "try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')"

# Versions of each user's profile with the time they held.
USER_HISTORY_SQL = f"""
WITH p AS (
  SELECT "user".id AS user_id, {_TS} AS seen, "user".name AS name, "user".screen_name AS screen_name,
         "user".location AS location, "user".description AS description FROM posts
),
o AS (
  SELECT *, row(name, screen_name, location, description) AS profile FROM p WHERE user_id IS NOT NULL AND seen IS NOT NULL
),
c AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(profile) OVER w IS DISTINCT FROM profile THEN 1 ELSE 0 END AS changed
  FROM o WINDOW w AS (PARTITION BY user_id ORDER BY seen, name NULLS FIRST, screen_name NULLS FIRST,
                                                    location NULLS FIRST, description NULLS FIRST)
),
v AS (
  SELECT *, sum(changed) OVER (PARTITION BY user_id ORDER BY seen, name NULLS FIRST, screen_name NULLS FIRST,
                               location NULLS FIRST, description NULLS FIRST ROWS UNBOUNDED PRECEDING) AS version FROM c
),
g AS (
  SELECT user_id, CAST(version AS INTEGER) AS version, name, screen_name, location, description,
         min(seen) AS valid_from, count(*) AS posts FROM v GROUP BY ALL
)
SELECT user_id, version, name, screen_name, location, description, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, posts
FROM g
"""

# Share of each day's new users that is active again a number of days later.
USER_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT "user".id AS user_id, CAST({_TS} AT TIME ZONE 'UTC' AS DATE) AS day FROM posts
  WHERE "user".id IS NOT NULL AND {_TS} IS NOT NULL
),
c AS (SELECT user_id, min(day) AS cohort FROM a GROUP BY user_id),
n AS (SELECT cohort, count(*) AS everyone FROM c GROUP BY cohort)
SELECT cohort, CAST(day - cohort AS INTEGER) AS days, count(*) AS users, count(*) / any_value(everyone) AS share
FROM a JOIN c USING (user_id) JOIN n USING (cohort) GROUP BY 1, 2
"""


def user_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which name, screen name, location and description each user had from when to when."""
    return ops.user_history(read_posts(spark, base_dir))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """For users first seen on the same day, the share active again each number of days later."""
    return ops.user_retention(read_posts(spark, base_dir))
