"""Users over time: the history of their profiles and how long they keep posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.time import parse_post_time, utc_date

PROFILE = ["name", "screen_name", "location", "description"]


def user_history(posts: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Versions of every user's profile, each with the time from and to which it held.

    A version starts at a user's first row and wherever the profile differs
    from that of the row before, in order of time and then of the profile
    values. One account may write a large share of all rows, so rows are first
    put in order per user and hour, which leaves one row for each stretch of
    equal profiles. Only these stretches are ordered per user and joined where
    a profile holds across the hour.
    """
    seen = posts.select(
        F.col("user.id").alias("user_id"),
        parse_post_time("created_at").alias("at"),
        *[F.col(f"user.{c}").alias(c) for c in PROFILE],
    ).filter(F.col("user_id").isNotNull() & F.col("at").isNotNull())
    seen = seen.withColumns({"_hour": F.floor(F.unix_seconds("at") / bucket_seconds), "n": F.lit(1)})
    profile = F.struct(*PROFILE)

    def stretches(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
        """``rows`` with ``_no``, which counts the changes of profile so far within ``by``."""
        ordered = Window.partitionBy(*by).orderBy(*order)
        before = F.lag(profile).over(ordered)
        changed = F.when(before.isNull() | ~before.eqNullSafe(profile), 1).otherwise(0)
        return rows.withColumn("_change", changed).withColumn(
            "_no", F.sum("_change").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
        )

    def merged(rows: DataFrame, by: list[str], start: str) -> DataFrame:
        # the profile is the same in all rows of a stretch
        return rows.groupBy(*by, "_no", *PROFILE).agg(F.min(start).alias("valid_from"), F.sum("n").alias("n"))

    hourly = merged(stretches(seen, ["user_id", "_hour"], ["at", *PROFILE]), ["user_id", "_hour"], "at")
    hourly = hourly.withColumnRenamed("_no", "_part")
    versions = merged(stretches(hourly, ["user_id"], ["_hour", "_part"]), ["user_id"], "valid_from")
    following = Window.partitionBy("user_id").orderBy("_no")
    return versions.select(
        "user_id",
        F.col("_no").cast("int").alias("version"),
        *PROFILE,
        "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        F.col("n").alias("posts"),
    )


def user_retention(posts: DataFrame) -> DataFrame:
    """Of the users first seen on a date, the share active again each number of days later.

    Rows shrink to one per user and active date before anything is put in order.
    """
    active = posts.select(F.col("user.id").alias("user_id"), utc_date(parse_post_time("created_at")).alias("day"))
    active = active.dropna().distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (
        active.select("day", first.alias("cohort"))
        .groupBy("cohort", F.datediff("day", "cohort").alias("days"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    everyone = F.max(F.when(F.col("days") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "days", "users", (F.col("users") / everyone).alias("share"))
