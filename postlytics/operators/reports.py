"""Reports that bring posts, authors and sentiment together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import ASCII_WS, terms
from postlytics.functions.time import parse_post_time, utc_date
from postlytics.operators.sentiment import WordLists, score_sentiment
from postlytics.session import run_folder, stored

# Grouping columns of each level of the daily report.
LEVELS = {
    "all": [],
    "day": ["day"],
    "day_country": ["day", "country"],
    "day_lang": ["day", "lang"],
    "day_country_lang": ["day", "country", "lang"],
}


def daily_report(posts: DataFrame, lists: WordLists) -> DataFrame:
    """Posts, authors, replies and leaning per day, country and language, with subtotals.

    ``level`` names the columns a row is grouped by; a null in one of them is a
    value of its own. Posts are added up per author at the finest level first,
    so the five groupings repeat those sums and not the posts, and one
    aggregation gives every level.
    """
    finest = LEVELS["day_country_lang"]
    rows = posts.select(
        utc_date(parse_post_time("created_at")).alias("day"),
        F.col("place.country_code").alias("country"),
        "lang",
        F.col("user.id").alias("author"),
        F.col("in_reply_to_status_id_str").isNotNull().alias("reply"),
        "text",
    )
    scored = score_sentiment(rows, lists, *finest, "author", "reply")
    sums = scored.groupBy(*finest, "author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("reply").alias("replies"),
        F.count_if(F.col("pos") > F.col("neg")).alias("positive"),
        F.count_if(F.col("neg") > F.col("pos")).alias("negative"),
    )
    # grouping_id has a bit for each column that a row is not grouped by, the last column's being 1
    level = F.lit(None).cast("string")
    for name, columns in LEVELS.items():
        bits = sum(1 << i for i, c in enumerate(reversed(finest)) if c not in columns)
        level = F.when(F.col("_grouping") == bits, name).otherwise(level)
    totals = sums.groupingSets([[F.col(c) for c in columns] for columns in LEVELS.values()], *finest).agg(
        F.grouping_id().alias("_grouping"),
        F.sum("posts").alias("posts"),
        F.countDistinct("author").alias("authors"),
        *[F.sum(c).alias(c) for c in ("replies", "positive", "negative")],
    )
    return totals.select(
        level.alias("level"), *finest, "posts", "authors", "replies", "positive", "negative"
    )


def lexicon_candidates(posts: DataFrame, lists: WordLists, known: DataFrame) -> DataFrame:
    """Words outside the lists with the accounts that use them in positive and in negative posts.

    ``known`` holds the listed words in ``word``. ``lean`` divides the smoothed
    shares of accounts, so a word above 1 leans positive. Accounts are counted,
    not posts: an account that repeats itself counts once.
    """
    rows = posts.select(F.col("user.id").alias("author"), "text").filter(F.col("author").isNotNull())
    leaning = score_sentiment(rows, lists, "author", "text").filter("pos <> neg")
    # A null word stands for every post that leans, which gives the numbers of all accounts.
    words = F.array_append(F.array_distinct(terms("text")), F.lit(None).cast("string"))
    used = leaning.select("author", (F.col("pos") > F.col("neg")).alias("up"), F.explode(words).alias("word")).distinct()
    counts = used.groupBy("word").agg(
        F.count_if("up").alias("positive"), F.count_if(~F.col("up")).alias("negative")
    )
    everyone = counts.filter(F.col("word").isNull()).select(F.struct("positive", "negative")).scalar()
    listed = known.select(F.lower(F.regexp_replace("word", f"\\A{ASCII_WS}+|{ASCII_WS}+\\z", "")).alias("word")).distinct()
    new = counts.filter(F.col("word").isNotNull()).join(listed, "word", "left_anti")

    def share(column: str):
        return (F.col(column) + 1) / (everyone[column] + 2)

    return new.select("word", "positive", "negative", (share("positive") / share("negative")).alias("lean"))


def wording(text: str) -> F.Column:
    """What a text says apart from case, spacing, digits, mentions and links."""
    kept = F.regexp_replace(F.lower(text), r"(?<!\S)(@|https?://)\S*", "")
    return F.trim(F.regexp_replace(F.translate(kept, "0123456789", ""), f"{ASCII_WS}+", " "))


def copied_messages(posts: DataFrame) -> DataFrame:
    """Wordings that at least two posts share, with their posts, users and different texts.

    The distinct counts shuffle every post several times. Most wordings occur
    only once, so posts are first narrowed to those whose wording has a hash
    that occurs again. These hashes are stored, which tells Spark their size:
    it broadcasts them only while they are few.

    Distinct values are counted over all tasks, so a wording behind a large
    share of all posts is not gathered in one of them.
    """
    at = parse_post_time("created_at")
    rows = posts.select(
        F.xxhash64(wording("text")).alias("hash"), "id_str", F.col("user.id").alias("user_id"), "text", at.alias("at")
    )
    again = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    again = stored(again, run_folder(posts.sparkSession, "copied_messages"))
    return (
        rows.join(again, "hash", "left_semi")
        .withColumn("wording", wording("text"))
        .filter(F.col("wording") != "")
        .groupBy("wording")
        .agg(
            F.countDistinct("id_str").alias("posts"),
            F.countDistinct("user_id").alias("users"),
            F.countDistinct("text").alias("texts"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
        .filter(F.col("posts") > 1)
    )
