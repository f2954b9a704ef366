"""Hashtag entity reports over nested posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.functions.hashing import string_to_int
from postlytics.functions.text import extract_hashtags
from postlytics.functions.time import parse_post_time, utc_date
from postlytics.operators.entities import filter_language
from postlytics.operators.ranking import top_counts, top_n, top_per_group


def explode_hashtags(posts: DataFrame, **keep) -> DataFrame:
    """One row per hashtag entity, with column ``tag``; untagged posts vanish.

    ``keep`` maps output names to columns carried along with each tag.
    """
    carried = [F.col(c) if isinstance(c, str) else c for c in keep.values()]
    named = [c.alias(n) for n, c in zip(keep, carried)]
    return posts.select(*named, F.explode(F.col("entities.hashtags")).alias("_h")).select(
        *keep.keys(), F.col("_h.text").alias("tag")
    )


def top_hashtags(posts: DataFrame, lang: str = "en", n: int = 10) -> DataFrame:
    """The ``n`` most used hashtag entities among posts declared in ``lang``."""
    return top_n(explode_hashtags(filter_language(posts.select("lang", "entities"), lang)), "tag", n)


def top_hashtags_by_country(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used hashtags of each place country code, ranked 1..n."""
    tagged = explode_hashtags(posts, country="place.country_code")
    counts = tagged.groupBy("country", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    return top_per_group(counts, "country", "tag", n).select(
        "country", "tag", "cnt", F.col("rank").cast("int").alias("rank")
    )


def hashtag_lookup(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct first hashtag of each text, with its 32-bit string hash as id."""
    firsts = texts.select(extract_hashtags(text_col, "first").alias("tag")).distinct()
    return firsts.select("tag", string_to_int("tag").cast("bigint").alias("tag_id"))


def top_ten_from_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` of stored ``tag<TAB>count`` lines; lines with fewer fields skipped."""
    parts = F.split(F.col("value"), "\t", -1)
    parsed = (
        lines.select(parts.alias("f"))
        .filter(F.size("f") >= 2)
        .select(F.col("f")[0].alias("tag"), F.col("f")[1].cast("bigint").alias("cnt"))
    )
    return top_counts(parsed, "tag", n)


def related_hashtags(posts: DataFrame) -> DataFrame:
    """Tags that posts carry together: ``(tag_a, tag_b, posts, posts_a, posts_b, similarity)``.

    ``similarity`` is the share of posts with both tags among posts with either.
    Posts with the same set of tags are counted first, and pairs are cut from
    each distinct set, so an account that repeats its tags in every post costs
    one row, and tags are never joined with themselves.
    """
    texts = F.filter(F.transform("entities.hashtags", lambda h: h["text"]), lambda t: t.isNotNull())
    sets = (
        posts.select(F.sort_array(F.array_distinct(texts)).alias("tags"))
        .filter(F.size("tags") > 0)
        .groupBy("tags")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    single = sets.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("n"))
    firsts = sets.filter(F.size("tags") > 1).select("n", "tags", F.posexplode("tags").alias("_at", "tag_a"))
    rest = F.slice("tags", F.col("_at") + 2, F.size("tags"))
    pairs = firsts.select("tag_a", F.explode(rest).alias("tag_b"), "n").groupBy("tag_a", "tag_b").agg(F.sum("n").alias("posts"))
    both = pairs.join(single.select(F.col("tag").alias("tag_a"), F.col("n").alias("posts_a")), "tag_a").join(
        single.select(F.col("tag").alias("tag_b"), F.col("n").alias("posts_b")), "tag_b"
    )
    either = F.col("posts_a") + F.col("posts_b") - F.col("posts")
    return both.select("tag_a", "tag_b", "posts", "posts_a", "posts_b", (F.col("posts") / either).alias("similarity"))


def hashtag_bursts(posts: DataFrame) -> DataFrame:
    """Each tag's uses on a day against the week before: ``(day, tag, cnt, week_before, score)``.

    Steady use scores near 1 and a burst high. The first seven days of the
    posts have no full week before them and no score.
    """
    day = utc_date(parse_post_time("created_at")).alias("day")
    # A day without any tag keeps a row, since the first day of all posts matters.
    uses = posts.select(day, F.explode_outer("entities.hashtags").alias("_h")).filter("day IS NOT NULL")
    daily = uses.groupBy("day", F.col("_h.text").alias("tag")).agg(F.count(F.lit(1)).alias("cnt"))
    first = daily.agg(F.min("day")).scalar()
    week = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    tagged = daily.filter(F.col("tag").isNotNull()).withColumn("week_before", F.coalesce(F.sum("cnt").over(week), F.lit(0)))
    score = (F.col("cnt") + 1) / (F.col("week_before") / 7 + 1)
    return tagged.select(
        "day", "tag", "cnt", "week_before", F.when(F.datediff("day", first) >= 7, score).alias("score")
    )
