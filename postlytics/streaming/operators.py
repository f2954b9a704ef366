"""Streaming operators on the post feed: parse, score, window and keep state.

Window statistics are computed as mergeable partial aggregates per
micro-batch (counts, sums and maxima per window) and merged when read, so
every post counts however late it arrives and no window state grows in the
stream. Where state across batches is the point (lifetime maxima, decaying
hashtag scores) a second query feeds those small per-window partial rows to
``applyInPandasWithState``, whose state lives in the checkpoint. Current posts
are a stored table that batches update by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postlytics.functions.text import extract_hashtags, split_whitespace
from postlytics.operators import sentiment
from postlytics.sources.feed import is_post, json_string, parse_messages

WINDOW = "5 seconds"

STATS_PARTIAL_SCHEMA = (
    "window_start timestamp, tweets bigint, positive bigint, negative bigint, "
    "max_positive int, max_negative int"
)


def parse_text(feed: DataFrame, *keep: str) -> DataFrame:
    """Feed messages that are posts: ``keep`` columns plus ``text``; others dropped."""
    keep = ["msg_id", *[k for k in keep if k != "msg_id"]]
    posts = parse_messages(feed, *keep).filter(is_post(F.col("_v")))
    return posts.select(*keep, json_string(F.col("_v"), "$.text").alias("text"))


_DELIVERY = "struct<arrived_at: timestamp, msg_id: bigint, text: string>"
CURRENT_POSTS_SCHEMA = f"id_str string, newest {_DELIVERY}, deliveries bigint, deleted boolean"


def post_changes(feed: DataFrame) -> DataFrame:
    """What each message does to the table of current posts: a delivery of its post, or the deletion of one."""
    v = F.col("_v")
    id_str = F.when(is_post(v), F.nullif(json_string(v, "$.id_str"), F.lit("")))
    delivery = F.struct("arrived_at", "msg_id", json_string(v, "$.text").alias("text")).cast(_DELIVERY)

    def change(id_str, newest, deliveries: int, deleted: bool):
        return F.struct(
            id_str.alias("id_str"), newest.alias("newest"), F.lit(deliveries).cast("bigint").alias("deliveries"),
            F.lit(deleted).alias("deleted"),
        )

    deletion = change(json_string(v, "$.delete.status.id_str"), F.lit(None).cast(_DELIVERY), 0, True)
    done = F.array(change(id_str, delivery, 1, False), deletion)
    return parse_messages(feed, "msg_id", "arrived_at").select(F.inline(done)).filter(F.col("id_str").isNotNull())


def merge_current_posts(rows: DataFrame) -> DataFrame:
    """One row per id: its newest delivery and their number, or only a mark once it is deleted.

    The mark stays for good, so that a deletion holds even for deliveries that are read later.
    """
    merged = rows.groupBy("id_str").agg(
        F.max("newest").alias("newest"), F.sum("deliveries").alias("deliveries"), F.bool_or("deleted").alias("deleted")
    )
    return merged.select(
        "id_str", F.when(~F.col("deleted"), F.col("newest")).alias("newest"),
        F.when(F.col("deleted"), 0).otherwise(F.col("deliveries")).alias("deliveries"), "deleted",
    )


# ---- replies and the posts they answer --------------------------------------

_ANSWER = {
    "reply_at": "timestamp", "reply_msg": "bigint", "unanswered": "boolean", "post_at": "timestamp", "post_msg": "bigint",
    "post_id": "string", "reply_text": "string", "post_text": "string",
}
REPLY_PAIRS_SCHEMA = ", ".join(["reply_id string", *[f"{name} {kind}" for name, kind in _ANSWER.items()]])


def reply_pairs_stream(feed: DataFrame) -> DataFrame:
    """A row for every post delivered, and one for each meeting of a reply with the post it answers.

    Stream state holds both sides, so either may arrive first, any time apart.
    """
    v = F.col("_v")
    posts = parse_messages(feed, "msg_id", "arrived_at").filter(is_post(v)).select(
        json_string(v, "$.id_str").alias("id"), json_string(v, "$.in_reply_to_status_id_str").alias("target"),
        "arrived_at", "msg_id", json_string(v, "$.text").alias("text"),
    ).filter("id <> ''")
    replies = posts.filter(F.col("target").isNotNull()).select(
        F.col("id").alias("reply_id"), "target", F.col("arrived_at").alias("reply_at"),
        F.col("msg_id").alias("reply_msg"), F.col("text").alias("reply_text"),
    )
    answered = posts.select(
        F.col("id").alias("post_id"), F.col("arrived_at").alias("post_at"), F.col("msg_id").alias("post_msg"), F.col("text").alias("post_text")
    )
    pairs = replies.join(answered, F.col("target") == F.col("post_id")).withColumn("unanswered", F.lit(False))
    alone = posts.select(F.col("id").alias("reply_id"), F.col("arrived_at").alias("reply_at"), F.col("msg_id").alias("reply_msg"),
                         F.lit(True).alias("unanswered"))
    columns = ["reply_id", *_ANSWER]
    missing = {c: F.lit(None).cast(kind) for c, kind in _ANSWER.items() if c not in alone.columns}
    return pairs.select(*columns).union(alone.withColumns(missing).select(*columns))


def first_reply_pairs(rows: DataFrame) -> DataFrame:
    """Each reply's pair, of repeated deliveries the first on either side.

    Every delivery of a post has a row without an answer, so a reply whose first
    delivery is answered by nothing gives none, whatever a later one points at.
    """
    first = rows.groupBy("reply_id").agg(F.min(F.struct(*_ANSWER)).alias("p"))
    return first.filter(~F.col("p.unanswered")).select(
        "reply_id", "p.post_id", "p.reply_text", "p.post_text", F.greatest("p.reply_at", "p.post_at").alias("complete_at")
    )


def score_at_arrival(posts: DataFrame, lists: sentiment.WordLists) -> DataFrame:
    """``msg_id, arrived_at, pos, neg, n_words`` with the word lists in force at arrival."""
    return sentiment.score_sentiment(
        posts, lists, "msg_id", "arrived_at", text_col="text", mode="token", at=F.col("arrived_at")
    )


def window_start(ts: str, duration: str) -> F.Column:
    return F.window(F.col(ts), duration).start


def window_counts(posts: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Partial ``(window_start, cnt)`` of one batch of posts."""
    return posts.groupBy(window_start("arrived_at", duration).alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def merge_window_counts(partials: DataFrame, duration_seconds: int = 5) -> DataFrame:
    """Merge per-batch window counts: ``(window_start, window_end, cnt)``."""
    return partials.groupBy("window_start").agg(F.sum("cnt").cast("bigint").alias("cnt")).select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {duration_seconds} SECONDS")).alias("window_end"),
        "cnt",
    )


def window_stats(scored: DataFrame, duration: str = WINDOW) -> DataFrame:
    """Partial sentiment statistics of one batch of scored posts, per window."""
    return scored.groupBy(window_start("arrived_at", duration).alias("window_start")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_if(F.col("pos") > F.col("neg")).alias("positive"),
        F.count_if(F.col("neg") > F.col("pos")).alias("negative"),
        F.max("pos").alias("max_positive"),
        F.max("neg").alias("max_negative"),
    )


def merge_window_stats(partials: DataFrame) -> DataFrame:
    """Merge per-batch statistics: sums of counts, maxima of maxima."""
    return partials.groupBy("window_start").agg(
        F.sum("tweets").cast("bigint").alias("tweets"),
        F.sum("positive").cast("bigint").alias("positive"),
        F.sum("negative").cast("bigint").alias("negative"),
        F.max("max_positive").cast("int").alias("max_positive"),
        F.max("max_negative").cast("int").alias("max_negative"),
    )


def with_lifetime_maxima(stats: DataFrame, day_maxima: DataFrame) -> DataFrame:
    """Each window with the largest maxima over it and all earlier windows.

    A running maximum in two levels, so no single task sees every window: a
    prefix maximum over the (few) days of ``day_maxima``, of which the newest
    versions count, and a running maximum inside each day.
    """
    s = stats.withColumn("_day", day_of("window_start"))
    per_day = day_maxima.groupBy(F.col("day").alias("_day")).agg(
        F.max_by("max_positive", "version").alias("_dp"), F.max_by("max_negative", "version").alias("_dn")
    )
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(
        "_day", F.max("_dp").over(before).alias("_cp"), F.max("_dn").over(before).alias("_cn")
    )
    within = Window.partitionBy("_day").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return (
        s.join(carry, "_day")
        .withColumn(
            "lifetime_max_positive",
            F.greatest(F.max("max_positive").over(within), F.coalesce("_cp", F.lit(None))).cast("int"),
        )
        .withColumn(
            "lifetime_max_negative",
            F.greatest(F.max("max_negative").over(within), F.coalesce("_cn", F.lit(None))).cast("int"),
        )
        .drop("_day", "_cp", "_cn")
    )


LIFETIME_STATE_SCHEMA = "version bigint, max_positive int, max_negative int"
DAY_MAXIMA_SCHEMA = "day bigint, version bigint, max_positive int, max_negative int"


def day_of(ts: str) -> F.Column:
    return F.floor(F.unix_seconds(ts) / 86400).cast("bigint")


def day_maxima_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one day's window maxima into the state and report it under a new version."""
    version, *best = state.get if state.exists else (0, 0, 0)
    for batch in batches:
        if len(batch):
            best = [max(b, int(batch[c].max())) for b, c in zip(best, ("max_positive", "max_negative"))]
    state.update((version + 1, *best))
    yield pd.DataFrame([[key[0], version + 1, *best]], columns=["day", "version", "max_positive", "max_negative"])


def day_maxima_stream(stats_rows: DataFrame) -> DataFrame:
    """Largest counts of every UTC day so far, kept in stream state; its rows are windows, not posts."""
    return stats_rows.withColumn("day", day_of("window_start")).groupBy("day").applyInPandasWithState(
        day_maxima_step, DAY_MAXIMA_SCHEMA, LIFETIME_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


# ---- decaying hashtag trend -------------------------------------------------

DECAY = 0.9
TREND_PARTIAL_SCHEMA = "interval bigint, tag string, net bigint, words bigint"


def interval_of(ts: str, seconds: int = 3600) -> F.Column:
    return F.floor(F.unix_seconds(F.col(ts)) / seconds).cast("bigint")


def trend_partials(posts: DataFrame, lists: sentiment.WordLists, seconds: int = 3600) -> DataFrame:
    """Per batch: ``(interval, tag, net, words)`` sums, plus a null-tag row per busy interval.

    Tags and word counts follow the scan rules: every hashtag match counts,
    whitespace tokens, a word in both lists cancels out.
    """
    tokens = posts.select(
        interval_of("arrived_at", seconds).alias("interval"),
        extract_hashtags("text", "scan").alias("tags"),
        split_whitespace("text").alias("_toks"),
    )
    scored = sentiment.count_words(tokens, lists, "both")
    tagged = scored.select("interval", F.explode("tags").alias("tag"), "pos", "neg", "n_words")
    sums = tagged.groupBy("interval", "tag").agg(
        F.sum(F.col("pos") - F.col("neg")).cast("bigint").alias("net"),
        F.sum("n_words").cast("bigint").alias("words"),
    )
    busy = scored.select("interval").distinct().select(
        "interval", F.lit(None).cast("string").alias("tag"), F.lit(0).cast("bigint").alias("net"),
        F.lit(0).cast("bigint").alias("words"),
    )
    return sums.unionByName(busy)


TREND_STATE_SCHEMA = "version bigint, intervals array<bigint>, nets array<bigint>, words array<bigint>"
TREND_SCHEMA = "tag string, version bigint, interval bigint, score double"
# Stands for every post, so that its last interval is that of the feed; hashtags begin with '#'.
ANY_TAG = ""


def trend_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add one tag's sums to its state and report its score as of its own last interval.

    The state keeps the sums of every interval in which the tag was used, so
    posts that arrive late change the ratio of their interval exactly.
    """
    version, *held = state.get if state.exists else (0, [], [], [])
    sums = {t: (net, words) for t, net, words in zip(*held)}
    for batch in batches:
        for t, net, words in zip(*(batch[c].tolist() for c in ("interval", "net", "words"))):
            before = sums.get(t, (0, 0))
            sums[t] = (before[0] + net, before[1] + words)
    times = sorted(sums)
    state.update((version + 1, times, [sums[t][0] for t in times], [sums[t][1] for t in times]))
    last = times[-1]
    score = sum(sums[t][0] / sums[t][1] * DECAY ** (last - t + 1) for t in times if sums[t][1])
    yield pd.DataFrame({"tag": [key[0]], "version": [version + 1], "interval": [last], "score": [float(score)]})


def trend_stream(partials: DataFrame) -> DataFrame:
    """Scores of the tags in each batch of ``trend_partials``, kept in stream state."""
    keyed = partials.withColumn("tag", F.coalesce("tag", F.lit(ANY_TAG)))
    return keyed.groupBy("tag").applyInPandasWithState(
        trend_step, TREND_SCHEMA, TREND_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def newest_trend(rows: DataFrame) -> DataFrame:
    """The latest version of each tag's score."""
    newest = rows.groupBy("tag").agg(F.max(F.struct("version", "interval", "score")).alias("n"))
    return newest.select("tag", "n.version", "n.interval", "n.score")


def trend_report(trend: DataFrame) -> DataFrame:
    """Score of every tag at the last interval that holds any post: idle tags decay until then."""
    last = trend.filter(F.col("tag") == ANY_TAG).select("interval").scalar()
    return trend.filter(F.col("tag") != ANY_TAG).select(
        "tag", (F.col("score") * F.pow(F.lit(DECAY), last - F.col("interval"))).alias("score")
    )


# ---- frequent hashtags per hour with bounded counters -----------------------

# Counters kept per window: the count error is at most M / (COUNTERS + 1).
COUNTERS = 399
TAG_SHARE = 0.005


def frequent_summary(counts: DataFrame, group: str, k: int = COUNTERS) -> DataFrame:
    """Shrink exact or summed counts to a mergeable frequent-items summary.

    Per group the (k+1)-th largest count is subtracted from every count and
    only positive results are kept (at most ``k``): estimates never exceed
    the true count and fall short by at most total / (k + 1).
    """
    w = Window.partitionBy(group).orderBy(F.col("cnt").desc(), F.col("tag"))
    # One ``<= k + 1`` filter on the row number lets Spark cut every group to
    # k + 1 rows inside each partition before the shuffle, so a busy window
    # never sends all of its tags to one task.
    ranked = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k + 1)
    cut = ranked.filter(F.col("_r") == k + 1).select(group, F.col("cnt").alias("_cut"))
    top = ranked.filter(F.col("_r") <= k).join(cut, group, "left")
    est = F.col("cnt") - F.coalesce(F.col("_cut"), F.lit(0))
    return top.select(group, "tag", est.alias("cnt")).filter(F.col("cnt") > 0)


def hourly_tag_partials(posts: DataFrame, k: int = COUNTERS) -> DataFrame:
    """Per batch: a bounded summary of tag counts per hour, and the hour's total."""
    tags = posts.select(
        window_start("arrived_at", "1 hour").alias("window_start"),
        F.explode(extract_hashtags("text", "scan")).alias("tag"),
    )
    counts = tags.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("cnt"))
    summary = frequent_summary(counts, "window_start", k).withColumn("total", F.lit(None).cast("bigint"))
    totals = counts.groupBy("window_start").agg(F.sum("cnt").alias("total")).select(
        "window_start", F.lit(None).cast("string").alias("tag"), F.lit(None).cast("bigint").alias("cnt"), "total"
    )
    return summary.select("window_start", "tag", "cnt", "total").unionByName(totals)


def frequent_tags(partials: DataFrame, share: float = TAG_SHARE, k: int = COUNTERS) -> DataFrame:
    """Merge per-batch summaries and keep tags whose estimate exceeds ``share`` of the hour."""
    totals = partials.filter(F.col("tag").isNull()).groupBy("window_start").agg(F.sum("total").alias("m"))
    summed = (
        partials.filter(F.col("tag").isNotNull())
        .groupBy("window_start", "tag")
        .agg(F.sum("cnt").alias("cnt"))
    )
    merged = frequent_summary(summed, "window_start", k)
    return (
        merged.join(totals, "window_start")
        .filter(F.col("cnt") > F.col("m") * share)
        .select("window_start", "tag", F.col("cnt").cast("bigint").alias("est"))
    )
