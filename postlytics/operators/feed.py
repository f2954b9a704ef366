"""Raw feed message handling: parse and quarantine, first records, collector capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import strip_trailing_ascii_ws
from postlytics.functions.time import parse_post_time
from postlytics.operators.medians import group_medians
from postlytics.session import run_folder, stored
from postlytics.sources.feed import has_key, is_object, is_post, json_string, parsed_json

ARRIVAL_ORDER = ["arrived_at", "feed_partition", "msg_offset"]


def parse_json_records(feed: DataFrame) -> DataFrame:
    """Every message once: ``parsed`` posts with id and text, ``rejected`` with raw value."""
    v = parsed_json("value")
    staged = feed.select("msg_id", "value", v.alias("v"))
    ok = is_post(F.col("v"))
    return staged.select(
        "msg_id",
        F.when(ok, "parsed").otherwise("rejected").alias("status"),
        F.when(ok, json_string(F.col("v"), "$.id_str")).alias("id_str"),
        F.when(ok, json_string(F.col("v"), "$.text")).alias("text"),
        F.when(~ok, F.col("value")).alias("raw"),
    )


def head_records(feed: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` messages that are JSON objects, in arrival order."""
    records = feed.filter(is_object(parsed_json("value")))
    return records.orderBy(*ARRIVAL_ORDER).limit(n).select("msg_id", "arrived_at", "value")


def capture_posts(feed: DataFrame, n: int = 1000, raw: bool = False) -> DataFrame:
    """Text of the first ``n`` messages whose JSON object has a ``text`` key.

    A string text loses its trailing ASCII whitespace; any other value gives null.
    ``raw`` returns the messages themselves, as ``value``.
    """
    has_text = has_key(parsed_json("value"), "text")
    kept = feed.filter(has_text).orderBy(*ARRIVAL_ORDER).limit(n)
    if raw:
        return kept.select("msg_id", "value")
    text = json_string(parsed_json("value"), "$.text")
    return kept.select("msg_id", strip_trailing_ascii_ws(text).alias("text"))


def feed_quality(feed: DataFrame) -> DataFrame:
    """Health of the feed per UTC hour of arrival: messages by kind, repeated deliveries, median delay.

    Messages are parsed once; what the counts need is stored without texts. A
    post is a repeat when an earlier one had its id, in any hour. So an hour's
    repeats are its posts with an id less the ids first seen in it, which needs
    one row per id instead of an order over all deliveries. ``median_delay`` is
    the exact median of seconds from writing to arrival.
    """
    v = F.col("_v")
    kind = (
        F.when(is_post(v), "posts").when(has_key(v, "delete"), "deletes").when(has_key(v, "limit"), "limits").otherwise("other")
    )
    parsed = feed.select("arrived_at", parsed_json("value").alias("_v")).select("arrived_at", "_v", kind.alias("kind"))
    written = parse_post_time(json_string(v, "$.created_at"))
    delay = F.unix_micros("arrived_at") - F.unix_micros(written)
    seen = stored(
        parsed.select(
            F.timestamp_seconds(F.floor(F.unix_seconds("arrived_at") / 3600) * 3600).alias("hour"),
            "kind",
            F.when(F.col("kind") == "posts", json_string(v, "$.id_str")).alias("id_str"),
            F.when(F.col("kind") == "posts", delay).alias("delay"),
        ),
        f"{run_folder(feed.sparkSession, 'feed_quality')}/seen",
    )
    counts = seen.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("posts", "deletes", "limits", "other")],
        F.count("id_str").alias("_with_id"),
    )
    known = seen.filter(F.col("id_str").isNotNull())
    firsts = known.groupBy("id_str").agg(F.min("hour").alias("hour")).groupBy("hour").agg(F.count(F.lit(1)).alias("_new"))
    medians = group_medians(seen, "hour", "delay", grain=1_000_000)
    return counts.join(firsts, "hour", "left").join(medians, "hour", "left").select(
        "hour", "messages", "posts", "deletes", "limits", "other",
        (F.col("_with_id") - F.coalesce("_new", F.lit(0))).alias("repeats"),
        (F.col("median") / 1e6).alias("median_delay"),
    )
