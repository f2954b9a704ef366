"""Streams that stop and start again while files keep arriving must end with the result of one run."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from postlytics.plans import streams as plans
from postlytics.session import run_folder
from postlytics.sources.tables import FEED, read_feed, read_table
from postlytics.streaming import operators as ops
from postlytics.streaming.tables import KeyedTable
from tests.conftest import assert_same_rows

JOBS = {
    "relay": (lambda spark, feed, base, folder: plans.relay(feed, f"{folder}/sink", f"{folder}/checkpoint")
              or spark.read.schema(FEED).parquet(f"{folder}/sink"), plans.STREAM_RELAY_SQL),
    "current_posts": (lambda spark, feed, base, folder: plans.current_posts(spark, feed, folder), plans.STREAM_CURRENT_POSTS_SQL),
    "reply_pairs": (lambda spark, feed, base, folder: plans.reply_pairs(spark, feed, folder), plans.STREAM_REPLY_PAIRS_SQL),
    "hashtag_trend": (lambda spark, feed, base, folder: plans.hashtag_trend(
        spark, feed, read_table(spark, base, "lexicon_lines"), folder), plans.STREAM_HASHTAG_TREND_SQL),
    "lifetime_sentiment": (lambda spark, feed, base, folder: plans.lifetime_sentiment(spark, feed, base, folder),
                           plans.STREAM_LIFETIME_SENTIMENT_SQL),
    "ingest_incremental": (lambda spark, feed, base, folder: plans.ingest_incremental_into(feed, folder), plans.INGEST_INCREMENTAL_SQL),
}


def stream_of(spark, folder, files=1):
    return spark.readStream.schema(FEED).option("maxFilesPerTrigger", str(files)).option("recursiveFileLookup", "true").parquet(folder)


@pytest.mark.parametrize("name", JOBS)
def test_a_stop_in_the_middle_changes_nothing(spark, sf001, duck, name):
    job, sql = JOBS[name]
    folder = run_folder(spark, "test-restart")
    feed = read_feed(spark, sf001)
    # the newest messages arrive first
    for part in (2, 1, 0):
        feed.filter(F.col("msg_id") % 3 == part).coalesce(1).write.parquet(f"{folder}/landing/{part}")
        if part != 1:
            result = job(spark, stream_of(spark, f"{folder}/landing"), sf001, f"{folder}/job")
    assert_same_rows(result, duck, sql)


def message(at, **body):
    return datetime(2026, 11, 1) + timedelta(seconds=at), json.dumps(body)


def drained(spark, job, messages):
    """The result of ``job`` over made-up messages, one batch each."""
    folder = run_folder(spark, "test-messages")
    for i, (at, value) in enumerate(messages):
        spark.createDataFrame([(i, 0, i, at, value)], FEED).coalesce(1).write.parquet(f"{folder}/landing/{i}")
    return job(spark, stream_of(spark, f"{folder}/landing"), f"{folder}/job")


def test_deletions_hold_before_and_after_their_post(spark):
    def gone(at, i):
        return message(at, delete={"status": {"id_str": i}})

    got = drained(spark, plans.current_posts, [
        gone(0, "a"), message(1, text="a", id_str="a"), message(5, text="new", id_str="b"), message(2, text="old", id_str="b"),
        message(3, text="c", id_str="c"), gone(4, "c"), message(6, text="c again", id_str="c"), message(7, text="", id_str=""), message(8, text="no id"),
    ])
    assert [(r.id_str, r.msg_id, r.text, r.deliveries) for r in got.collect()] == [("b", 2, "new", 2)]


def test_only_first_deliveries_are_paired(spark):
    got = drained(spark, plans.reply_pairs, [
        message(9, text="later r", id_str="r", in_reply_to_status_id_str="p"), message(5, text="p", id_str="p"),
        message(1, text="r", id_str="r", in_reply_to_status_id_str="q"),  # the first delivery answers q, which never arrives
        message(2, text="s", id_str="s", in_reply_to_status_id_str="p"), message(3, text="old p", id_str="p"),
    ])
    assert [(r.reply_id, r.post_id, r.reply_text, r.post_text, r.complete_at.second) for r in got.collect()] == [("s", "p", "s", "old p", 3)]


def test_a_batch_run_again_counts_once(spark):
    table = KeyedTable(spark, run_folder(spark, "test-table"), "id_str", ops.CURRENT_POSTS_SCHEMA, buckets=2)
    for batch_id in (0, 1, 1, 2, 3):
        rows = spark.createDataFrame([("a", (datetime(2026, 11, 1, batch_id), batch_id, "x"), 1, False)], ops.CURRENT_POSTS_SCHEMA)
        table.update(rows, batch_id, ops.merge_current_posts)
    row = table.read().first()
    assert (row.newest.msg_id, row.deliveries) == (3, 4) and table.read().count() == 1
