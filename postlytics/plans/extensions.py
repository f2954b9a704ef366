"""Examples of user code plugged into post queries through the extension hooks."""

from __future__ import annotations

import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.time import parse_post_time
from postlytics.operators import extensions as ext
from postlytics.sources.tables import read_posts

_HASHTAG_TOKEN = re.compile(r"#+[A-Za-z0-9_-]+\Z")
_MENTION = re.compile(r"(?:^|(?<=[^A-Za-z0-9_]))@([A-Za-z0-9_]+)")


def _space_tokens(t: str) -> list[str]:
    """Single-space tokens, trailing empty tokens dropped; '' gives ['']."""
    if t == "":
        return [""]
    toks = t.split(" ")
    while toks and toks[-1] == "":
        toks.pop()
    return toks


def hashtag_share(texts: pd.Series) -> pd.Series:
    """Share of single-space tokens that are whole hashtags; null without tokens."""

    def share(t):
        if t is None:
            return None
        toks = _space_tokens(t)
        if not toks:
            return None
        return sum(1 for x in toks if _HASHTAG_TOKEN.match(x)) / len(toks)

    return texts.map(share).astype("float64")


def mentions(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row per ``@name`` mention in each post text: ``(id_str, mention)``."""
    ids, names = [], []
    for i, t in zip(pdf["id_str"], pdf["text"]):
        for m in _MENTION.findall(t or ""):
            ids.append(i)
            names.append(m)
    return pd.DataFrame({"id_str": ids, "mention": names})


def register_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register ``hashtag_share`` and call it by name in SQL over the posts."""
    ext.register_scalar(spark, "hashtag_share", hashtag_share, "double")
    view = f"posts_{uuid.uuid4().hex}"
    read_posts(spark, base_dir).select("id_str", "text").createOrReplaceTempView(view)
    return spark.sql(f"SELECT id_str, hashtag_share(text) AS hashtag_share FROM {view}")


def flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """User code emitting one row per mention of each post (zero or more per post)."""
    posts = read_posts(spark, base_dir).select("id_str", "text")
    return ext.flat_map(posts, mentions, "id_str string, mention string")


def _gap_init(key):
    return {"n": 0, "first": None, "prev": None, "max_gap": 0}


def _gap_step(state, chunk: pd.DataFrame):
    ts = chunk["dt"]
    secs = ts.astype("int64") // 10**9 if ts.dtype.kind == "M" else pd.Series(
        [int(pd.Timestamp(v).timestamp()) for v in ts]
    )
    vals = secs.to_numpy()
    if state["prev"] is not None:
        state["max_gap"] = max(state["max_gap"], int(vals[0] - state["prev"]))
    if len(vals) > 1:
        state["max_gap"] = max(state["max_gap"], int((vals[1:] - vals[:-1]).max()))
    if state["first"] is None:
        state["first"] = int(vals[0])
    state["prev"] = int(vals[-1])
    state["n"] += len(vals)
    return state


def _gap_merge(earlier, later):
    return {
        "n": earlier["n"] + later["n"],
        "first": earlier["first"],
        "prev": later["prev"],
        "max_gap": max(earlier["max_gap"], later["max_gap"], later["first"] - earlier["prev"]),
    }


def _gap_finish(key, state) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "user_id": [key[0]],
            "posts": [state["n"]],
            "span_seconds": [state["prev"] - state["first"]],
            "max_gap_seconds": [state["max_gap"]],
        }
    )


def reduce_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's posts, in time order, folded by user code into posting gaps."""
    events = read_posts(spark, base_dir).select(
        F.col("user.id").alias("user_id"), parse_post_time("created_at").alias("dt"), "id_str"
    ).filter(F.col("dt").isNotNull())
    return ext.reduce_groups(
        events,
        ["user_id"],
        ["dt", "id_str"],
        _gap_init,
        _gap_step,
        _gap_finish,
        "user_id long, posts long, span_seconds long, max_gap_seconds long",
        merge=_gap_merge,
    )
