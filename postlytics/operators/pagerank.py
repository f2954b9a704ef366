"""Weighted PageRank within each topic, all topics computed together.

Per topic with N nodes (sources and destinations), starting from 1/N:

    r'(v) = (1 - a)/N + a * (sum over u->v of r(u) * w(u,v) / W(u) + D/N)

W(u) is u's total out-weight and D the total rank of nodes without out-edges.
A topic stops at the first round whose sum of |r' - r| is below ``tol``, or
after ``max_iter`` rounds; its ranks then stay fixed.

Two execution paths give the same numbers:

* topics with at most ``local_edges`` edges (a size checked from the data)
  are hashed into buckets and solved with ``applyInPandas``: each bucket runs
  the rounds for all of its topics as one vectorised numpy iteration in one
  task, with no per-round job and no per-topic call;
* larger topics iterate as DataFrame joins and aggregates over all of them at
  once, so a topic never has to fit in one task. Their nodes are numbered
  first, so that rounds move numbers only and never names. Each round's state
  is written to the shared folder and replaces that of the round before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.session import Rounds, run_folder, stored

RANK_SCHEMA = "topic string, source string, rank double"

# Largest topic, in edges, solved inside one task.
LOCAL_EDGE_LIMIT = 200_000
# Edges of small topics solved together in one task, on average.
BUCKET_EDGES = 50_000


def _power_iteration(src, dst, w, node_topic, n_topics, alpha, max_iter, tol):
    """Power iteration over many topics at once, as one block-diagonal graph.

    Every topic keeps its own node count, dangling mass and stopping round:
    a topic's ranks stop changing after the first round whose summed change
    is below ``tol``.
    """
    n_nodes = len(node_topic)
    out_w = np.bincount(src, weights=w, minlength=n_nodes)
    p = w / out_w[src]
    dangling = out_w == 0
    size = np.bincount(node_topic, minlength=n_topics).astype(float)[node_topic]
    r = 1.0 / size
    active = np.ones(n_topics, dtype=bool)
    for _ in range(max_iter):
        contrib = np.bincount(dst, weights=r[src] * p, minlength=n_nodes)
        d = np.bincount(node_topic[dangling], weights=r[dangling], minlength=n_topics)[node_topic]
        new = (1 - alpha) / size + alpha * (contrib + d / size)
        delta = np.bincount(node_topic, weights=np.abs(new - r), minlength=n_topics)
        r = np.where(active[node_topic], new, r)
        active &= ~(delta < tol)
        if not active.any():
            break
    return r


def _rank_bucket(alpha: float, max_iter: int, tol: float):
    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        topic_codes, topics = pd.factorize(pdf["topic"])
        ends = pd.MultiIndex.from_arrays(
            [np.concatenate([topic_codes, topic_codes]),
             np.concatenate([pdf["source"].to_numpy(dtype=object), pdf["destination"].to_numpy(dtype=object)])]
        )
        idx, nodes = pd.factorize(ends)
        m = len(pdf)
        node_topic = nodes.get_level_values(0).to_numpy()
        r = _power_iteration(idx[:m], idx[m:], pdf["w"].to_numpy(dtype=float), node_topic, len(topics),
                             alpha, max_iter, tol)
        return pd.DataFrame({"topic": topics[node_topic], "source": nodes.get_level_values(1), "rank": r})

    return rank


def topic_pagerank(
    edges: DataFrame,
    alpha: float = 0.85,
    max_iter: int = 150,
    tol: float = 1e-9,
    local_edges: int = LOCAL_EDGE_LIMIT,
) -> DataFrame:
    """Ranks ``(topic, source, rank)`` of every node of every topic.

    Topics of at most ``local_edges`` edges are hashed into buckets of about
    ``BUCKET_EDGES`` edges; each bucket is solved in one task as a single
    vectorised iteration over all its topics. Larger topics iterate as
    distributed joins.
    """
    spark = edges.sparkSession
    e = edges.select("topic", "source", "destination", F.col("w").cast("double"))
    e = stored(e, run_folder(spark, "topic-edges"))
    if local_edges <= 0:
        return _distributed(e, alpha, max_iter, tol)
    sizes = e.groupBy("topic").agg(F.count(F.lit(1)).alias("_m"))
    totals = sizes.agg(
        F.coalesce(F.sum(F.when(F.col("_m") <= local_edges, F.col("_m"))), F.lit(0)).alias("small"),
        F.count_if(F.col("_m") > local_edges).alias("large"),
    ).first()
    small = e
    if totals["large"] > 0:
        # each has many edges, so there are few of them
        sized = e.join(F.broadcast(sizes.filter(F.col("_m") > local_edges)), "topic", "left")
        small = sized.filter(F.col("_m").isNull()).drop("_m")
    buckets = max(1, -(-int(totals["small"]) // BUCKET_EDGES), spark.sparkContext.defaultParallelism)
    local = small.groupBy(F.pmod(F.xxhash64("topic"), F.lit(buckets)).alias("_b")).applyInPandas(
        _rank_bucket(alpha, max_iter, tol), RANK_SCHEMA
    )
    if totals["large"] == 0:
        return local
    large = sized.filter(F.col("_m").isNotNull()).drop("_m")
    return local.unionByName(_distributed(large, alpha, max_iter, tol))


def _distributed(e: DataFrame, alpha: float, max_iter: int, tol: float) -> DataFrame:
    spark = e.sparkSession
    folder = run_folder(spark, "pagerank-graph")
    ends = e.select("topic", F.col("source").alias("node"), "w").unionByName(
        e.select("topic", F.col("destination").alias("node"), F.lit(None).cast("double").alias("w"))
    )
    # nodes without out-edges have no out-weight
    nodes = ends.filter(F.col("topic").isNotNull()).groupBy("topic", "node").agg(F.sum("w").alias("out_w"))
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), f"{folder}/nodes")
    sources = nodes.select("topic", F.col("node").alias("source"), F.col("id").alias("src"), "out_w")
    targets = nodes.select("topic", F.col("node").alias("destination"), F.col("id").alias("dst"))
    links = e.join(sources, ["topic", "source"]).join(targets, ["topic", "destination"])
    links = stored(links.select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")), f"{folder}/links")

    # A row per topic: t, one of its nodes' numbers, stands for its name.
    named = stored(
        nodes.groupBy("topic").agg(
            F.min("id").alias("t"),
            F.count(F.lit(1)).cast("double").alias("n"),
            (F.count_if(F.col("out_w").isNull()) / F.count(F.lit(1))).alias("d"),
        ),
        f"{folder}/topics",
    )
    topics = named.select("t", "n", "d", F.lit(False).alias("done"))
    state = nodes.join(named, "topic").select(
        "id", "t", F.col("out_w").isNull().alias("dangling"), (F.lit(1.0) / F.col("n")).alias("r")
    )
    ranks, totals = Rounds(spark, "pagerank"), Rounds(spark, "pagerank-totals")
    state = ranks.keep(state)
    for _ in range(max_iter):
        state = ranks.keep(_round(state, topics, links, alpha))
        topics = totals.keep(_topic_totals(state, topics, tol))
        if topics.filter(~F.col("done")).isEmpty():
            break
    return state.join(nodes, "id").select("topic", F.col("node").alias("source"), F.col("r").alias("rank"))


def _round(state: DataFrame, topics: DataFrame, links: DataFrame, alpha: float) -> DataFrame:
    """The next ranks ``r`` and by how much each has ``moved``; those of topics that are done stay."""
    now = state.select("id", "t", "dangling", "r").join(topics, "t")
    giving = now.filter(~F.col("done") & ~F.col("dangling")).select(F.col("id").alias("src"), "r")
    given = links.join(giving, "src").groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("r") * F.col("p")).alias("c"))
    new = (1 - alpha) / F.col("n") + alpha * (F.coalesce("c", F.lit(0.0)) + F.col("d") / F.col("n"))
    nxt = now.join(given, "id", "left").withColumn("new", F.when(F.col("done"), F.col("r")).otherwise(new))
    return nxt.select("id", "t", "dangling", F.col("new").alias("r"), F.abs(F.col("new") - F.col("r")).alias("moved"))


def _topic_totals(state: DataFrame, topics: DataFrame, tol: float) -> DataFrame:
    """Each topic's nodes ``n``, rank ``d`` of nodes without out-edges, and whether it is ``done``."""
    sums = state.groupBy("t").agg(
        F.sum("moved").alias("moved"),
        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("r"))), F.lit(0.0)).alias("d"),
    )
    return sums.join(topics.select("t", "n", "done"), "t").select(
        "t", "n", "d", (F.col("done") | (F.col("moved") < tol)).alias("done")
    )
