"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postlytics.session import Rounds


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every end of ``edges`` (columns a, b of one type); the smallest node names its component.

    Alternates two rewirings until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each round
    is stored in the shared run folder and replaces the one before it; the number
    of rounds grows with the logarithm of the longest path. A node whose only
    edge leads to itself is in no row.
    """
    rounds = Rounds(edges.sparkSession, "components")
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = rounds.keep(edges.filter("a <> b").select(a, b).distinct())
    state = _digest(links)
    while True:
        both = links.union(links.select("b", "a"))
        # Merge joins keep the rounds off the driver, which would otherwise collect and send out a table in each.
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")).hint("merge")
        # the row with b = m hands over the node itself, once
        large = both.join(least, "a").filter("b > a OR b = m").select(F.greatest("a", "b").alias("a"), F.col("m").alias("b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("m")).hint("merge")
        moved = F.array(*(F.struct(F.col(c).alias("a"), F.col("m").alias("b")) for c in "ab"))
        links = rounds.keep(large.join(smallest, "a").select(F.inline(moved)).filter("a <> b").distinct())
        now = _digest(links)
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _digest(links: DataFrame) -> Row:
    """The number of rows and the sum of their hashes."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
