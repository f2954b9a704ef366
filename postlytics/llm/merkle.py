"""Merkle manifest of a document table: one hash tree per language, joined under one root.

A changed, missing or added document changes the root, and the siblings on a
document's way to the root prove that it belongs to the table. Trees are cut
into aligned subtrees of ``WIDTH`` leaves. Each subtree is one row, its nodes in
van Emde Boas order: the upper half of its levels first, then every lower
subtree, each laid out the same way. The roots of the subtrees are the leaves of
the next tier, so a table of any size takes a few tiers, and no task holds more
than a subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, _parse_datatype_string

from postlytics.session import run_folder, stored

FANOUT = 8
#: Levels between the leaves and the root of a stored subtree.
HEIGHT = 4
WIDTH = FANOUT**HEIGHT
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_HEX = 64  # characters of a digest
_RUN = FANOUT * _HEX
_PATH = "left array<string>, right array<string>, subroot string, root string"


@cache
def layout(levels: int) -> tuple[np.ndarray, ...]:
    """Where each node of a full tree with ``levels`` levels is stored, by depth from the root."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = layout(levels // 2), layout(levels - levels // 2)
    size = sum(map(len, lower))
    starts = sum(map(len, upper)) + size * np.arange(len(upper[-1]) * FANOUT)
    return upper + tuple((starts[:, None] + places).ravel() for places in lower)


def _digest(text: bytes) -> bytes:
    return sha256(text).hexdigest().encode()


def subtree(leaves: np.ndarray, height: int) -> np.ndarray:
    """All digests over up to ``FANOUT ** height`` leaf digests, in the order of ``layout``; missing nodes are empty."""
    places = layout(height + 1)
    nodes = np.zeros(sum(map(len, places)), f"S{_HEX}")
    nodes[places[height][: len(leaves)]] = leaves
    n = len(leaves)
    for depth in range(height, 0, -1):
        below = nodes[places[depth][:n]].tobytes()
        n = -(-n // FANOUT)
        nodes[places[depth - 1][:n]] = [_digest(below[i : i + _RUN]) for i in range(0, len(below), _RUN)]
    return nodes


class StoredSubtree:
    """The siblings of any node of a stored subtree, found by address."""

    def __init__(self, nodes: bytes, n: int):
        stored_nodes = np.frombuffer(nodes, f"S{_HEX}")
        self.height = next(h for h in range(HEIGHT + 1) if sum(map(len, layout(h + 1))) == len(stored_nodes))
        self.levels = [b""] * (self.height + 1)
        for depth in range(self.height, -1, -1):
            self.levels[depth] = stored_nodes[layout(self.height + 1)[depth][:n]].tobytes()
            n = -(-n // FANOUT)

    def leaf(self, i: int) -> bytes:
        return self.levels[-1][i * _HEX : (i + 1) * _HEX]

    def siblings(self, depth: int, i: int) -> tuple[bytes, bytes]:
        """Digests left and right of node ``i`` at ``depth`` within its run."""
        run, at = i // FANOUT * _RUN, i * _HEX
        return self.levels[depth][run:at], self.levels[depth][at + _HEX : run + _RUN]

    def way_up(self, i: int) -> Iterator[tuple[bytes, bytes]]:
        """Siblings of leaf ``i`` and of each node above it, up to the root of the subtree."""
        for depth in range(self.height, 0, -1):
            yield self.siblings(depth, i)
            i //= FANOUT


def numbered(rows: DataFrame, tree: str, order: list[str], path: str) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 within ``tree`` by ``order``, and ``total``, the rows of the tree.

    Rows are sorted by range over all tasks and stored with their place in the
    task. Counts per task and tree turn these into ranks, so that a tree with
    most of the rows takes many tasks.
    """
    placed = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = stored(placed.withColumn("_at", F.monotonically_increasing_id()), path)
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    runs = placed.groupBy(tree, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(tree)
    before = F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        tree, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("total")
    )
    return placed.join(runs, [tree, "_task"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def subtrees(leaves: DataFrame) -> DataFrame:
    """One row per aligned subtree of ``leaves`` (tree, rank, total, digest): tree, part, total, n, nodes, top.

    ``top`` is the digest of its root. Further columns of the leaves become arrays in leaf order.
    """
    carried = [f for f in leaves.schema.fields if f.name not in ("tree", "rank", "total", "digest")]
    schema = StructType(
        _parse_datatype_string("tree string, part long, total long, n int, nodes binary, top string").fields
        + [StructField(f.name, ArrayType(f.dataType)) for f in carried]
    )

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank").combine_chunks()
        total, n = group["total"][0].as_py(), group.num_rows
        height = HEIGHT if total > WIDTH else next(h for h in range(HEIGHT + 1) if FANOUT**h >= n)
        nodes = subtree(group["digest"].to_numpy().astype(f"S{_HEX}"), height)
        arrays = [
            pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.concat_arrays(group[f.name].chunks)) for f in carried
        ]
        row = [group["tree"][0].as_py(), group["part"][0].as_py(), total, n, nodes.tobytes(), nodes[0].decode()]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.string()]
        return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(row, types)] + arrays, schema.names)

    parts = leaves.withColumn("part", F.expr(f"rank div {WIDTH}"))
    return parts.groupBy("tree", "part").applyInArrow(build, schema)


def tiers(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Stored subtrees over ``leaves``, then over their roots, until each tree has one root."""
    found: list[DataFrame] = []
    while True:
        tier = stored(subtrees(leaves), f"{folder}/{len(found)}")
        found.append(tier)
        going_on = tier.filter(F.col("total") > WIDTH)
        if going_on.isEmpty():
            return found
        leaves = going_on.select(
            "tree", F.col("part").alias("rank"), F.ceil(F.col("total") / WIDTH).alias("total"), F.col("top").alias("digest")
        )


def ways_up(tier: DataFrame, above: DataFrame) -> DataFrame:
    """Siblings from each leaf of ``tier`` to the root: tree, part (the leaf's rank), and the columns of ``_PATH``.

    ``above`` holds the same for the roots of the subtrees, by tree and part.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                kept, n = StoredSubtree(row["nodes"], row["n"]), row["n"]
                ways = [list(kept.way_up(i)) for i in range(n)]
                sides = [[[w[side].decode() for w in way] + row[name] for way in ways] for side, name in enumerate(("left", "right"))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["tree"]] * n, pa.string()),
                        pa.array(range(row["part"] * WIDTH, row["part"] * WIDTH + n), pa.int64()),
                        *[pa.array(side, pa.list_(pa.string())) for side in sides],
                        *[pa.array([row[c]] * n, pa.string()) for c in ("subroot", "root")],
                    ],
                    ["tree", "part", "left", "right", "subroot", "root"],
                )

    joined = tier.select("tree", "part", "n", "nodes").join(above, ["tree", "part"])
    return joined.mapInArrow(walk, f"tree string, part long, {_PATH}")


def document_digest(text: Column | None = None) -> Column:
    """SHA-256 of a document's fields: ``-`` for a null, else the number of UTF-8 bytes, ``:`` and the value."""
    values = [text if name == "text" and text is not None else F.col(name) for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def proven(tier: DataFrame, above: DataFrame) -> DataFrame:
    """Each document's proof, and the root that follows from its digest and that proof.

    Where ``altered`` is not null it stands in for the document's digest, as
    when a changed copy is checked against the manifest.
    """

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _proofs(batch.slice(i, 1).to_pylist()[0])

    joined = tier.drop("total", "top").join(above, ["tree", "part"])
    return joined.mapInArrow(
        prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )


def _proofs(row: dict) -> pa.RecordBatch:
    kept = StoredSubtree(row["nodes"], row["n"])
    above = [(left.encode(), right.encode()) for left, right in zip(row["left"], row["right"])]

    @cache
    def proof(depth: int, i: int) -> bytes:
        """All siblings from node ``i`` at ``depth`` to the root."""
        if depth == 0:
            return b"".join(left + right for left, right in above)
        return b"".join(kept.siblings(depth, i)) + proof(depth - 1, i // FANOUT)

    @cache
    def fold(depth: int, i: int, digest: bytes) -> bytes:
        """The root that follows when node ``i`` at ``depth`` has ``digest``."""
        if depth:
            left, right = kept.siblings(depth, i)
            return fold(depth - 1, i // FANOUT, _digest(left + digest + right))
        for left, right in above:
            digest = _digest(left + digest + right)
        return digest

    n, height = row["n"], kept.height
    leaves = [kept.leaf(i) for i in range(n)]
    given = [leaf if other is None else other.encode() for leaf, other in zip(leaves, row["altered"])]
    columns = [
        [leaf.decode() for leaf in leaves],
        [row["subroot"]] * n,
        [row["root"]] * n,
        [sha256(proof(height, i)).hexdigest() for i in range(n)],
        [fold(height, i, digest).decode() for i, digest in enumerate(given)],
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(row["doc_id"], pa.int64()), *[pa.array(c, pa.string()) for c in columns]],
        ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"],
    )


def manifest(docs: DataFrame, altered_text: Column | None = None) -> DataFrame:
    """Every document's digest, the roots above it, its proof, and whether the document given still leads to the root.

    Leaves stand by ``doc_id`` (null first), rows with equal ids by their
    digest; each row is a leaf of its own. Languages stand in the order of their
    UTF-8 bytes, null first. ``altered_text`` is the text of the copy to check,
    null where it is the document itself. Other columns don't matter; an empty
    table gives no rows.
    """
    folder = run_folder(docs.sparkSession, "merkle")
    altered = F.lit(None).cast("string") if altered_text is None else F.when(altered_text.isNotNull(), document_digest(altered_text))
    # A leading mark keeps a null language apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), document_digest().alias("digest"), altered.alias("altered"))
    leaves = numbered(stored(leaves, f"{folder}/leaves"), "tree", ["doc_id", "digest"], f"{folder}/ranked")
    languages = tiers(leaves, f"{folder}/documents")

    tops = [
        tier.filter(F.col("total") <= WIDTH).select(F.lit("").alias("tree"), F.col("tree").alias("language"),
                                                     F.col("top").alias("digest"), F.lit(i).alias("tier"))
        for i, tier in enumerate(languages)
    ]
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.union(more)
    subroots = numbered(subroots, "tree", ["language"], f"{folder}/subroots")
    over = tiers(subroots.select("tree", "rank", "total", "digest"), f"{folder}/languages")
    none = F.array().cast("array<string>")
    ways = over[-1].select("tree", "part", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), F.col("top").alias("root"))
    for tier in reversed(over):
        ways = ways_up(tier, ways)
    ways = subroots.select("language", "digest", "tier", F.col("rank").alias("part")).join(ways.drop("tree", "subroot"), "part")
    ways = stored(
        ways.select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("part"), "left", "right",
                    F.col("digest").alias("subroot"), "root", "tier"),
        f"{folder}/ways",
    )

    above = None
    for i, tier in reversed(list(enumerate(languages))):
        ends_here = ways.filter(F.col("tier") == i).drop("tier")
        above = ends_here if above is None else ends_here.unionByName(above)
        if i:
            above = ways_up(tier, above)
    return proven(languages[0], above).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which a third has its text lower-cased.

    The copies show that a change is noticed: ``verified`` is false where
    lower-casing A to Z changed the text.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return manifest(docs, F.when(changed, F.translate("text", upper, upper.lower())))
