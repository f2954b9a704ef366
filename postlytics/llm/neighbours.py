"""Nearest neighbours by cosine: inverted lists scanned with adaptive numbers of dimensions.

Vectors are scaled to unit length and turned by one random rotation, which
spreads every distance evenly over the dimensions. They stand in the list of
their nearest centroid. A search visits the lists next to the query and reads
their vectors a block of columns at a time: a partial distance too large for a
neighbour, by a hypothesis test, ends the comparison early. What is left is
compared exactly, on the original vectors and in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.text_arrays import map_rows
from postlytics.llm.vectors import matrix, usable_vectors, vector_length
from postlytics.session import run_folder, stored

#: Vectors that fit the centroids and bound the distance of each query's neighbours; drawn by a hash of the vector.
SAMPLE = 20_000
#: Vectors per list, as long as there are no more than MAX_LISTS lists.
PER_LIST, MAX_LISTS = 1024, 4096
#: Most vectors and most queries compared in one piece of work; longer lists are split.
PIECE = 4096
#: Queries that set the number of lists to visit, and the share of their neighbours these lists must hold.
TRIALS, WANTED_RECALL = 256, 0.97
#: Column blocks of a rotated vector.
BLOCKS = 4
#: Standard deviations by which a partial distance must exceed its expectation to end a comparison.
DOUBT = 3.0


@dataclass(frozen=True)
class Index:
    """What a search needs besides the lists themselves: rotation, unit centroids and the sampled unit vectors."""

    length: int
    rotation: np.ndarray
    centroids: np.ndarray
    sample: np.ndarray

    @property
    def columns(self) -> list[slice]:
        ends = np.linspace(0, self.length, min(BLOCKS, self.length) + 1).astype(int)
        return [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]

    @property
    def allowed(self) -> list[float]:
        """Largest share of a squared distance in the first columns, block by block, that chance explains."""
        shares = np.array([c.stop for c in self.columns]) / self.length
        spread = np.sqrt(2 * shares * (1 - shares) / (self.length + 2))
        return (shares + DOUBT * spread + 1e-5).tolist()

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        return (unit(vectors) @ self.rotation).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    # the largest entry is divided out first, so that squares neither overflow nor vanish
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def fit_centroids(vectors: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    """``n`` unit centroids of unit ``vectors``, by spherical k-means from evenly drawn starts."""
    centroids = vectors[np.random.default_rng(5).choice(len(vectors), n, replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(vectors, len(vectors) // 4096 + 1)])
        order = np.argsort(nearest, kind="stable")
        filled, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(vectors[order], starts, axis=0)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids[filled] = np.where(sizes > 0, sums / np.maximum(sizes, 1e-12), centroids[filled])
    return centroids


def distinct_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """(embedding, ids): every different vector with the ``copies`` smallest ids that have it.

    More copies can't be among the neighbours of anything, so a vector that
    makes up much of a table is one row from here on.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    first = rows.withColumn("_copy", F.row_number().over(order)).filter(F.col("_copy") <= copies)
    return first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def fit_index(vectors: DataFrame, length: int) -> Index:
    """Fit rotation and centroids on a bounded sample of the different ``vectors``."""
    n = vectors.count()
    drawn = vectors.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(SAMPLE).toArrow()
    sample = unit(matrix(drawn["embedding"].combine_chunks(), length)).astype(np.float32)
    rotation, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((length, length)))
    lists = max(1, min(n // PER_LIST, MAX_LISTS, len(sample) // 4))
    return Index(length, rotation, fit_centroids(sample, lists), sample)


def closest(query: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each query, ties to the smaller ``tie``, in order."""
    order = np.lexsort((tie, -score, query))
    starts = np.flatnonzero(np.r_[True, np.diff(query[order]) != 0][: len(order)])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < k]


def possible_neighbours(index: Index, queries: np.ndarray, limits: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of rotated rows that no test on their first columns sets apart.

    ``limits`` are squared distances that a neighbour of each query stays within.
    """
    (first, *others), (bound, *bounds) = index.columns, index.allowed
    q, v = queries[:, first], vectors[:, first]
    far = (q * q).sum(axis=1)[:, None] + (v * v).sum(axis=1) - 2 * q @ v.T
    a, b = np.nonzero(far <= bound * limits[:, None])
    far = far[a, b]
    for columns, bound in zip(others, bounds):
        q, v = np.ascontiguousarray(queries[:, columns]), np.ascontiguousarray(vectors[:, columns])
        apart = q[a] - v[b]
        far = far + np.einsum("ij,ij->i", apart, apart)
        near = far <= bound * limits[a]
        a, b, far = a[near], b[near], far[near]
    return a, b


def compare_lists(queries: DataFrame, lists: DataFrame, index: Index, k: int) -> DataFrame:
    """(key, ids, score) of up to ``k`` vectors per query and piece of a list.

    ``queries`` (key, embedding, reach, list) meet ``lists`` (ids, embedding,
    list). A list is cut into pieces of about ``PIECE`` vectors, and so are the
    queries that visit it, so no task holds more whatever a list's size.
    """
    shared = queries.sparkSession.sparkContext.broadcast(index)

    def sizes(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PIECE).cast("int").alias(name))

    # A row per list is little to send to every task. The visitors are not: each stands in many lists, which Spark's estimate leaves out.
    pieces = F.broadcast(sizes(lists, "parts").join(sizes(queries, "turns"), "list"))

    def piece(rows: DataFrame, own: str, name: str, other: str, repeated: str) -> DataFrame:
        rows = rows.join(pieces, "list").withColumn(name, F.pmod(F.xxhash64("embedding"), F.col(own)).cast("int"))
        return rows.withColumn(repeated, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("parts", "turns")

    def compare(visitors: pa.Table, members: pa.Table) -> pa.Table:
        index = shared.value
        found = [pa.array([], t) for t in (pa.int64(), pa.list_(pa.int64()), pa.float64())]
        if len(visitors) and len(members):
            q, v = (matrix(t["embedding"].combine_chunks(), index.length) for t in (visitors, members))
            turned_q, turned_v = index.turned(q), index.turned(v)
            q, v, limits = unit(q), unit(v), visitors["reach"].to_numpy()
            ids = members["ids"].combine_chunks()
            least = ids.flatten().to_numpy()[np.r_[0, np.cumsum(ids.value_lengths().to_numpy())[:-1]]]
            pairs = []
            for lo in range(0, len(q), 256):
                a, b = possible_neighbours(index, turned_q[lo : lo + 256], limits[lo : lo + 256], turned_v)
                a += lo
                score = np.concatenate([(q[a[i : i + 8192]] * v[b[i : i + 8192]]).sum(axis=1) for i in range(0, len(a) + 1, 8192)])
                best = closest(a, score, least[b], k)
                pairs.append((a[best], b[best], score[best]))
            a, b, score = map(np.concatenate, zip(*pairs))
            found = [visitors["key"].combine_chunks().take(pa.array(a)), ids.take(pa.array(b)), pa.array(score)]
        return pa.Table.from_arrays(found, ["key", "ids", "score"])

    at = ["list", "part", "turn"]
    visitors = piece(queries, "turns", "turn", "parts", "part").groupBy(*at)
    members = piece(lists, "parts", "part", "turns", "turn").groupBy(*at)
    return visitors.cogroup(members).applyInArrow(compare, "key long, ids array<long>, score double")


def with_lists(rows: DataFrame, index: Index, visits: int, k: int) -> DataFrame:
    """Add ``lists``, the ``visits`` nearest lists in order, and ``reach``, a squared distance that ``k`` sampled vectors are within."""
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def place(batch: pa.StructArray) -> dict[str, pa.Array]:
        index, lists, reach = shared.value, [], []
        for lo in range(0, len(batch), 512):
            vectors = unit(matrix(batch.slice(lo, 512).field("embedding"), index.length)).astype(np.float32)
            near = vectors @ index.centroids.T
            first = np.argpartition(-near, min(visits, near.shape[1]) - 1, axis=1)[:, :visits]
            order = np.argsort(-np.take_along_axis(near, first, axis=1), axis=1, kind="stable")
            lists += np.take_along_axis(first, order, axis=1).tolist()
            if k:
                known = vectors @ index.sample.T
                enough = known.shape[1] >= k
                least = np.partition(known, -k, axis=1)[:, -k] if enough else np.full(len(vectors), -1.0)
                reach += np.maximum(2 - 2 * least + 1e-5, 1e-5).tolist()
        return {"lists": pa.array(lists, pa.list_(pa.int32())), "reach": pa.array(reach or [0.0] * len(batch), pa.float64())}

    return map_rows(rows, place, "lists array<int>, reach double")


def lists_to_visit(lists: DataFrame, queries: DataFrame, index: Index, k: int) -> int:
    """The number of nearest lists that hold ``WANTED_RECALL`` of the true neighbours of up to ``TRIALS`` queries.

    These queries are compared with every vector, which also measures what the search will find.
    """
    drawn = queries.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(TRIALS).toArrow()
    trial = unit(matrix(drawn["embedding"].combine_chunks(), index.length)).astype(np.float32)
    shared = queries.sparkSession.sparkContext.broadcast(trial)

    def best(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                part = batch.slice(lo, 4096)
                near = unit(matrix(part.column(0), index.length)).astype(np.float32) @ shared.value.T
                top = np.argsort(-near, axis=0, kind="stable")[:k].T
                number = np.repeat(np.arange(len(top)), top.shape[1])
                score = np.take_along_axis(near.T, top, axis=1).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number), pa.array(score.astype(float)), part.column(1).take(pa.array(top.ravel()))], ["trial", "score", "list"]
                )

    order = Window.partitionBy("trial").orderBy(F.desc("score"))
    found = lists.select("embedding", "list").mapInArrow(best, "trial long, score double, list int")
    rows = found.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= k).select("trial", "list").collect()
    by_list = np.argsort(np.argsort(-(trial @ index.centroids.T), axis=1, kind="stable"), axis=1)
    needed = np.sort([by_list[r.trial, r.list] for r in rows])
    return int(needed[min(len(needed) - 1, int(np.ceil(WANTED_RECALL * len(needed))))]) + 1


def nearest_neighbours(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows nearest to each query by cosine: query_id, rank from 1, vec_id, score.

    Both tables hold (vec_id, embedding); a query is no neighbour of itself, by
    its ``vec_id``. Ties go to the smaller ``vec_id``. Vectors that are null,
    empty, zero or hold null or non-finite entries take no part; with fewer than
    ``k`` others, all are returned. Rows repeated as a whole count once. Vectors
    of different lengths are an error. A few neighbours may be missed, see
    ``WANTED_RECALL``; scores are exact.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "neighbours")
    rows, queries = (
        usable_vectors(t.select("vec_id", "embedding")).filter(F.exists("embedding", lambda c: c != 0)).distinct() for t in (rows, queries)
    )
    length = vector_length(rows.union(queries))
    if not length or queries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = stored(distinct_vectors(rows, k + 1), f"{folder}/vectors")
    index = fit_index(vectors, length)
    lists = with_lists(vectors, index, 1, 0).select("ids", "embedding", F.col("lists")[0].alias("list"))
    lists = stored(lists, f"{folder}/lists")
    asked = stored(queries.groupBy("embedding").agg(F.min("vec_id").alias("key")), f"{folder}/queries")
    visits = lists_to_visit(lists, asked, index, k + 1)

    def nearest(asked: DataFrame, visits: int, within: float | None = None) -> DataFrame:
        """(key, near): the ``k + 1`` nearest ids in the lists visited, in order."""
        visitors = with_lists(asked, index, visits, k + 1)
        reach = F.col("reach") if within is None else F.lit(within)
        visitors = visitors.select("key", "embedding", reach.alias("reach"), F.explode("lists").alias("list"))
        best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
        pairs = compare_lists(visitors, lists, index, k + 1).select("key", "score", F.explode("ids").alias("vec_id"))
        pairs = pairs.withColumn("_place", F.row_number().over(best)).filter(F.col("_place") <= k + 1)
        return pairs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("_place", "vec_id", "score"))).alias("near"))

    near = stored(nearest(asked, visits), f"{folder}/near")
    enough = near.filter(F.size("near") > k)
    # Queries left with too few neighbours see every list, and no comparison ends early.
    short = asked.join(enough, "key", "left_anti")
    if not short.isEmpty():
        near = enough.union(nearest(short, len(index.centroids), within=1e9))
    found = queries.join(asked, "embedding").join(near, "key").select(F.col("vec_id").alias("query_id"), "near")
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    placed = found.select("query_id", F.posexplode(others).alias("at", "n"))
    return placed.select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", "n.score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_neighbours(rows.filter(F.col("vec_id") % 50 == 0), rows)
