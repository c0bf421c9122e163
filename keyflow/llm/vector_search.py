"""Nearest neighbours by inner product, with vantage-point trees over shards of the vectors.

Inner products become distances by one more component: a vector v of length |v| gets
sqrt(M^2 - |v|^2), where M is the largest length of all, and a query gets 0. The nearest point is
then the one with the largest inner product, and the triangle inequality holds.

Equal vectors collapse first. Only the smallest ids of each can be among the k nearest, so a vector
with a million copies costs one row. The distinct vectors are dealt to shards of bounded size. A
task builds the tree of a shard and searches it for a block of queries. A branch is skipped if the
triangle inequality shows that it can't hold a better point. ``relax`` above 1 skips more: a branch
must promise a distance that is smaller by this factor. 1 searches exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table
from keyflow.session import stage

SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
LEAF_ROWS = 256


class VantageTree:
    """A vantage-point tree in arrays; its leaves hold up to ``LEAF_ROWS`` consecutive points."""

    def __init__(self, points: np.ndarray, seed: int = 0) -> None:
        self.order = np.arange(len(points))
        self.points = points
        self.nodes: list[tuple] = []
        self._random = np.random.default_rng(seed)
        self._build(0, len(points))
        self.points = points[self.order]

    def _build(self, low: int, high: int) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        inside = self.order[low:high]
        centre = self.points[inside[self._random.integers(len(inside))]] if len(inside) else None
        if len(inside) > LEAF_ROWS:
            far = np.sqrt(np.maximum(((self.points[inside] - centre) ** 2).sum(axis=1), 0))
            ranked = np.argsort(far, kind="stable")
            self.order[low:high], far = inside[ranked], far[ranked]
            half = len(inside) // 2
            near, distant = self._build(low, low + half), self._build(low + half, high)
            # Each branch knows the range of distances from the centre that its points lie in.
            self.nodes[at] = (centre, near, distant, (far[0], far[half - 1]), (far[half], far[-1]))
        else:
            self.nodes[at] = (None, low, high)
        return at

    def search(self, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Distances and rows of at least the k nearest points of each query, ties at the end included.

        All queries walk the tree together, so a leaf is compared with every query that needs it at once.
        """
        self._best = np.full((len(queries), k), np.inf)
        self._found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._queries, self._lengths = queries, (queries ** 2).sum(axis=1)
        self._walk(0, np.arange(len(queries)), relax)
        query, row, far = (np.concatenate(c) for c in zip(*self._found, strict=True))
        kept = far <= self._best[query, -1] + 1e-6
        return query[kept], self.order[row[kept]]

    def _walk(self, node: int, active: np.ndarray, relax: float) -> None:
        first, *rest = self.nodes[node]
        if first is None:
            low, high = rest
            points = self.points[low:high]
            squares = (points ** 2).sum(axis=1) + self._lengths[active, None] - 2 * self._queries[active] @ points.T
            far = np.sqrt(np.maximum(squares, 0))
            k = self._best.shape[1]
            merged = np.concatenate([self._best[active], far], axis=1)
            self._best[active] = np.sort(np.partition(merged, k - 1, axis=1)[:, :k], axis=1)
            q, p = np.nonzero(far <= self._best[active, -1:] + 1e-6)
            self._found.append((active[q], low + p, far[q, p]))
            return
        near, distant, near_range, distant_range = rest
        away = np.sqrt(np.maximum(((self._queries[active] - first) ** 2).sum(axis=1), 0))
        bounds = [np.maximum(np.maximum(away - high, low - away), 0) for low, high in (near_range, distant_range)]
        near_first = bounds[0] <= bounds[1]
        for branch, bound, turn in ((near, bounds[0], near_first), (distant, bounds[1], ~near_first),
                                    (distant, bounds[1], near_first), (near, bounds[0], ~near_first)):
            wanted = active[turn & (bound * relax <= self._best[active, -1] + 1e-6)]
            if len(wanted):
                self._walk(branch, wanted, relax)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can be searched.

    Leaves out null and zero vectors, those with a null or non-finite component, and null ids.
    """
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return plain.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 20, relax: float = 1.0) -> DataFrame:
    """The k vectors with the largest inner product for each query, without the query's own id.

    Both tables hold ``vec_id`` and ``embedding`` (arrays of doubles of one length). Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. With fewer than k
    other vectors, all of them are returned. An id that occurs twice counts with each of its vectors.
    """
    spark = vectors.sparkSession
    # A query may find itself among equal vectors, so k + 1 of them are kept.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    few = (vectors.select("vec_id", F.transform("embedding", lambda x: x + F.lit(0.0)).alias("embedding"))
           .withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= k + 1))
    distinct = stage(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    count, longest = distinct.agg(F.count("*"), F.max(square)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shards = -(-count // SHARD_ROWS)
    blocks = -(-queries.count() // QUERY_ROWS) or 1

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    asked = (queries.select(F.col("vec_id").alias("query_id"), "embedding",
                            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")))
    left = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(points: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(wanted):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, q = np.stack(points.embedding.to_numpy()), np.stack(wanted.embedding.to_numpy())
        extra = np.sqrt(np.maximum(longest - (x ** 2).sum(axis=1), 0))
        tree = VantageTree(np.column_stack([x, extra]))
        rows, found = [], tree.search(np.column_stack([q, np.zeros(len(q))]), k + 1, relax)
        # Row by row, so that equal vectors get equal scores.
        scores = np.array([np.dot(q[a], x[b]) for a, b in zip(*found, strict=True)])
        ids, query_ids = points.ids.to_numpy(), wanted.query_id.to_numpy()
        for a, b, score in zip(*found, scores, strict=True):
            rows += [(query_ids[a], i, score) for i in ids[b] if i != query_ids[a]]
        out = pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
        return out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    found = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth of them."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
