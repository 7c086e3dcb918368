"""Exact search for the largest inner products with ball trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

LEAF = 64
QUERY_BLOCK = 8192


class BallTree:
    """Balls around halves of halves of the vectors, down to ``LEAF`` of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.nodes: list[tuple[np.ndarray, float, np.ndarray | None, int, int]] = []
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        center = own.mean(axis=0)
        away = ((own - center) ** 2).sum(axis=1)
        at = len(self.nodes)
        radius = float(np.sqrt(away.max()))
        self.nodes.append((center, radius, rows, -1, -1))
        if len(rows) > LEAF and radius > 0:
            pole = own[away.argmax()]
            other = own[((own - pole) ** 2).sum(axis=1).argmax()]
            order = np.argsort(own @ (other - pole), kind="stable")
            half = len(rows) // 2
            left, right = self._build(rows[order[:half]]), self._build(rows[order[half:]])
            self.nodes[at] = (center, radius, None, left, right)
        return at

    def search(self, query_id: int, query: np.ndarray, k: int, best: list[tuple[int, int]], floor: float) -> None:
        """Improve ``best``, a heap of up to ``k`` ``(score, -id)``.  Nodes are opened in
        the order of the largest product that their ball allows, until none can
        reach the k-th score; ``floor`` is a score that k others are known to reach."""
        norm = float(np.sqrt(query @ query))

        def bound(node: int) -> float:
            center, radius = self.nodes[node][:2]
            return float(query @ center) + norm * radius + 1e-6 * (1 + norm * (radius + abs(center).max()))

        queue = [(-bound(0), 0)]
        while queue:
            reach, node = heapq.heappop(queue)
            if -reach < max(floor, best[0][0] if len(best) == k else -np.inf):
                return
            _, _, rows, left, right = self.nodes[node]
            if rows is None:
                heapq.heappush(queue, (-bound(left), left))
                heapq.heappush(queue, (-bound(right), right))
                continue
            scores = self.vectors[rows] @ query
            least = max(floor, best[0][0] if len(best) == k else -np.inf)
            for i in np.flatnonzero(scores >= least).tolist():
                entry = (int(scores[i]), -int(self.ids[rows[i]]))
                if -entry[1] == query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _floors(ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For each query the k-th best score among the other queries, a start for all shards."""
    floors = np.full(len(ids), -np.inf)
    if len(ids) > k:
        for i in range(0, len(ids), 1024):
            scores = queries[i: i + 1024] @ queries.T
            scores[ids[i: i + 1024, None] == ids[None, :]] = -np.inf
            floors[i: i + 1024] = np.partition(scores, -k, axis=1)[:, -k]
    return floors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _search(batches: Iterator[pa.RecordBatch], block: tuple, k: int) -> Iterator[pa.RecordBatch]:
    ids, queries, floors = block
    best: list[list[tuple[int, int]]] = [[] for _ in ids]
    for batch in batches:
        if len(batch):
            tree = BallTree(batch.column(0).to_numpy(), _matrix(batch.column(1), queries.shape[1]))
            for i, query in enumerate(queries):
                tree.search(int(ids[i]), query, k, best[i], floors[i])
    rows = [(int(q), -i, s) for q, found in zip(ids, best) for s, i in found]
    yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)],
                                     ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding", block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` other rows with the
    largest inner products, ties to the smaller id.

    Vectors must hold whole numbers small enough that products stay below 2**53.
    Queries go out in blocks of about ``block``; every shard of the vectors
    searches its own ball trees and returns at most ``k`` rows per query.  All
    searches of a block start from the k-th score among the block's own queries,
    and a shard's trees hand on the score they have reached.

    Rows with a null id, vector or component take no part, nor do non-finite
    ones.  Only vectors of equal length are compared.  A repeated query id is
    asked once, with its smallest vector; other repeated rows each count.  Other
    columns are not read.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where("id is not null and v is not null and size(v) > 0")
            .where(F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))))
    queries = rows.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    sizes = queries.groupBy(F.size("v").alias("width")).count().collect()
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for width, count in sizes:
        parts = -(-count // block)
        shard = rows.where(F.size("v") == width).select("id", "v")
        for part in range(parts):
            own = (queries.where((F.size("v") == width) & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part))
                   .toArrow().combine_chunks())
            if not len(own):
                continue
            ids, matrix = own.column("id").to_numpy(), _matrix(own.column("v").combine_chunks(), width)
            shared = spark.sparkContext.broadcast((ids, matrix, _floors(ids, matrix, k)))
            found = found.unionByName(shard.mapInArrow(
                lambda it, shared=shared: _search(it, shared.value, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth of the ``embeddings``, in steps of 1/256."""
    table = read_table(spark, root, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return top_products(table.where(finite).select("vec_id", whole.alias("embedding")), F.col("vec_id") % 50 == 0)
