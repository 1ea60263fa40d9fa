"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt into shards and each shard gets a tree: a node splits its vectors
by their distance to one of them, the vantage point. A search skips the side of a
node that, by the triangle inequality, holds nothing nearer than what it has found.
``factor`` relaxes this: with 1 nothing near is missed, with less more is skipped.

Distances need a metric, so each vector gets one more component that lengthens it to
the longest vector's norm. Then the nearest vectors are those with the largest inner
product, whatever the query's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.common import stored

SHARD_ROWS = 20_000
LEAF_ROWS = 512
#: Queries that search a shard together.
QUERY_ROWS = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Tree:
    """A vantage-point tree over ``points``; ``order`` lists their places leaf by leaf."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.points, self.order, self.leaf_rows = points, np.arange(len(points)), leaf_rows
        self.root = self._grow(0, len(points))

    def _grow(self, start: int, end: int) -> tuple:
        if end - start <= self.leaf_rows:
            return start, end, None
        own = self.order[start:end]
        point = self.points[own[0]]
        distance = _distances(point[None], self.points[own])[0]
        sort = np.argsort(distance, kind="stable")
        self.order[start:end], distance = own[sort], distance[sort]
        half = (end - start) // 2
        # the inner half reaches up to one distance, the outer half begins at another
        return start, end, (point, distance[half - 1], distance[half],
                            self._grow(start, start + half), self._grow(start + half, end))

    def search(self, queries: np.ndarray, k: int, factor: float, leaf) -> None:
        """Call ``leaf(rows of queries, places of points)`` for all leaves that may hold one of the k nearest.

        ``leaf`` returns the distance of the k-th nearest so far for those rows.
        """
        reach = np.full(len(queries), np.inf)

        def visit(node: tuple, rows: np.ndarray) -> None:
            start, end, inner = node
            if not len(rows):
                return
            if inner is None:
                reach[rows] = leaf(rows, self.order[start:end])
                return
            point, near, far, low, high = inner
            distance = _distances(queries[rows], point[None])[:, 0]
            inside = distance < (near + far) / 2
            visit(low, rows[inside])
            visit(high, rows[~inside])
            # a little slack, for rounding
            visit(high, rows[inside & (far - distance <= factor * reach[rows] + 1e-6)])
            visit(low, rows[~inside & (distance - near <= factor * reach[rows] + 1e-6)])
        visit(self.root, np.arange(len(queries)))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, factor: float, norm: float) -> tuple[np.ndarray, ...]:
    """(query_id, vec_id, score) of the k best vectors of one shard for each query, its own row left out."""
    lengths = (vectors ** 2).sum(axis=1)
    tree = Tree(np.column_stack([vectors, np.sqrt(np.maximum(norm * norm - lengths, 0))]))
    sizes = (queries ** 2).sum(axis=1)
    # queries are scaled to the same norm; their order of vectors stays the same
    scaled = np.column_stack([queries * (norm / np.sqrt(sizes))[:, None], np.zeros(len(queries))])
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def leaf(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        score = queries[rows] @ vectors[places].T
        score[query_ids[rows][:, None] == ids[places]] = -np.inf
        score = np.concatenate([best[rows], score], axis=1)
        own = np.concatenate([found[rows], np.broadcast_to(ids[places], (len(rows), len(places)))], axis=1)
        order = np.lexsort((own, -score), axis=1)[:, :k]
        best[rows], found[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(own, order, 1)
        cosine = best[rows, -1] / np.sqrt(sizes[rows]) * norm
        return np.sqrt(np.maximum(2 * norm * norm - 2 * cosine, 0))
    tree.search(scaled, k, factor, leaf)
    query, place = np.nonzero(best > -np.inf)
    return query_ids[query], found[query, place], best[query, place]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _search(k: int, factor: float, norm: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["query_id", "vec_id", "score"]
    for batch in batches:
        for row in range(len(batch)):
            ids, vectors, query_ids, queries = (batch.column(i).slice(row, 1).flatten() for i in range(4))
            found = search_shard(ids.to_numpy(), _matrix(vectors), query_ids.to_numpy(), _matrix(queries), k, factor, norm)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=names)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each of ``queries``, itself left out.

    Columns: query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.
    Both tables have ``key`` and ``vector``. Vectors that aren't usable() take no part,
    and only vectors with as many components are compared. Repeated keys count as one
    row each. Every block of queries meets every shard, in a task of its own.
    """
    def sides(df: DataFrame) -> DataFrame:
        df = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        return df.filter(usable(F.col("v"))).withColumn("size", F.size("v"))

    def packed(df: DataFrame, rows: int, name: str) -> DataFrame:
        blocks = df.groupBy("size").agg(F.ceil(F.count("*") / rows).alias("blocks"))
        block = F.pmod(F.xxhash64("id"), F.col("blocks"))
        return stored(df.join(F.broadcast(blocks), "size").groupBy("size", block.alias(name))
                      .agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("rows"))
                      .select("size", name, F.col("rows.id").alias(f"{name}_ids"), F.col("rows.v").alias(f"{name}_vectors")), name)

    all_vectors = sides(vectors)
    norm = all_vectors.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))).first()[0]
    shards, blocks = packed(all_vectors, SHARD_ROWS, "shard"), packed(sides(queries), QUERY_ROWS, "block")
    met = shards.join(blocks, "size").select("shard_ids", "shard_vectors", "block_ids", "block_vectors")
    found = met.repartition(F.xxhash64(F.get("shard_ids", F.lit(0)), F.get("block_ids", F.lit(0)))).mapInArrow(
        partial(_search, k, factor, norm or 1.0), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
