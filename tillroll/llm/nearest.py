"""Approximate nearest neighbours by cosine, with a vantage-point tree per shard.

Vectors are scaled to length one, where the distance of two points falls as
their cosine rises and obeys the triangle inequality.  Each node of a tree
splits its points by their distance to a vantage point, and a search skips the
half that the inequality rules out.  In many dimensions that is rarely any, so
the bound is scaled by ``relax``: 1 restores exact search, larger values skip
halves that could only hold a neighbour by a small margin.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8000
QUERY_ROWS = 4000
LEAF = 64
SPARE = 4  # distinct vectors kept beyond those asked for, before the exact scores


class VantageTree:
    """A balanced tree over unit vectors, held in lists by node."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.nodes: list[tuple] = []
        pick = np.random.default_rng(len(points))
        todo = [(np.arange(len(points)), None)]
        while todo:
            own, parent = todo.pop()
            at = len(self.nodes)
            if parent is not None:
                self.nodes[parent[0]][parent[1]] = at
            if len(own) <= LEAF:
                self.nodes.append([own, None, None, None])
                continue
            vantage = own[pick.integers(len(own))]
            far = distances(points[own], points[vantage:vantage + 1])[:, 0]
            order = np.argsort(far, kind="stable")
            half = len(own) // 2
            self.nodes.append([vantage, None, None, far[order[half]]])
            todo += [(own[order[:half]], (at, 1)), (own[order[half:]], (at, 2))]

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest points found of each query: distances (infinite if fewer) and positions.

        Queries go down together.  The first pass takes each to the leaf it
        falls into, which gives a first bound; the second visits all nodes
        that the bounds leave open.
        """
        best = np.full((len(queries), k), np.inf)
        at = np.zeros((len(queries), k), np.int64)
        home = np.zeros(len(queries), np.int64)
        for first in (True, False):
            todo = [(0, np.arange(len(queries)))]
            while todo:
                node, own = todo.pop()
                if not len(own):
                    continue
                where, inner, outer, radius = self.nodes[node]
                if inner is None:
                    own = own if first else own[home[own] != node]
                    home[own] = node if first else home[own]
                    self._offer(queries, own, where, best, at)
                    continue
                gap = distances(queries[own], self.points[where:where + 1])[:, 0] - radius
                if first:
                    todo += [(inner, own[gap < 0]), (outer, own[gap >= 0])]
                else:
                    todo += [(inner, own[gap * relax < best[own, -1]]), (outer, own[-gap * relax <= best[own, -1]])]
        return best, at

    def _offer(self, queries, own, where, best, at) -> None:
        if not len(own):
            return
        k = best.shape[1]
        every = np.hstack([best[own], distances(queries[own], self.points[where])])
        names = np.hstack([at[own], np.broadcast_to(where, (len(own), len(where)))])
        keep = np.argsort(every, axis=1, kind="stable")[:, :k]
        best[own] = np.take_along_axis(every, keep, 1)
        at[own] = np.take_along_axis(names, keep, 1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, relax: float = 6.0, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k nearest other rows of every query row by cosine.

    Every query meets every shard, in blocks, so the work is spread however
    many queries there are.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the cosine of the original vectors in double precision; of
    equal scores the smaller id comes first.  Vectors that are null, empty, zero or hold a null or non-finite
    component take no part; vectors of different length aren't compared.  A
    row never finds its own id.
    """
    rows = vectors.where(_usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.size(vector_col).alias("dim")).where("id is not null")
    count = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = (max(1, -(-n // size)) for n, size in zip(count, (SHARD_ROWS, QUERY_ROWS)))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = rows.select("dim", spread(shards).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asks"), "id", "v")
    asked = rows.where("asks").select("dim", every(shards).alias("shard"), spread(blocks).alias("block"), "asks", "id", "v")
    found = points.unionByName(asked).groupBy("dim", "shard", "block").applyInArrow(
        _search(k, relax), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search(k: int, relax: float):
    def run(table: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        asks, ids = table.column("asks").to_numpy(), table.column("id").to_numpy()
        flat = table.column("v").combine_chunks().flatten().to_numpy()
        matrix = flat.reshape(len(ids), -1)
        if asks.any() and not asks.all():
            # Equal vectors are one point with its smallest ids: no more of them can be among the k nearest.
            order = np.lexsort((ids[~asks],))
            points, ids_in = matrix[~asks][order], ids[~asks][order]
            keys = np.ascontiguousarray(points).view(np.dtype((np.void, points.shape[1] * 8)))[:, 0]
            _, first, group = np.unique(keys, return_index=True, return_inverse=True)
            by_group = np.argsort(group, kind="stable")
            starts = np.searchsorted(group[by_group], np.arange(len(first) + 1))
            distinct, queries = points[first], matrix[asks]
            unit = lambda m: (m / np.abs(m).max(axis=1, keepdims=True))
            scale = lambda m: (s := unit(m)) / np.sqrt((s * s).sum(axis=1, keepdims=True))
            distinct, queries = scale(distinct), scale(queries)
            far, at = VantageTree(distinct).search(queries, k + 1 + SPARE, relax)
            for i, own in enumerate(ids[asks]):
                near = at[i][np.isfinite(far[i])]
                scores = np.minimum(1.0, (distinct[near] * queries[i]).sum(axis=1))
                hits = [(-score, int(x)) for score, g in zip(scores, near)
                        for x in ids_in[by_group[starts[g]:starts[g + 1]][:k + 1]] if x != own]
                for score, x in sorted(hits)[:k]:
                    out["query_id"].append(int(own))
                    out["vec_id"].append(x)
                    out["score"].append(-score)
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})
    return run
