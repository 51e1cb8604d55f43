"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node reachable from it.

    Returns (node, root) for each node that has an edge.  Alternates two star
    contractions until the edges form stars around the smallest nodes; the
    minimum of a node's neighbours is a partial aggregate, so a node with very
    many edges is no task's burden.  Every pass is written to the shared folder.
    """
    stars = stored(_oriented(edges), "stars")
    seen = _state(stars)
    while True:
        stars = stored(_small_star(_large_star(stars)), "stars")
        now = _state(stars)
        if now == seen:
            roots = stars.select(F.col("b").alias("node")).distinct()
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                roots.withColumn("root", F.col("node")))
        seen = now


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node to its smaller."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mark), F.sum(F.shiftright(mark, 20))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return _oriented(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _oriented(moved.unionByName(least.select("a", F.col("low").alias("b"))))
