"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved


def _centres(edges: DataFrame) -> DataFrame:
    """Join each node's smallest neighbour or itself to its edges."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node with an edge to another one.

    `edges` has integer columns a and b, in any order and repeated at will. Each round hangs the larger neighbours of
    every node on its smallest one, then the smaller neighbours; the number of rounds grows with the logarithm of the
    longest path. Edges stay spread over the cluster and are written after each round.
    """
    edges = saved(edges.filter("a != b").select("a", "b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = _centres(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.filter("a != b").distinct()
        smaller = _centres(down)
        edges = saved(smaller.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                     F.col("least").alias("b")).filter("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
