"""Connected components of a graph given by its edges, by alternating star operations.

Each round points a node's larger neighbours, then its smaller ones, to the smallest
node next to it, until every component is a star around its smallest node. Rounds are
written tables, so a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import join_groups, written


def _lowest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour (or the node itself) and number of neighbours of each node ``a``."""
    return written(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count(F.lit(1)).alias("n")))


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with an edge (columns ``a, b``); the root is the component's smallest node."""
    edges = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = join_groups(both, _lowest(both), "a", "n").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = written(larger.distinct())
        smaller = join_groups(larger, _lowest(larger), "a", "n").select(
            F.inline(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        edges = written(smaller.filter("a <> b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = state
