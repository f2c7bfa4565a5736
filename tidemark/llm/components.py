"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``edges`` has two number columns, in any order and with repeats. Returns ``node`` and
    ``component``; nodes without a link to another node are not listed. Each step writes its edges
    to the shared folder, so a lost executor costs one step at most.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = saved(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "components")
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("node", "low")))
    before = None
    while (now := edges.select(state).first()[0]) != before:
        before = now
        edges = saved(_small_star(_large_star(edges)), "components")
    return edges.select("node", F.col("low").alias("component"))
