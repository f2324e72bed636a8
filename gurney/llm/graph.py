"""Connected components by alternating star contractions, all in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gurney.llm.tables import stage


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hang(sides: DataFrame) -> DataFrame:
    """Each node ``a`` with the smallest node among itself and its neighbours ``b``."""
    return sides.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """Nodes of an undirected graph with the smallest node of their component.

    ``edges`` has two columns of comparable nodes, in any order, with repeats
    or loops. Each pass first links every node's larger neighbours to its
    smallest one, then does the same among its smaller neighbours; trees flatten
    in a number of passes that grows with the logarithm of their depth. No node's
    neighbours are gathered in one place: minima combine before the shuffle and
    a hub's rows are joined by splittable joins. Returns ``node, component``;
    nodes that only have loops are left out.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges = stage(edges, "edges")
    before = _mark(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_hang(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stage(large.where("a > b").distinct(), "edges")
        low = _hang(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.unionByName(low.select("a", F.col("low").alias("b")))
        edges = stage(small.where("a > b").distinct(), "edges")
        after = _mark(edges)
        if after == before:
            break
        before = after
    tree = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tree.unionByName(tree.select(F.col("component").alias("node"), "component").distinct())
