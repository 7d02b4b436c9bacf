"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.llm.storage import saved


def _hang(edges: DataFrame, below: bool) -> DataFrame:
    """Hang each node's greater (or, ``below``, smaller) neighbours on its smallest one."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both.filter("b < a") if below else both
    least = seen.groupBy("a").agg(F.min("b").alias("_least")).select(F.col("a").alias("_a"), F.least("_a", "_least").alias("root"))
    moved = seen.filter("b < a" if below else "b > a").join(least, F.col("a") == F.col("_a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    if below:
        moved = moved.unionByName(least.select(F.col("_a").alias("a"), F.col("root").alias("b")))
    return moved.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node it is linked with, for every node of ``edges`` (a, b).

    Each round hangs the neighbours of every node on the smallest among them, first
    those above the node, then those below; a few rounds leave only stars.
    """
    edges = saved(edges.filter("a != b").select("a", "b").distinct(), "edges")
    known = None
    while True:
        edges = saved(_hang(_hang(edges, below=False), below=True), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
