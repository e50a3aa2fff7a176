"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of some edges (a, b); the component is its least node.

    Each round links the neighbours of every node to the least of them, which shortens all paths
    by half or more. Rounds are written to the checkpoint folder. Nulls and loops are left out.
    """
    tree = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        # Larger neighbours first, from both ends of each edge; then what is left of the smaller ones.
        both = tree.union(tree.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        up = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        up = up.distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        tree = down.where("a <> b").distinct().checkpoint()
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return tree.toDF("node", "component").union(tree.select("b", "b").distinct())
