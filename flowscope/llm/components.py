"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reached.

    That smallest node has a row of its own, too. Links from a node to itself count for nothing.

    Each pass hangs every node's larger neighbours, then its smaller ones, under the smallest
    neighbour. The number of links never grows, and passes grow with the logarithm of the longest
    chain. Each pass is checkpointed, so a lost executor costs one pass.
    """
    stars = reliable_checkpoint(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        new = reliable_checkpoint(small.select("e.a", "e.b").where("a <> b").distinct())
        if new.count() == stars.count() and new.exceptAll(stars).isEmpty():
            # Every node but the smallest now has one link, to the smallest.
            roots = new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        stars = new
