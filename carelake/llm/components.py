"""Connected components of a set of links, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def smallest_reachable(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every linked node but the components' smallest, which names them.

    Each round hangs every node on the smallest node its neighbours know, so that
    long chains shrink fast; the rounds end when the links no longer change.
    """
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .where("node != component").distinct())
    before = None
    while True:
        both = edges.union(edges.select("component", "node")).toDF("hub", "node")
        low = both.groupBy("hub").agg(F.least("hub", F.min("node")).alias("component"))
        large = both.where("node > hub").join(low, "hub").select("node", "component")
        low = large.groupBy("node").agg(F.min("component").alias("low"))
        small = (large.join(low, "node").where("component != low")
                 .select(F.col("component").alias("node"), F.col("low").alias("component")))
        edges = small.union(low).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38)"))).first()
        if now == before:
            return edges
        before = now
