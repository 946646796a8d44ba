"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with the smallest node it is connected to.

    Alternates two steps until nothing changes: each node hands its larger neighbours,
    then its smaller ones, to the smallest neighbour. Both are grouped minima joined
    back to the edges, so a node with very many edges is combined before the shuffle and
    split by the skewed-join handling; the number of rounds grows with the logarithm
    of the longest chain. Returns (node, component) for the nodes that have links.
    """
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = materialize(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(small.union(least).distinct())
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return nodes.union(roots).groupBy("node").agg(F.min("component").alias("component"))
