"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.sources.workspace import stage


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (columns a, b: long).

    Returns ``node`` and ``component`` for every node that has an edge to
    another node; loops and repeated edges change nothing, and no edges give
    no rows. Each pass links the larger neighbours of a node to its smallest
    neighbour, then the smaller ones, until every component is a star around
    its smallest node. Neighbours are only reduced to a minimum or joined, so
    a node with very many of them is never gathered in one place.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stage(pairs, "components"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stage(large.distinct(), "components")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
        pairs = stage(small, "components")
