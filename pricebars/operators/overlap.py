"""Finding sets that have much in common without comparing every two of them.

Two sets that differ in few elements share one of their rarest elements. Only
sets that meet in such an element are compared, which leaves out all pairs that
have nothing but common elements in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.operators.joins import broadcast_if_small

# Counts of distinct elements to broadcast at most.
ELEMENT_BROADCAST_ROWS = 1_000_000


def candidate_pairs(sets: DataFrame, differing: Column) -> DataFrame:
    """Pairs (a, b) with a < b of sets that may be alike, each once.

    ``sets`` has one row per set: ``id`` and ``elements``, an array without
    repeats. ``differing`` is the largest number of a set's elements that a
    set alike may lack. No pair is missed in which each set lacks at most so
    many of the other's elements and at least one is in both: the rarest of
    those stands among the ``differing`` + 1 rarest elements of both sets.
    """
    each = sets.select("id", differing.alias("differing"), F.explode("elements").alias("element"))
    counts = broadcast_if_small(each.groupBy("element").agg(F.count("*").alias("n")), ELEMENT_BROADCAST_ROWS)
    ranked = each.join(counts, "element").groupBy("id", "differing").agg(
        F.sort_array(F.collect_list(F.struct("n", "element"))).alias("ranked")
    )
    rare = ranked.select("id", F.explode(F.slice("ranked", 1, F.col("differing") + 1)["element"]).alias("element"))
    other = rare.withColumnRenamed("id", "b")
    return rare.withColumnRenamed("id", "a").join(other, "element").where("a < b").select("a", "b").distinct()
