"""Cleaning of the hand-kept symbol universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.functions.text import clean_name, normalize_symbol


def keyed_universe(universe: DataFrame) -> DataFrame:
    """Universe rows with a ``key``: the trimmed, upper-cased symbol; empty keys dropped."""
    return universe.withColumn("key", normalize_symbol(F.col("symbol"))).where(F.col("key").isNotNull())


def normalize_universe(universe: DataFrame) -> DataFrame:
    """One row per normalized symbol with its most common cleaned company name.

    Name counts are an aggregate per (symbol, name) followed by a pick per
    symbol: ties go to the smallest text, and a symbol whose names are all
    null keeps a null name.
    """
    keyed = keyed_universe(universe).withColumn("name", clean_name(F.col("company_name")))
    rows = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    names = (
        keyed.where(F.col("name").isNotNull())
        .groupBy("key", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("name"))).alias("_top"))
    )
    return rows.join(names, "key", "left").select(
        F.col("key").alias("symbol"), F.col("_top.name").alias("company_name"), "rows"
    )


def universe_duplicates(universe: DataFrame) -> DataFrame:
    """Normalized symbols listed on two or more rows, with their distinct names."""
    return (
        keyed_universe(universe)
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(clean_name(F.col("company_name"))).alias("names"),
        )
        .where(F.col("rows") >= 2)
        .select(F.col("key").alias("symbol"), "rows", "names")
    )
