"""One version of each bar.

A bar is identified by ``(portfolio, symbol, t)``. When the store holds it on
several rows (re-landed copies, later corrections) the row with the latest
``landed_at`` wins, then the one with the largest close, a null close counting
lowest. Ordering a struct of ``(landed_at, c, ...)`` gives exactly that rule,
because Spark orders struct fields left to right with nulls lowest.

The choice is an aggregate, not a window: partial aggregation collapses copies
of one bar inside each input split before the shuffle, so even a bar stored on
millions of rows never lands as one oversized group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAR_KEY = ("portfolio", "symbol", "t")


def latest_version(*fields: str):
    """Struct ordered by ``landed_at``, then ``c``, then ``fields``: max = winner."""
    return F.struct(F.col("landed_at"), F.col("c"), *[F.col(f) for f in fields])


def latest_bars(bars: DataFrame, key: tuple[str, ...] = BAR_KEY) -> DataFrame:
    """One row per ``key`` (null ``t`` dropped) holding the winning row's values."""
    others = [c for c in bars.columns if c not in key and c not in ("landed_at", "c")]
    winner = bars.where(F.col("t").isNotNull()).groupBy(*key).agg(
        F.max(latest_version(*others)).alias("_win")
    )
    return winner.select(*[F.col(c) if c in key else F.col(f"_win.{c}").alias(c) for c in bars.columns])


def priced_bars(bars: DataFrame, key: tuple[str, ...] = BAR_KEY) -> DataFrame:
    """``key`` and ``c`` of each bar's latest version, where that close is finite and above 0."""
    columns = dict.fromkeys([*key, "t", "c", "landed_at"])
    return latest_bars(bars.select(*columns), key).where("c > 0 and c < double('infinity')").select(*key, "c")


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Bars stored on more than one row, with how far their copies disagree."""
    return (
        bars.where(F.col("t").isNotNull())
        .groupBy(*BAR_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("c").alias("closes"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("rows") >= 2)
    )
