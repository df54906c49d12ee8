"""Approximate summaries with bounded memory: sketches instead of exact sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.functions.calendar import utc_date
from pricebars.plans.questions import WEEK, period_returns
from pricebars.sources.tables import read_bars

# Quantiles of weekly change reported per portfolio.
QUANTILES = [0.05, 0.5, 0.95]
# Rank error of the quantile sketch is about 1 / ACCURACY of the count.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_weekly_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio: count and approximate 5th, 50th, 95th percentiles of weekly change.

    ``percentile_approx`` merges fixed-size sketches, so a portfolio with a
    huge number of symbol-weeks needs no more memory than a small one.
    """
    weekly = period_returns(read_bars(spark, tables_dir), WEEK)
    pct = F.col("percentage_change")
    q = F.percentile_approx(pct, QUANTILES, ACCURACY)
    return (
        weekly.where(pct.isNotNull() & ~F.isnan(pct))
        .groupBy("portfolio")
        .agg(F.count(F.lit(1)).alias("weeks"), q.alias("_q"))
        .select(
            "portfolio",
            "weeks",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )


def approx_active_symbols_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month, the approximate number of distinct symbols with a bar."""
    bars = read_bars(spark, tables_dir).where(F.col("t").isNotNull())
    day = utc_date(F.col("t"))
    return (
        bars.select(F.year(day).alias("year"), F.month(day).alias("month"), "symbol")
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("symbol", DISTINCT_RSD).alias("symbols"))
    )
