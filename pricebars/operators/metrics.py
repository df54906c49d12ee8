"""Metric columns over endpoint tables, and the portfolio total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.functions.metrics import STAKE, cmgr, months_between_dates, pct_change, shares_bought


def with_pct_change(df: DataFrame) -> DataFrame:
    """Add ``percentage_change`` from ``first_day_price`` and ``last_day_price``."""
    return df.withColumn(
        "percentage_change", pct_change(F.col("first_day_price"), F.col("last_day_price"))
    )


def with_shares_bought(df: DataFrame, stake: float = STAKE) -> DataFrame:
    """Add fractional ``shares_purchased`` for ``stake`` per symbol at the first price."""
    return df.withColumn("shares_purchased", shares_bought(F.col("first_day_price"), stake))


def with_position_value(df: DataFrame) -> DataFrame:
    """Add ``value_today``: the shares bought, valued at the last price."""
    return df.withColumn("value_today", F.col("shares_purchased") * F.col("last_day_price"))


def with_monthly_growth(df: DataFrame, start, end) -> DataFrame:
    """Add ``num_months`` between the two range dates and ``cmgr`` over them.

    The month count comes from the requested dates, not from the bars found.
    """
    return df.withColumn("num_months", months_between_dates(start, end)).withColumn(
        "cmgr", cmgr(F.col("first_day_price"), F.col("last_day_price"), F.col("num_months"))
    )


def portfolio_value(df: DataFrame, keys: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Sum of non-null ``value_today`` per ``keys`` (one row overall when empty).

    ``symbols_valued`` counts the rows that had a value. An empty input still
    gives one row with a null total when no keys are given.
    """
    aggs = [F.sum("value_today").alias("portfolio_value"), F.count("value_today").alias("symbols_valued")]
    return df.groupBy(*keys).agg(*aggs)
