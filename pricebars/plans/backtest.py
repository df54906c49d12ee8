"""Does buying recent winners pay? A monthly strategy replayed over the stored years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.functions.calendar import utc_date
from pricebars.functions.metrics import STAKE, pct_change
from pricebars.operators.dedupe import priced_bars
from pricebars.operators.ranking import top_k_per_group
from pricebars.sources.tables import read_bars

#: Longest look-back in months, and most symbols bought.
LOOKBACKS, TOPS = 12, 10


def winners_backtest(bars: DataFrame, stake: float = STAKE, lookbacks: int = LOOKBACKS, tops: int = TOPS) -> DataFrame:
    """Final money per look-back (months) and number of symbols bought.

    Symbols are pooled over portfolios. From the month after the longest
    look-back on, the money is split at every month's end over the ``top``
    symbols that rose most during the last ``lookback`` months, and held for a
    month. A symbol without a price at the end of that month keeps its value.
    ``value_all`` buys every symbol that has both prices. Without a buying
    month there are no rows. After one aggregate per symbol and month, no step
    needs more than a row per symbol, month and look-back.
    """
    priced = priced_bars(bars, ("symbol", "t"))
    monthly = priced.groupBy("symbol", F.trunc(utc_date(F.col("t")), "month").alias("month")).agg(F.max_by("c", "t").alias("c"))
    monthly = monthly.where("month is not null")
    # One row per calendar month, so this window stays small at any scale.
    months = monthly.select("month").distinct().withColumn("nth", F.row_number().over(Window.orderBy("month")))
    monthly = monthly.join(F.broadcast(months), "month").select("symbol", "nth", "c")

    later = monthly.select("symbol", (F.col("nth") - 1).alias("nth"), F.col("c").alias("next_c"))
    lookback = F.explode(F.sequence(F.lit(1), F.lit(lookbacks))).alias("lookback")
    earlier = monthly.select("symbol", "nth", F.col("c").alias("first_c"), lookback)
    earlier = earlier.select("symbol", "lookback", (F.col("nth") + F.col("lookback")).alias("nth"), "first_c")
    buying = months.agg(F.max("nth").alias("last")).where(F.col("last") > lookbacks + 1)
    held = (
        earlier.join(monthly, ["symbol", "nth"])
        .join(later, ["symbol", "nth"], "left")
        .join(F.broadcast(buying), (F.col("nth") > lookbacks) & (F.col("nth") < F.col("last")))
        .select(
            "lookback",
            "nth",
            "symbol",
            pct_change(F.col("first_c"), F.col("c")).alias("change"),
            F.coalesce(F.col("next_c") / F.col("c"), F.lit(1.0)).alias("growth"),
        )
    )
    best = top_k_per_group(held, "change", tops, group_by=["lookback", "nth"])
    top = F.explode(F.sequence("rank", F.lit(tops))).alias("top")
    by_month = best.select("lookback", "nth", "growth", top).groupBy("lookback", "top", "nth").agg(F.avg("growth").alias("growth"))
    values = by_month.groupBy("lookback", "top").agg(F.product("growth").alias("growth"))
    all_held = held.groupBy("lookback", "nth").agg(F.avg("growth").alias("growth"))
    all_values = all_held.groupBy("lookback").agg(F.product("growth").alias("all_growth"))

    # Months in which nothing could be bought leave the money as it is.
    grid = buying.select(lookback).select("lookback", F.explode(F.sequence(F.lit(1), F.lit(tops))).alias("top"))
    money = lambda growth: F.lit(float(stake)) * F.coalesce(growth, F.lit(1.0))
    return (
        grid.join(values, ["lookback", "top"], "left")
        .join(all_values, "lookback", "left")
        .select("lookback", "top", money("growth").alias("value"), money("all_growth").alias("value_all"))
    )


def strategy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What 10,000 would have become by buying recent top gainers, per look-back and number bought."""
    return winners_backtest(read_bars(spark, tables_dir))
