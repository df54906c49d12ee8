"""Daily price moves of a portfolio's symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.operators.dedupe import priced_bars


def daily_moves(bars: DataFrame) -> DataFrame:
    """portfolio, symbol, t and ``move``, the close by that of the portfolio's day just before.

    A portfolio's days are those on which any of its symbols has a usable
    close. A symbol without one on either day has no move. Windows run over
    one series or one portfolio's distinct days.
    """
    priced = priced_bars(bars)
    days = priced.select("portfolio", "t").distinct()
    days = days.withColumn("day_before", F.lag("t").over(Window.partitionBy("portfolio").orderBy("t")))
    before = F.lag(F.struct("t", "c")).over(Window.partitionBy("portfolio", "symbol").orderBy("t"))
    return (
        priced.withColumn("before", before)
        .join(days, ["portfolio", "t"])
        .where("before.t = day_before")
        .select("portfolio", "symbol", "t", (F.col("c") / F.col("before.c")).alias("move"))
    )
