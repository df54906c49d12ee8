"""Alerts on deep falls and on symbols that have gone silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions.metrics import pct_change
from pricebars.operators.dedupe import priced_bars

#: Percent below the last high, and milliseconds behind the portfolio, that raise an alert.
FALL, SILENCE = -20.0, 96 * 3_600_000


def price_alerts(bars: DataFrame, fall: float = FALL, silence: int = SILENCE) -> DataFrame:
    """Per portfolio and symbol, its ``fall`` alerts and at most one ``silent`` alert.

    A high is a close above all earlier ones. The first bar after it that lies
    20 % or more below it raises a fall alert, at most one until the next
    high. A symbol is silent when its latest bar is more than 96 hours older
    than its portfolio's. Windows run over one series.
    """
    priced = priced_bars(bars)
    series = Window.partitionBy("portfolio", "symbol").orderBy("t")
    earlier = F.max("c").over(series.rowsBetween(Window.unboundedPreceding, -1))
    high = F.when(F.col("earlier").isNull() | (F.col("c") > F.col("earlier")), F.struct("t", "c"))
    marked = priced.withColumn("earlier", earlier).withColumn("high", F.last(high, ignorenulls=True).over(series))
    fallen = marked.where((F.col("t") > F.col("high.t")) & (pct_change(F.col("high.c"), F.col("c")) <= fall))
    falls = fallen.groupBy("portfolio", "symbol", F.col("high.t").alias("high_t"), F.col("high.c").alias("high_c")).agg(
        F.min(F.struct("t", "c")).alias("first")
    )

    ends = priced.groupBy("portfolio", "symbol").agg(F.max(F.struct("t", "c")).alias("last"))
    newest = ends.groupBy("portfolio").agg(F.max("last.t").alias("newest")).withColumnRenamed("portfolio", "_portfolio")
    silent = ends.join(newest, F.col("portfolio").eqNullSafe(F.col("_portfolio"))).where(F.col("newest") - F.col("last.t") > silence)
    none = [F.lit(None).cast("long").alias("high_t"), F.lit(None).cast("double").alias("high_c")]
    return falls.select("portfolio", "symbol", F.lit("fall").alias("alert"), "first.t", "first.c", "high_t", "high_c").unionByName(
        silent.select("portfolio", "symbol", F.lit("silent").alias("alert"), "last.t", "last.c", *none)
    )
