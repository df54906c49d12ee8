"""Downside measures of each series beyond the calendar-bucketed falls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.functions.metrics import pct_change
from pricebars.operators.dedupe import latest_bars
from pricebars.operators.endpoints import PRICE_COLUMNS
from pricebars.plans.sql import LATEST_BARS_SQL
from pricebars.sources.tables import read_bars


def drawdowns(bars: DataFrame) -> DataFrame:
    """Per series, the largest fall from a running peak close to a later close.

    Bars are de-duplicated by the latest-landed rule and null closes skipped.
    The peak is the highest close at or before the trough, first reached at
    ``peak_t``; ties between troughs go to the earliest. A series that never
    falls has a 0 % drawdown at its first bar. The window runs over one
    de-duplicated series, at most one row per trading day.
    """
    priced = latest_bars(bars.select(*PRICE_COLUMNS)).where(F.col("c").isNotNull())
    so_far = Window.partitionBy("portfolio", "symbol").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("c").alias("price"), (-F.col("t")).alias("neg_t"))).over(so_far)
    marked = priced.select("portfolio", "symbol", "t", "c", peak.alias("_peak")).withColumn(
        "_dd", pct_change(F.col("_peak.price"), F.col("c"))
    )
    worst = (
        marked.where(F.col("_dd").isNotNull() & ~F.isnan("_dd"))
        .groupBy("portfolio", "symbol")
        .agg(F.min(F.struct("_dd", "t", "c", "_peak")).alias("_w"))
    )
    return worst.select(
        "portfolio",
        "symbol",
        (-F.col("_w._peak.neg_t")).alias("peak_t"),
        F.col("_w._peak.price").alias("peak_price"),
        F.col("_w.t").alias("trough_t"),
        F.col("_w.c").alias("trough_price"),
        F.col("_w._dd").alias("drawdown_pct"),
    )


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio and symbol, the largest peak-to-trough fall of the close, in percent."""
    return drawdowns(read_bars(spark, tables_dir))


def market_risk(bars: DataFrame) -> DataFrame:
    """Per symbol, the volatility of its daily returns and their beta to the market's.

    Bars are pooled over all portfolios. A return needs a price on the market's
    day just before; the market's return is the mean over all symbols. The
    window over days holds one row per trading day, whatever the store's size.
    """
    pooled = latest_bars(bars.select("symbol", "t", "c", "landed_at"), ("symbol", "t"))
    priced = pooled.where("c > 0 and c < double('infinity')").select("symbol", "t", "c")
    days = priced.select("t").distinct().withColumn("day_before", F.lag("t").over(Window.orderBy("t")))
    before = F.lag(F.struct("t", "c")).over(Window.partitionBy("symbol").orderBy("t"))
    returns = (
        priced.withColumn("before", before)
        .join(days, "t")
        .where("before.t = day_before")
        .select("symbol", "t", (F.col("c") / F.col("before.c") - 1).alias("own"))
    )
    market = returns.groupBy("t").agg(F.avg("own").alias("market"))
    beta = F.covar_samp("own", "market") / F.var_samp("market")
    return returns.join(market, "t").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.stddev_samp("own").alias("volatility"),
        F.when(F.min("market") < F.max("market"), beta).alias("beta"),
    )


def risk_against_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, how strongly its price swings, alone and with the whole market."""
    return market_risk(read_bars(spark, tables_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {LATEST_BARS_SQL},
priced AS (SELECT portfolio, symbol, t, c FROM latest WHERE c IS NOT NULL),
running AS (
    SELECT *, max(c) OVER (PARTITION BY portfolio, symbol ORDER BY t
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_price
    FROM priced
),
marked AS (
    SELECT *, (c - peak_price) / nullif(peak_price, 0) * 100 AS drawdown_pct FROM running
),
worst AS (
    SELECT * FROM marked WHERE drawdown_pct IS NOT NULL AND NOT isnan(drawdown_pct)
    QUALIFY row_number() OVER (PARTITION BY portfolio, symbol ORDER BY drawdown_pct, t) = 1
)
SELECT w.portfolio, w.symbol,
       (SELECT min(p.t) FROM priced p
        WHERE p.portfolio = w.portfolio AND p.symbol = w.symbol AND p.t <= w.t AND p.c = w.peak_price) AS peak_t,
       w.peak_price, w.t AS trough_t, w.c AS trough_price, w.drawdown_pct
FROM worst w"""
