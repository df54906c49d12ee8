"""Daily value of a buy-and-hold position per portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.functions.calendar import utc_date
from pricebars.functions.metrics import STAKE, shares_bought
from pricebars.operators.dedupe import latest_bars
from pricebars.operators.endpoints import PRICE_COLUMNS
from pricebars.plans.sql import LATEST_BARS_SQL
from pricebars.sources.tables import read_bars


def daily_value(bars: DataFrame, stake: float = STAKE) -> DataFrame:
    """Per portfolio and stored day: value of ``stake`` per symbol bought at its first bar.

    A symbol contributes from its first bar on, at its latest non-null close,
    carried forward after its last bar. Instead of pairing every day with
    every symbol, each bar emits the change it makes to the position's value,
    ``shares * (close - previous close)``; a day's value is then the running
    sum of changes up to that day. While a symbol's latest close is infinite or
    NaN, so is the value. The per-series window holds one row per
    stored day and the per-portfolio window one row per distinct day, so both
    stay bounded by the calendar rather than by the table's size or skew.
    """
    one = latest_bars(bars.select(*PRICE_COLUMNS)).select("portfolio", "symbol", "t", "c")
    series = Window.partitionBy("portfolio", "symbol").orderBy("t")
    amount = shares_bought(F.first("c").over(series), stake) * F.col("c")
    worth = one.select("portfolio", "symbol", "t", amount.alias("amount"), F.row_number().over(series).alias("nth"))
    before = F.last("amount", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    steps = worth.withColumn("before", before)
    # NaN or infinity would stay in a running sum for good, so such amounts are counted beside it.
    finite = lambda name: F.when(F.abs(name) < float("inf"), F.col(name)).otherwise(0.0)
    odd = {"rising": float("inf"), "falling": float("-inf"), "unknown": float("nan")}
    held = lambda name, kind: F.coalesce((F.col(name) == odd[kind]).cast("int"), F.lit(0))
    steps = steps.select(
        "portfolio",
        "t",
        F.when(F.col("amount").isNotNull(), finite("amount") - finite("before")).alias("delta"),
        *[F.when(F.col("amount").isNotNull(), held("amount", x) - held("before", x)).alias(x) for x in odd],
        F.when((F.col("nth") == 1) & F.col("amount").isNotNull(), 1).otherwise(0).alias("start"),
    )
    per_day = steps.groupBy("portfolio", "t").agg(*(F.sum(x).alias(x) for x in ("delta", *odd, "start")))
    timeline = Window.partitionBy("portfolio").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    now = {x: F.sum(x).over(timeline) > 0 for x in odd}
    value = (
        F.when(now["unknown"] | (now["rising"] & now["falling"]), odd["unknown"])
        .when(now["rising"], odd["rising"])
        .when(now["falling"], odd["falling"])
        .otherwise(F.sum("delta").over(timeline))
    )
    return per_day.select(
        "portfolio",
        "t",
        utc_date(F.col("t")).alias("date"),
        value.alias("value"),
        F.sum("start").over(timeline).cast("long").alias("symbols_held"),
    )


def daily_portfolio_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each portfolio and stored day, the value of 10,000 per symbol held since its first bar."""
    return daily_value(read_bars(spark, tables_dir))


DAILY_PORTFOLIO_VALUE_SQL = f"""
WITH {LATEST_BARS_SQL},
firsts AS (
    SELECT portfolio, symbol, min(t) AS first_t, 10000.0 / nullif(arg_min_null(c, t), 0) AS shares
    FROM latest GROUP BY portfolio, symbol
),
days AS (SELECT DISTINCT portfolio, t FROM latest),
held AS (
    SELECT f.portfolio, f.symbol, f.shares, d.t
    FROM firsts f JOIN days d ON d.portfolio = f.portfolio AND d.t >= f.first_t
    WHERE f.shares IS NOT NULL
),
priced AS (SELECT portfolio, symbol, t, c FROM latest WHERE c IS NOT NULL),
valued AS (
    SELECT h.portfolio, h.t, sum(h.shares * p.c) AS value, count(*) AS symbols_held
    FROM held h ASOF JOIN priced p
      ON h.portfolio = p.portfolio AND h.symbol = p.symbol AND h.t >= p.t
    GROUP BY h.portfolio, h.t
)
SELECT d.portfolio, d.t, CAST(epoch_ms(d.t) AS DATE) AS date, v.value,
       coalesce(v.symbols_held, 0) AS symbols_held
FROM days d LEFT JOIN valued v ON v.portfolio = d.portfolio AND v.t = d.t"""


def weekly_portfolio_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio and ISO week: the buy-and-hold value on the week's last stored day."""
    daily = daily_value(read_bars(spark, tables_dir))
    day = F.col("date")
    last = F.max(F.struct("t", "date", "value", "symbols_held")).alias("_last")
    return (
        daily.withColumns({"week_year": F.extract(F.lit("YEAROFWEEK"), day).cast("int"), "week": F.weekofyear(day)})
        .groupBy("portfolio", "week_year", "week")
        .agg(last)
        .select("portfolio", "week_year", "week", "_last.t", "_last.date", "_last.value", "_last.symbols_held")
    )


WEEKLY_PORTFOLIO_VALUE_SQL = f"""
SELECT portfolio, CAST(isoyear(date) AS INTEGER) AS week_year, CAST(weekofyear(date) AS INTEGER) AS week,
       t, date, value, symbols_held
FROM ({DAILY_PORTFOLIO_VALUE_SQL})
QUALIFY row_number() OVER (PARTITION BY portfolio, isoyear(date), weekofyear(date) ORDER BY t DESC) = 1"""
