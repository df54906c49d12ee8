"""Health of the bar store: coverage, defects, repeats, holes and late landings.

All reports are aggregates keyed by portfolio, symbol or bar, planned with
partial aggregation so copies and hot symbols collapse before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.functions.calendar import utc_date
from pricebars.operators.dedupe import duplicate_bars, latest_version
from pricebars.operators.joins import join_per_key
from pricebars.sources.tables import read_bars
from pricebars.sources.workspace import stage

# A weekend plus a one-day holiday leaves four days between bars; more is a hole.
GAP_DAYS = 4
# Rows landing more than a week after their series' first landing are late.
LATE_SECONDS = 7 * 24 * 3600


def _flag(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: first and last stored UTC date, distinct bars and raw rows."""
    return (
        read_bars(spark, tables_dir)
        .where(F.col("t").isNotNull())
        .groupBy("portfolio", "symbol")
        .agg(
            F.min("t").alias("_lo"),
            F.max("t").alias("_hi"),
            F.count_distinct("t").alias("bars"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(
            "portfolio",
            "symbol",
            utc_date(F.col("_lo")).alias("first_date"),
            utc_date(F.col("_hi")).alias("last_date"),
            "bars",
            "rows",
        )
    )


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio: row count and defects (null times or prices, zero prices, copies).

    Three aggregation levels (bar, series, portfolio); each level is far
    smaller than the one below, and only the first moves bar-sized data.
    """
    bars = read_bars(spark, tables_dir)
    per_bar = bars.groupBy("portfolio", "symbol", "t").agg(
        F.count(F.lit(1)).alias("rows"),
        _flag(F.col("c").isNull()).alias("null_c"),
        _flag(F.col("c") == 0).alias("zero_c"),
    )
    timed = F.col("t").isNotNull()
    per_series = per_bar.groupBy("portfolio", "symbol").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(~timed, F.col("rows")).otherwise(0)).alias("null_t"),
        F.sum("null_c").alias("null_c"),
        F.sum("zero_c").alias("zero_c"),
        F.sum(F.when(timed, F.col("rows") - 1).otherwise(0)).alias("surplus_rows"),
        F.min("t").alias("_lo"),
        F.max("t").alias("_hi"),
    )
    return per_series.groupBy("portfolio").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("null_t").cast("long").alias("null_t"),
        F.sum("null_c").cast("long").alias("null_c"),
        F.sum("zero_c").cast("long").alias("zero_c"),
        F.sum("surplus_rows").cast("long").alias("surplus_rows"),
        F.count(F.lit(1)).alias("symbols"),
        utc_date(F.min("_lo")).alias("first_date"),
        utc_date(F.max("_hi")).alias("last_date"),
    )


def series_gaps(bars: DataFrame) -> DataFrame:
    """Neighbouring stored UTC dates of a series more than four days apart.

    Dates are de-duplicated by an aggregate first; the window then sees at most
    one row per calendar day of a series, whatever the copies or skew.
    """
    days = (
        bars.where(F.col("t").isNotNull())
        .select("portfolio", "symbol", utc_date(F.col("t")).alias("d"))
        .distinct()
    )
    prev = F.lag("d").over(Window.partitionBy("portfolio", "symbol").orderBy("d"))
    return (
        days.withColumn("gap_start", prev)
        .withColumn("days", F.datediff(F.col("d"), F.col("gap_start")))
        .where(F.col("days") > GAP_DAYS)
        .select("portfolio", "symbol", "gap_start", F.col("d").alias("gap_end"), F.col("days").cast("int"))
    )


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each series: neighbouring stored dates more than four days apart."""
    return series_gaps(read_bars(spark, tables_dir))


def late_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed more than seven days after their series' first landing.

    The first landing per series is an aggregate joined back to every row;
    hot series are split over several join tasks.
    """
    bars = read_bars(spark, tables_dir)
    first = bars.groupBy("portfolio", "symbol").agg(
        F.min("landed_at").alias("first_landed"), F.count(F.lit(1)).alias("_rows")
    )
    first = stage(first, "late-bars")  # used twice: to find hot series and to join
    delay_us = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("first_landed"))
    rows = bars.select("portfolio", "symbol", "t", "c", "landed_at")
    return (
        join_per_key(rows, first, ["portfolio", "symbol"], "_rows", salt_by=["t", "landed_at", "c"])
        .where(delay_us > F.lit(LATE_SECONDS * 1_000_000))
        .select(
            "portfolio",
            "symbol",
            "t",
            "c",
            "landed_at",
            "first_landed",
            F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
        )
    )


def consolidated_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One close per symbol and day across portfolios, flagging disagreeing copies."""
    return (
        read_bars(spark, tables_dir)
        .where(F.col("t").isNotNull())
        .groupBy("symbol", "t")
        .agg(
            F.max(latest_version()).alias("_win"),
            F.count_distinct("portfolio").alias("portfolios"),
            F.min("c").alias("_lo"),
            F.max("c").alias("_hi"),
        )
        .select(
            "symbol",
            "t",
            F.col("_win.c").alias("c"),
            "portfolios",
            F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("conflicting"),
        )
    )


def duplicate_bars_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar stored on two or more rows, with its copy count and distinct closes."""
    return duplicate_bars(read_bars(spark, tables_dir))


SYMBOL_COVERAGE_SQL = """
SELECT portfolio, symbol,
       CAST(epoch_ms(min(t)) AS DATE) AS first_date, CAST(epoch_ms(max(t)) AS DATE) AS last_date,
       count(DISTINCT t) AS bars, count(*) AS rows
FROM bars WHERE t IS NOT NULL GROUP BY portfolio, symbol"""

BAR_QUALITY_REPORT_SQL = """
SELECT portfolio, count(*) AS rows,
       count(*) FILTER (WHERE t IS NULL) AS null_t,
       count(*) FILTER (WHERE c IS NULL) AS null_c,
       count(*) FILTER (WHERE c = 0) AS zero_c,
       count(t) - count(DISTINCT (symbol, t)) FILTER (WHERE t IS NOT NULL) AS surplus_rows,
       count(DISTINCT symbol) AS symbols,
       CAST(epoch_ms(min(t)) AS DATE) AS first_date, CAST(epoch_ms(max(t)) AS DATE) AS last_date
FROM bars GROUP BY portfolio"""

BAR_GAPS_SQL = """
WITH days AS (SELECT DISTINCT portfolio, symbol, CAST(epoch_ms(t) AS DATE) AS d FROM bars WHERE t IS NOT NULL),
pairs AS (SELECT portfolio, symbol, lag(d) OVER (PARTITION BY portfolio, symbol ORDER BY d) AS gap_start, d AS gap_end FROM days)
SELECT portfolio, symbol, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS days
FROM pairs WHERE gap_end - gap_start > 4"""

LATE_BARS_SQL = """
WITH f AS (SELECT portfolio, symbol, min(landed_at) AS first_landed FROM bars GROUP BY portfolio, symbol)
SELECT b.portfolio, b.symbol, b.t, b.c, b.landed_at, f.first_landed,
       CAST(floor((epoch_us(b.landed_at) - epoch_us(f.first_landed)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM bars b JOIN f USING (portfolio, symbol)
WHERE epoch_us(b.landed_at) - epoch_us(f.first_landed) > 604800000000"""

CONSOLIDATED_CLOSES_SQL = """
WITH win AS (
    SELECT symbol, t, c FROM bars WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY landed_at DESC, c DESC NULLS LAST) = 1
),
agg AS (
    SELECT symbol, t, count(DISTINCT portfolio) AS portfolios, count(DISTINCT c) > 1 AS conflicting
    FROM bars WHERE t IS NOT NULL GROUP BY symbol, t
)
SELECT symbol, t, win.c, portfolios, conflicting FROM agg JOIN win USING (symbol, t)"""

DUPLICATE_BARS_SQL = """
SELECT portfolio, symbol, t, count(*) AS rows, count(DISTINCT c) AS closes,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM bars WHERE t IS NOT NULL GROUP BY portfolio, symbol, t HAVING count(*) >= 2"""
