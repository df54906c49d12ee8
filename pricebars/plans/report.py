"""The portfolio report: all four questions and their detail tables in one pass.

The store is scanned once. Bars are aggregated to one row per series and ISO
week holding the first and last bar of the week and, with conditional
structs, of the part of the week inside the growth range. Rolling those rows
up per series gives the whole-history and in-range endpoints exactly,
because the struct maximum is associative. The weekly rows are an order of
magnitude fewer than the bars, and everything else is derived from them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.functions.calendar import day_bounds_ms, utc_date
from pricebars.functions.metrics import cmgr, months_between_dates, pct_change, shares_bought
from pricebars.operators.calendar import with_periods
from pricebars.operators.endpoints import PRICE_COLUMNS, first_version, last_version
from pricebars.operators.metrics import (
    portfolio_value,
    with_monthly_growth,
    with_pct_change,
    with_position_value,
    with_shares_bought,
)
from pricebars.operators.ranking import best_per_group, worst_per_group
from pricebars.operators.universe import normalize_universe
from pricebars.plans.questions import (
    BUY_AND_HOLD_SQL,
    GROWTH_END,
    GROWTH_START,
    TOP_GAINER_SQL,
    TOP_MONTHLY_GROWTH_SQL,
    WEEK,
    WORST_WEEK_SQL,
)
from pricebars.sources.tables import read_bars, read_universe

REPORT_TABLES = [
    "top_gainer",
    "top_gainer_detail",
    "buy_and_hold",
    "buy_and_hold_detail",
    "top_monthly_growth",
    "top_monthly_growth_detail",
    "worst_week",
    "worst_week_detail",
]
_SERIES = ["portfolio", "symbol"]
#: Columns of the summary, and their names where a row holds the answers only.
ANSWERS = {
    "top_gainer": "gainer",
    "top_gainer_pct": "gainer_change",
    "portfolio_value": "portfolio_value",
    "symbols_valued": "symbols_valued",
    "top_growth_symbol": "grower",
    "top_growth_cmgr": "cmgr",
    "worst_week_symbol": "loser",
    "worst_week_year": "week_year",
    "worst_week": "week",
    "worst_week_pct": "loser_change",
}


def weekly_extremes(
    bars: DataFrame, start=GROWTH_START, end=GROWTH_END, in_range: F.Column | None = None
) -> DataFrame:
    """Per series and ISO week: first and last bar, overall and inside ``start..end``.

    ``in_range`` replaces that range by a condition on the bar.
    """
    lo, hi = day_bounds_ms(start, end)
    timed = with_periods(bars.where(F.col("t").isNotNull()).select(*PRICE_COLUMNS), WEEK)
    if in_range is None:
        in_range = (F.col("t") >= F.lit(lo)) & (F.col("t") < F.lit(hi))
    first, last = first_version(), last_version()
    return timed.groupBy(*_SERIES, *WEEK).agg(
        F.max(first).alias("_first"),
        F.max(last).alias("_last"),
        F.max(F.when(in_range, first)).alias("_rfirst"),
        F.max(F.when(in_range, last)).alias("_rlast"),
    )


def report_tables(bars: DataFrame, start=GROWTH_START, end=GROWTH_END, weekly: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four answers and their detail tables, all derived from :func:`weekly_extremes`."""
    weekly = weekly_extremes(bars, start, end) if weekly is None else weekly
    series = weekly.groupBy(*_SERIES).agg(
        F.max("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.max("_rfirst").alias("_rfirst"),
        F.max("_rlast").alias("_rlast"),
    )
    ends = series.select(
        *_SERIES, F.col("_first.p").alias("first_day_price"), F.col("_last.p").alias("last_day_price")
    )
    gain = with_pct_change(ends)
    hold = with_position_value(with_shares_bought(ends))
    growth = with_monthly_growth(
        series.where(F.col("_rfirst").isNotNull()).select(
            *_SERIES, F.col("_rfirst.p").alias("first_day_price"), F.col("_rlast.p").alias("last_day_price")
        ),
        start,
        end,
    )
    weeks = with_pct_change(
        weekly.select(
            *_SERIES, *WEEK, F.col("_first.p").alias("first_day_price"), F.col("_last.p").alias("last_day_price")
        )
    )
    return {
        "top_gainer": best_per_group(gain, "percentage_change"),
        "top_gainer_detail": gain,
        "buy_and_hold": portfolio_value(hold, ["portfolio"]),
        "buy_and_hold_detail": hold,
        "top_monthly_growth": best_per_group(growth, "cmgr"),
        "top_monthly_growth_detail": growth,
        "worst_week": worst_per_group(weeks, "percentage_change", tie_break=["symbol", *WEEK]),
        "worst_week_detail": weeks,
    }


def _rankable(metric: F.Column) -> F.Column:
    return metric.isNotNull() & ~F.isnan(metric)


def report_summary(
    weekly: DataFrame, start=GROWTH_START, end=GROWTH_END, skip_nan: bool = False
) -> DataFrame:
    """One row per portfolio with bars: the four answers side by side.

    With ``skip_nan``, a position whose value is NaN does not count.

    A straight pipeline of aggregates: the weekly rows roll up per series,
    keeping the series' worst week, and the series roll up per portfolio.
    Each pick is the minimum of a struct led by the metric and the tie-break
    columns, which composes exactly across the two levels.
    """
    week_pct = pct_change(F.col("_first.p"), F.col("_last.p"))
    week_pick = F.when(
        _rankable(week_pct),
        F.struct(week_pct.alias("pct"), F.col("week_year"), F.col("week")),
    )
    series = weekly.groupBy(*_SERIES).agg(
        F.max("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.max("_rfirst").alias("_rfirst"),
        F.max("_rlast").alias("_rlast"),
        F.min(week_pick).alias("_week"),
    )
    first, last = F.col("_first.p"), F.col("_last.p")
    gain = pct_change(first, last)
    growth = cmgr(F.col("_rfirst.p"), F.col("_rlast.p"), months_between_dates(start, end))
    value = shares_bought(first) * last
    if skip_nan:
        value = F.when(_rankable(value), value)
    answers = series.groupBy("portfolio").agg(
        F.min(F.when(_rankable(gain), F.struct((-gain).alias("k"), F.col("symbol"), gain.alias("v")))).alias("_gain"),
        F.sum(value).alias("portfolio_value"),
        F.count(value).alias("symbols_valued"),
        F.min(F.when(_rankable(growth), F.struct((-growth).alias("k"), F.col("symbol"), growth.alias("v")))).alias(
            "_growth"
        ),
        F.min(
            F.when(
                F.col("_week").isNotNull(),
                F.struct(F.col("_week.pct"), F.col("symbol"), F.col("_week.week_year"), F.col("_week.week")),
            )
        ).alias("_worst"),
    )
    return answers.select(
        "portfolio",
        F.col("_gain.symbol").alias("top_gainer"),
        F.col("_gain.v").alias("top_gainer_pct"),
        "portfolio_value",
        "symbols_valued",
        F.col("_growth.symbol").alias("top_growth_symbol"),
        F.col("_growth.v").alias("top_growth_cmgr"),
        F.col("_worst.symbol").alias("worst_week_symbol"),
        F.col("_worst.week_year").alias("worst_week_year"),
        F.col("_worst.week").alias("worst_week"),
        F.col("_worst.pct").alias("worst_week_pct"),
    )


def write_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write every report table as Parquet under ``out_dir``; return the summary.

    The weekly rows are kept in memory (spilling to disk) across the nine
    writes and released afterwards; lost blocks are recomputed from the scan.
    """
    weekly = weekly_extremes(read_bars(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = report_tables(None, weekly=weekly)
        for name in REPORT_TABLES:
            tables[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")
        report_summary(weekly).write.mode("overwrite").parquet(f"{out_dir}/summary")
    finally:
        weekly.unpersist()
    return spark.read.parquet(f"{out_dir}/summary")


def portfolio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio: top gainer, buy-and-hold value, best half-year growth and worst week.

    The store is scanned once and reduced by three aggregation levels
    (week, series, portfolio); nothing is cached or joined.
    """
    return report_summary(weekly_extremes(read_bars(spark, tables_dir)))


def market_years(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Per calendar year, the four answers for one portfolio of all listed companies.

    A symbol's bars are pooled over all portfolios. Growth is measured over
    January to June of each year.
    """
    listed = bars.join(normalize_universe(universe).select("symbol"), "symbol", "left_semi")
    day = utc_date(F.col("t"))
    yearly = listed.withColumn("portfolio", F.year(day)).where(F.col("portfolio").isNotNull())
    return report_summary(weekly_extremes(yearly, in_range=F.month(day) <= 6), skip_nan=True).select(
        F.col("portfolio").alias("year"), *[F.col(old).alias(new) for old, new in ANSWERS.items()]
    )


def market_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar year, the four answers for all companies of the universe as one portfolio."""
    return market_years(read_bars(spark, tables_dir), read_universe(spark, tables_dir))


PORTFOLIO_REPORT_SQL = f"""
WITH gain AS ({TOP_GAINER_SQL}),
hold AS ({BUY_AND_HOLD_SQL}),
growth AS ({TOP_MONTHLY_GROWTH_SQL}),
week AS ({WORST_WEEK_SQL})
SELECT hold.portfolio, gain.symbol AS top_gainer, gain.percentage_change AS top_gainer_pct,
       hold.portfolio_value, hold.symbols_valued,
       growth.symbol AS top_growth_symbol, growth.cmgr AS top_growth_cmgr,
       week.symbol AS worst_week_symbol, week.week_year AS worst_week_year, week.week AS worst_week,
       week.percentage_change AS worst_week_pct
FROM hold LEFT JOIN gain USING (portfolio) LEFT JOIN growth USING (portfolio) LEFT JOIN week USING (portfolio)"""
