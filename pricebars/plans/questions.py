"""Portfolio questions over the bar store.

Every job reads the stored bars with their declared schema, so symbols stay
text, and treats a bar stored on several rows as its latest landed version.
Each answers per portfolio; ``*_detail`` jobs return the full table a ranked
answer is taken from.

Whole-history questions: which symbol rose most (``top_gainer``), what 10,000
put into each symbol is worth now (``buy_and_hold``), the best compound
monthly growth over a date range (``top_monthly_growth``) and the largest fall
inside one ISO week (``worst_week``), plus their monthly and yearly variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.functions.metrics import cmgr
from pricebars.operators.calendar import filter_dates
from pricebars.operators.endpoints import endpoint_prices, period_endpoint_prices
from pricebars.operators.metrics import (
    portfolio_value,
    with_monthly_growth,
    with_pct_change,
    with_position_value,
    with_shares_bought,
)
from pricebars.operators.ranking import best_per_group, top_k_per_group, worst_per_group
from pricebars.plans.sql import LATEST_BARS_SQL, PCT_SQL
from pricebars.sources.tables import read_bars

# Range of the half-year growth question, both ends inclusive.
GROWTH_START = "2023-01-01"
GROWTH_END = "2023-06-30"
WEEK = ["week_year", "week"]
MONTH = ["year", "month"]

# ---------------------------------------------------------------- whole history


def gainers(bars: DataFrame) -> DataFrame:
    """Whole-history first price, last price and percentage change per series."""
    return with_pct_change(endpoint_prices(bars))


def top_gainer_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-history percentage change of every symbol in every portfolio."""
    return gainers(read_bars(spark, tables_dir))


def top_gainer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio, the symbol whose price rose most from its first bar to its last."""
    return best_per_group(gainers(read_bars(spark, tables_dir)), "percentage_change")


def top_gainers_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio, its ten symbols with the largest whole-history change, ranked."""
    return top_k_per_group(gainers(read_bars(spark, tables_dir)), "percentage_change", 10)


def market_top_gainer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Across the store, pooling portfolios, the one symbol that rose most."""
    pooled = with_pct_change(endpoint_prices(read_bars(spark, tables_dir), keys=["symbol"]))
    return best_per_group(pooled, "percentage_change", group_by=())


def endpoint_prices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio and symbol: first and last bar time and price, and bar count."""
    return endpoint_prices(read_bars(spark, tables_dir), with_times=True, count_bars=True)


TOP_GAINER_DETAIL_SQL = f"""
WITH {LATEST_BARS_SQL},
ends AS (
    SELECT portfolio, symbol,
           arg_min_null(c, t) AS first_day_price, arg_max_null(c, t) AS last_day_price
    FROM latest GROUP BY portfolio, symbol
)
SELECT portfolio, symbol, first_day_price, last_day_price, {PCT_SQL} AS percentage_change
FROM ends"""

TOP_GAINER_SQL = f"""
SELECT * FROM ({TOP_GAINER_DETAIL_SQL})
WHERE percentage_change IS NOT NULL AND NOT isnan(percentage_change)
QUALIFY row_number() OVER (PARTITION BY portfolio ORDER BY percentage_change DESC, symbol) = 1"""

TOP_GAINERS_TOP10_SQL = f"""
SELECT portfolio, CAST(rk AS INTEGER) AS rank, symbol, first_day_price, last_day_price, percentage_change
FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio ORDER BY percentage_change DESC, symbol) AS rk
    FROM ({TOP_GAINER_DETAIL_SQL})
    WHERE percentage_change IS NOT NULL AND NOT isnan(percentage_change)
) WHERE rk <= 10"""

MARKET_TOP_GAINER_SQL = f"""
WITH pooled AS (
    SELECT * FROM bars WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY landed_at DESC, c DESC NULLS LAST) = 1
),
ends AS (
    SELECT symbol, arg_min_null(c, t) AS first_day_price, arg_max_null(c, t) AS last_day_price
    FROM pooled GROUP BY symbol
)
SELECT symbol, first_day_price, last_day_price, {PCT_SQL} AS percentage_change
FROM ends
WHERE {PCT_SQL} IS NOT NULL AND NOT isnan({PCT_SQL})
ORDER BY percentage_change DESC, symbol
LIMIT 1"""

ENDPOINT_PRICES_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT portfolio, symbol, min(t) AS first_t, max(t) AS last_t,
       arg_min_null(c, t) AS first_day_price, arg_max_null(c, t) AS last_day_price,
       count(*) AS bars
FROM latest GROUP BY portfolio, symbol"""

# ------------------------------------------------------------------ buy and hold


def buy_and_hold_positions(bars: DataFrame) -> DataFrame:
    """Per series: first and last price, shares bought for the stake, their value."""
    return with_position_value(with_shares_bought(endpoint_prices(bars)))


def buy_and_hold_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio and symbol: shares bought for 10,000 and their value at the last bar."""
    return buy_and_hold_positions(read_bars(spark, tables_dir))


def buy_and_hold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio: what 10,000 put into each symbol is worth at its last bar, summed."""
    return portfolio_value(buy_and_hold_positions(read_bars(spark, tables_dir)), ["portfolio"])


def buy_and_hold_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total over every portfolio in the store; null on an empty store."""
    return portfolio_value(buy_and_hold_positions(read_bars(spark, tables_dir))).select(
        "portfolio_value"
    )


BUY_AND_HOLD_DETAIL_SQL = f"""
WITH {LATEST_BARS_SQL},
ends AS (
    SELECT portfolio, symbol,
           arg_min_null(c, t) AS first_day_price, arg_max_null(c, t) AS last_day_price
    FROM latest GROUP BY portfolio, symbol
)
SELECT portfolio, symbol, first_day_price, last_day_price,
       10000.0 / nullif(first_day_price, 0) AS shares_purchased,
       10000.0 / nullif(first_day_price, 0) * last_day_price AS value_today
FROM ends"""

BUY_AND_HOLD_SQL = f"""
SELECT portfolio, sum(value_today) AS portfolio_value, count(value_today) AS symbols_valued
FROM ({BUY_AND_HOLD_DETAIL_SQL}) GROUP BY portfolio"""

BUY_AND_HOLD_TOTAL_SQL = f"""
SELECT sum(value_today) AS portfolio_value FROM ({BUY_AND_HOLD_DETAIL_SQL})"""

# ---------------------------------------------------------------------- growth


def monthly_growth(bars: DataFrame, start=GROWTH_START, end=GROWTH_END) -> DataFrame:
    """Compound monthly growth of each series between ``start`` and ``end``."""
    return with_monthly_growth(endpoint_prices(filter_dates(bars, start, end)), start, end)


def top_monthly_growth_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound monthly growth of every series from 2023-01-01 to 2023-06-30."""
    return monthly_growth(read_bars(spark, tables_dir))


def top_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio, the symbol with the best growth from 2023-01-01 to 2023-06-30."""
    return best_per_group(monthly_growth(read_bars(spark, tables_dir)), "cmgr")


def cmgr_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound monthly growth of every series within each calendar year.

    Each year's range is January 1 to December 31, so ``num_months`` is the
    same 11.96774194 in every year; the endpoints are the year's first and
    last bars.
    """
    yearly = period_endpoint_prices(read_bars(spark, tables_dir), ["year"])
    months = F.months_between(
        F.make_date(F.col("year"), F.lit(12), F.lit(31)), F.make_date(F.col("year"), F.lit(1), F.lit(1))
    )
    return yearly.withColumn("num_months", months).withColumn(
        "cmgr", cmgr(F.col("first_day_price"), F.col("last_day_price"), F.col("num_months"))
    )


def _growth_sql(start: str, end: str, months: str) -> str:
    return f"""
WITH {LATEST_BARS_SQL},
ends AS (
    SELECT portfolio, symbol,
           arg_min_null(c, t) AS first_day_price, arg_max_null(c, t) AS last_day_price
    FROM dated WHERE d BETWEEN DATE '{start}' AND DATE '{end}'
    GROUP BY portfolio, symbol
)
SELECT portfolio, symbol, first_day_price, last_day_price,
       CAST({months} AS DOUBLE) AS num_months,
       pow(last_day_price / nullif(first_day_price, 0), 1.0 / CAST({months} AS DOUBLE)) - 1 AS cmgr
FROM ends"""


TOP_MONTHLY_GROWTH_DETAIL_SQL = _growth_sql(GROWTH_START, GROWTH_END, "5.93548387")

TOP_MONTHLY_GROWTH_SQL = f"""
SELECT * FROM ({TOP_MONTHLY_GROWTH_DETAIL_SQL})
WHERE cmgr IS NOT NULL AND NOT isnan(cmgr)
QUALIFY row_number() OVER (PARTITION BY portfolio ORDER BY cmgr DESC, symbol) = 1"""

CMGR_BY_YEAR_SQL = f"""
WITH {LATEST_BARS_SQL},
ends AS (
    SELECT portfolio, symbol, CAST(year(d) AS INTEGER) AS year,
           arg_min_null(c, t) AS first_day_price, arg_max_null(c, t) AS last_day_price
    FROM dated GROUP BY portfolio, symbol, year(d)
)
SELECT portfolio, symbol, year, first_day_price, last_day_price,
       CAST(11.96774194 AS DOUBLE) AS num_months,
       pow(last_day_price / nullif(first_day_price, 0), 1.0 / CAST(11.96774194 AS DOUBLE)) - 1 AS cmgr
FROM ends"""

# --------------------------------------------------------------- calendar periods


def period_returns(bars: DataFrame, periods: list[str]) -> DataFrame:
    """First price, last price and percentage change per series and period."""
    return with_pct_change(period_endpoint_prices(bars, periods))


def worst_week_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First price, last price and change inside every ISO week of every series."""
    return period_returns(read_bars(spark, tables_dir), WEEK)


def worst_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio, the symbol and ISO week with the largest fall inside the week."""
    return worst_per_group(
        period_returns(read_bars(spark, tables_dir), WEEK), "percentage_change", tie_break=["symbol", *WEEK]
    )


def best_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio, the symbol and ISO week with the largest rise inside the week."""
    return best_per_group(
        period_returns(read_bars(spark, tables_dir), WEEK), "percentage_change", tie_break=["symbol", *WEEK]
    )


def worst_weeks_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio, the ten symbol-weeks with the largest fall, ranked."""
    return top_k_per_group(
        period_returns(read_bars(spark, tables_dir), WEEK),
        "percentage_change",
        10,
        tie_break=["symbol", *WEEK],
        largest=False,
    )


def week_number_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and bare ISO week number, merging equal numbers of different years."""
    return period_returns(read_bars(spark, tables_dir), ["week"])


def monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First price, last price and change inside every calendar month of every series."""
    return period_returns(read_bars(spark, tables_dir), MONTH)


def best_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio, the symbol and month with the largest rise inside the month."""
    return best_per_group(
        period_returns(read_bars(spark, tables_dir), MONTH), "percentage_change", tie_break=["symbol", *MONTH]
    )


def worst_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio, the symbol and month with the largest fall inside the month."""
    return worst_per_group(
        period_returns(read_bars(spark, tables_dir), MONTH), "percentage_change", tie_break=["symbol", *MONTH]
    )


def yearly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First price, last price and change inside every calendar year of every series."""
    return period_returns(read_bars(spark, tables_dir), ["year"])


def _period_sql(cols: dict[str, str]) -> str:
    sel = ", ".join(f"CAST({expr} AS INTEGER) AS {name}" for name, expr in cols.items())
    keys = ", ".join(cols)
    return f"""
WITH {LATEST_BARS_SQL},
ends AS (
    SELECT portfolio, symbol, {sel},
           arg_min_null(c, t) AS first_day_price, arg_max_null(c, t) AS last_day_price
    FROM dated GROUP BY ALL
)
SELECT portfolio, symbol, {keys}, first_day_price, last_day_price, {PCT_SQL} AS percentage_change
FROM ends"""


def _pick_sql(detail: str, ties: str, descending: bool) -> str:
    direction = "DESC" if descending else "ASC"
    return f"""
SELECT * FROM ({detail})
WHERE percentage_change IS NOT NULL AND NOT isnan(percentage_change)
QUALIFY row_number() OVER (PARTITION BY portfolio ORDER BY percentage_change {direction}, {ties}) = 1"""


WORST_WEEK_DETAIL_SQL = _period_sql({"week_year": "isoyear(d)", "week": "weekofyear(d)"})
WORST_WEEK_SQL = _pick_sql(WORST_WEEK_DETAIL_SQL, "symbol, week_year, week", descending=False)
BEST_WEEK_SQL = _pick_sql(WORST_WEEK_DETAIL_SQL, "symbol, week_year, week", descending=True)
WORST_WEEKS_TOP10_SQL = f"""
SELECT portfolio, CAST(rk AS INTEGER) AS rank, symbol, week_year, week,
       first_day_price, last_day_price, percentage_change
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY portfolio ORDER BY percentage_change, symbol, week_year, week) AS rk
    FROM ({WORST_WEEK_DETAIL_SQL})
    WHERE percentage_change IS NOT NULL AND NOT isnan(percentage_change)
) WHERE rk <= 10"""
WEEK_NUMBER_ENDPOINTS_SQL = _period_sql({"week": "weekofyear(d)"})
MONTHLY_RETURNS_SQL = _period_sql({"year": "year(d)", "month": "month(d)"})
BEST_MONTH_SQL = _pick_sql(MONTHLY_RETURNS_SQL, "symbol, year, month", descending=True)
WORST_MONTH_SQL = _pick_sql(MONTHLY_RETURNS_SQL, "symbol, year, month", descending=False)
YEARLY_RETURNS_SQL = _period_sql({"year": "year(d)"})
