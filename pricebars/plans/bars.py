"""Per-bar views of the store: calendar fields, date ranges and running endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebars.operators.calendar import CALENDAR_COLUMNS, add_calendar, filter_dates
from pricebars.operators.endpoints import period_endpoints_per_bar, running_endpoints
from pricebars.plans.sql import LATEST_BARS_SQL
from pricebars.schemas import BAR_COLUMNS
from pricebars.sources.tables import read_bars

# Range kept by ``bars_in_range``, both ends inclusive.
RANGE_START = "2023-01-01"
RANGE_END = "2023-06-30"
NEW_YORK = "America/New_York"
_KEPT = ["portfolio", "symbol", "t", "c", "landed_at"]


def add_calendar_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar row with its UTC time, date, year, month, ISO week and week-year."""
    return add_calendar(read_bars(spark, tables_dir).select(*_KEPT)).select(*_KEPT, *CALENDAR_COLUMNS)


def calendar_new_york(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar row with its calendar fields in New York exchange time."""
    return add_calendar(read_bars(spark, tables_dir).select(*_KEPT), NEW_YORK).select(
        *_KEPT, *CALENDAR_COLUMNS
    )


def bars_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bar rows dated 2023-01-01 to 2023-06-30 (UTC), repeats kept."""
    return filter_dates(read_bars(spark, tables_dir), RANGE_START, RANGE_END).select(*BAR_COLUMNS)


def running_endpoints_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On each bar: the series' first price and its own, latest-so-far price."""
    return running_endpoints(read_bars(spark, tables_dir))


def period_endpoints_per_bar_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On each bar: the first and last price of its ISO week in its series."""
    return period_endpoints_per_bar(read_bars(spark, tables_dir)).select(
        "portfolio", "symbol", "t", "c", "week_year", "week", "first_day_price", "last_day_price"
    )


def _calendar_sql(ts: str) -> str:
    return f"""
WITH x AS (SELECT portfolio, symbol, t, c, landed_at, {ts} AS ts FROM bars)
SELECT portfolio, symbol, t, c, landed_at, ts AS timestamp, CAST(ts AS DATE) AS date,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(weekofyear(ts) AS INTEGER) AS week, CAST(isoyear(ts) AS INTEGER) AS week_year
FROM x"""


ADD_CALENDAR_SQL = _calendar_sql("epoch_ms(CAST(floor(t / 1000.0) AS BIGINT) * 1000)")
CALENDAR_NEW_YORK_SQL = _calendar_sql(f"timezone('{NEW_YORK}', to_timestamp(floor(t / 1000.0)))")

BARS_IN_RANGE_SQL = f"""
SELECT * FROM bars
WHERE t IS NOT NULL AND CAST(epoch_ms(t) AS DATE) BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'"""

RUNNING_ENDPOINTS_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT portfolio, symbol, t, c,
       first_value(c) OVER (PARTITION BY portfolio, symbol ORDER BY t) AS first_day_price,
       c AS last_day_price
FROM latest"""

PERIOD_ENDPOINTS_PER_BAR_SQL = f"""
WITH {LATEST_BARS_SQL},
w AS (SELECT *, CAST(isoyear(d) AS INTEGER) AS week_year, CAST(weekofyear(d) AS INTEGER) AS week FROM dated)
SELECT portfolio, symbol, t, c, week_year, week,
       first_value(c) OVER g AS first_day_price, last_value(c) OVER g AS last_day_price
FROM w
WINDOW g AS (PARTITION BY portfolio, symbol, week_year, week ORDER BY t
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
