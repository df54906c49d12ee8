"""First and last price of a series, per group, and the same per bar.

A group's first price is the close at its earliest ``t`` and its last price
the close at its latest ``t``; when a ``t`` is stored on several rows the
latest landed version counts (see :mod:`pricebars.operators.dedupe`).

Both ends come from one aggregate over the group: the maximum of
``(t, landed_at, c)`` is the latest bar's winning version and the maximum of
``(-t, landed_at, c)`` the earliest bar's. The plan is scan -> partial
aggregate -> shuffle of one row per group and input split -> final aggregate,
so a group holding a large share of all rows costs no more than any other and
copies never need a separate de-duplication pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.operators.calendar import with_periods
from pricebars.operators.dedupe import latest_bars

SERIES_KEY = ("portfolio", "symbol")
# Columns a price question reads; projecting to them before de-duplication
# keeps the scan from reading the other bar fields.
PRICE_COLUMNS = ["portfolio", "symbol", "t", "c", "landed_at"]


def first_version() -> Column:
    """Struct whose maximum is the earliest bar's latest-landed version (price ``p``)."""
    return F.struct((-F.col("t")).alias("neg_t"), F.col("landed_at"), F.col("c").alias("p"))


def last_version() -> Column:
    """Struct whose maximum is the latest bar's latest-landed version (price ``p``)."""
    return F.struct(F.col("t"), F.col("landed_at"), F.col("c").alias("p"))


def _ends() -> list[Column]:
    return [F.max(first_version()).alias("_first"), F.max(last_version()).alias("_last")]


def endpoint_prices(
    bars: DataFrame,
    keys: tuple[str, ...] | list[str] = SERIES_KEY,
    with_times: bool = False,
    count_bars: bool = False,
) -> DataFrame:
    """One row per group of ``keys``: ``first_day_price`` and ``last_day_price``.

    Rows with null ``t`` are ignored. A null close at either end stays null;
    one bar is both ends. ``with_times`` adds ``first_t``/``last_t`` and
    ``count_bars`` adds ``bars``, the number of distinct ``t``.
    """
    aggs = _ends()
    if count_bars:
        aggs.append(F.count_distinct("t").alias("bars"))
    grouped = bars.where(F.col("t").isNotNull()).groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    if with_times:
        cols += [(-F.col("_first.neg_t")).alias("first_t"), F.col("_last.t").alias("last_t")]
    cols += [F.col("_first.p").alias("first_day_price"), F.col("_last.p").alias("last_day_price")]
    if count_bars:
        cols.append(F.col("bars"))
    return grouped.select(*cols)


def period_endpoint_prices(
    bars: DataFrame,
    periods: list[str] | tuple[str, ...],
    keys: tuple[str, ...] | list[str] = SERIES_KEY,
) -> DataFrame:
    """First and last price per series and calendar period of the UTC date.

    ``periods`` names calendar columns: ``["week_year", "week"]`` for ISO
    weeks, ``["year", "month"]`` for months, ``["year"]``, ``["date"]``, or a
    bare ``["week"]`` that merges equal week numbers of different years.
    """
    dated = with_periods(bars.where(F.col("t").isNotNull()), periods)
    return endpoint_prices(dated, [*keys, *periods])


def running_endpoints(bars: DataFrame) -> DataFrame:
    """On each bar: the series' first price and its latest price so far.

    The latest price up to and including a bar is its own close; the first is
    the close of the series' earliest bar, null included. Bars are
    de-duplicated by an aggregate first, so the window sees at most one row
    per trading day of a series, however many copies or rows the table holds.
    """
    one = latest_bars(bars.select(*PRICE_COLUMNS))
    series = Window.partitionBy(*SERIES_KEY).orderBy("t")
    return one.select(
        "portfolio",
        "symbol",
        "t",
        "c",
        F.first("c").over(series).alias("first_day_price"),
        F.col("c").alias("last_day_price"),
    )


def period_endpoints_per_bar(bars: DataFrame, periods=("week_year", "week")) -> DataFrame:
    """On each bar: the first and last price of its period (ISO week by default).

    A period of daily bars holds at most a handful of rows per series, so a
    window over ``(series, period)`` is bounded whatever the table's skew.
    """
    dated = with_periods(latest_bars(bars.select(*PRICE_COLUMNS)), periods)
    whole = Window.partitionBy("portfolio", "symbol", *periods).orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return dated.select(
        "portfolio",
        "symbol",
        "t",
        "c",
        *periods,
        F.first("c").over(whole).alias("first_day_price"),
        F.last("c").over(whole).alias("last_day_price"),
    )
