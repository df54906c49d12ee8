"""Calendar columns and date-range filters on bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.functions.calendar import calendar_fields, day_bounds_ms

CALENDAR_COLUMNS = ["timestamp", "date", "year", "month", "week", "week_year"]


def add_calendar(bars: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``timestamp, date, year, month, week, week_year`` of ``t`` in ``tz``.

    Rows are neither dropped nor merged; a null ``t`` gives null fields.
    """
    return bars.withColumns(calendar_fields(F.col("t"), tz))


def with_periods(bars: DataFrame, periods: list[str] | tuple[str, ...]) -> DataFrame:
    """Add only the UTC calendar columns named in ``periods``."""
    fields = calendar_fields(F.col("t"), "UTC")
    wanted = {p: fields[p] for p in periods if p in fields and p not in bars.columns}
    return bars.withColumns(wanted) if wanted else bars


def filter_dates(bars: DataFrame, start, end) -> DataFrame:
    """Keep bars whose UTC date lies from ``start`` to ``end``, both inclusive.

    The bounds are compared with the stored ``t``, so they reach the Parquet
    scan as pushed filters.
    """
    lo, hi = day_bounds_ms(start, end)
    return bars.where((F.col("t") >= F.lit(lo)) & (F.col("t") < F.lit(hi)))
