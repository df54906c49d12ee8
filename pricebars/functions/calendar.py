"""Calendar fields of a bar time.

Bar times ``t`` are epoch milliseconds. All fields here are computed from ``t``
with explicit zones, never from the session time zone, so a job gives the same
answer wherever it runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
_EPOCH_DAY = dt.date(1970, 1, 1)
# Bar times from 0001-01-01 00:00:00 to 9999-12-31 23:59:59.999 UTC, in epoch ms.
# Times outside them name no calendar day and give null fields instead of an
# overflow error, so one corrupt row cannot fail a job.
MIN_T = -62_135_596_800_000
MAX_T = 253_402_300_799_999


def _calendar_time(t_ms: Column) -> Column:
    return F.when((t_ms >= F.lit(MIN_T)) & (t_ms <= F.lit(MAX_T)), t_ms)


def wall_clock(t_ms: Column, tz: str = "UTC") -> Column:
    """Wall-clock time of ``t_ms`` in ``tz`` as TIMESTAMP_NTZ, whole seconds.

    Milliseconds are dropped (floor). The value is built by adding seconds to
    the NTZ epoch and, for other zones, converting from UTC with the zone's
    rules, daylight saving included.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("SECOND", F.floor(_calendar_time(t_ms) / F.lit(1000)), epoch)
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def utc_date(t_ms: Column) -> Column:
    """UTC calendar date of ``t_ms`` by integer arithmetic (no time zone)."""
    return F.date_from_unix_date(F.floor(_calendar_time(t_ms) / F.lit(MS_PER_DAY)).cast("int"))


def calendar_fields(t_ms: Column, tz: str = "UTC") -> dict[str, Column]:
    """``timestamp, date, year, month, week, week_year`` of ``t_ms`` in ``tz``.

    ``week`` is the ISO week (Monday start, week 1 holds the first Thursday)
    and ``week_year`` its ISO year, so 2024-12-30 is week 1 of 2025.
    """
    ts = wall_clock(t_ms, tz)
    day = ts.cast("date") if tz.upper() != "UTC" else utc_date(t_ms)
    return {
        "timestamp": ts,
        "date": day,
        "year": F.year(day),
        "month": F.month(day),
        "week": F.weekofyear(day),
        "week_year": F.extract(F.lit("YEAROFWEEK"), day).cast("int"),
    }


def to_day(value: str | dt.date) -> dt.date:
    """A ``yyyy-MM-dd`` text or a date as :class:`datetime.date`."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_bounds_ms(start: str | dt.date, end: str | dt.date) -> tuple[int, int]:
    """Half-open ``[lo, hi)`` epoch-ms bounds of UTC days ``start..end``.

    Comparing the stored ``t`` with these literals lets the Parquet scan skip
    row groups; a filter on a derived date could not be pushed down.
    """
    lo = (to_day(start) - _EPOCH_DAY).days * MS_PER_DAY
    hi = ((to_day(end) - _EPOCH_DAY).days + 1) * MS_PER_DAY
    return lo, hi
