"""Return, valuation and growth formulas.

All arithmetic is in doubles, in the order the formulas are written, and every
division is a ``try_divide`` so a zero divisor gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebars.functions.calendar import to_day

# Money put into each symbol by the buy-and-hold valuation.
STAKE = 10000.0


def pct_change(first: Column, last: Column) -> Column:
    """``(last - first) / first * 100``; null when a price is null or first is 0."""
    return F.try_divide(last - first, first) * F.lit(100.0)


def shares_bought(first: Column, stake: float = STAKE) -> Column:
    """Fractional shares bought for ``stake`` at price ``first``."""
    return F.try_divide(F.lit(float(stake)), first)


def months_between_dates(start, end) -> Column:
    """Months from ``start`` to ``end`` as Spark counts them, 8 decimals.

    Whole months plus leftover days / 31; 2023-01-01 to 2023-06-30 is
    5.93548387. The two dates are literals, so the optimizer folds this.
    """
    return F.months_between(F.lit(to_day(end)), F.lit(to_day(start)))


def cmgr(first: Column, last: Column, num_months: Column) -> Column:
    """Compound monthly growth ``(last / first) ^ (1 / num_months) - 1``."""
    return F.pow(F.try_divide(last, first), F.try_divide(F.lit(1.0), num_months)) - F.lit(1.0)
