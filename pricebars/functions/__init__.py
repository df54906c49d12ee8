"""Column expressions shared by the operators.

Each function takes and returns :class:`pyspark.sql.Column` objects built from
Spark built-ins only, so they stay inside whole-stage code generation.
"""

from pricebars.functions.calendar import (
    calendar_fields,
    day_bounds_ms,
    utc_date,
    wall_clock,
)
from pricebars.functions.dates import parse_request_date, request_date_reason
from pricebars.functions.metrics import (
    STAKE,
    cmgr,
    months_between_dates,
    pct_change,
    shares_bought,
)
from pricebars.functions.text import clean_name, normalize_symbol

__all__ = [
    "STAKE",
    "calendar_fields",
    "clean_name",
    "cmgr",
    "day_bounds_ms",
    "months_between_dates",
    "normalize_symbol",
    "parse_request_date",
    "pct_change",
    "request_date_reason",
    "shares_bought",
    "utc_date",
    "wall_clock",
]
