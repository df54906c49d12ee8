"""Checks of the text dates typed into portfolio definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four digits, a hyphen, one or two digits, a hyphen, one or two digits.
REQUEST_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Reject reasons of a request's date range, in the order they are checked.
DATE_REASONS = ["missing_start", "bad_start", "bad_end", "end_before_start"]


def parse_request_date(text: Column) -> Column:
    """The calendar day named by ``text``, or null when it is not well formed.

    Unpadded months and days are accepted (``2023-1-5``); the pattern guard
    stops the parser from reading ``2021-001-01`` as January, and the strict
    parser rejects impossible days such as ``2023-02-29``.
    """
    return F.when(
        text.rlike(REQUEST_DATE_PATTERN), F.try_to_date(text, "yyyy-M-d")
    )


def request_date_reason(start: Column, end: Column) -> Column:
    """First failing check of a ``start``/``end`` text pair, else null."""
    start_day = parse_request_date(start)
    end_day = parse_request_date(end)
    return (
        F.when(start.isNull(), F.lit("missing_start"))
        .when(start_day.isNull(), F.lit("bad_start"))
        .when(end_day.isNull(), F.lit("bad_end"))
        .when(end_day < start_day, F.lit("end_before_start"))
    )
