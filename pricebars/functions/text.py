"""Normalization of hand-typed symbol and company-name text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"
_NAME_EDGE = r"^[\s\ufeff]+|\s+$"


def normalize_symbol(symbol: Column) -> Column:
    """Symbol trimmed of surrounding white space and upper-cased; '' becomes null.

    Digits and dots are kept, so ``0013`` and ``ABCD.B`` stay as typed.
    """
    key = F.upper(F.regexp_replace(symbol, _EDGE_SPACE, ""))
    return F.when(key != F.lit(""), key)


def clean_name(name: Column) -> Column:
    """Company name without a leading byte-order mark or surrounding white space."""
    return F.regexp_replace(name, _NAME_EDGE, "")
