"""Portfolio definitions and the download requests they imply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.functions.dates import parse_request_date, request_date_reason


def current_portfolios(portfolios: DataFrame) -> DataFrame:
    """The latest saved version of each portfolio name, all columns as stored."""
    latest = F.max(F.struct("defined_at", "symbols", "start_date", "end_date")).alias("_v")
    return portfolios.groupBy("portfolio").agg(latest).select(
        "portfolio", "_v.symbols", "_v.start_date", "_v.end_date", "_v.defined_at"
    )


def entries(symbols: str = "symbols") -> F.Column:
    """Distinct non-null entries of a symbol list, compared as exact text."""
    return F.array_distinct(F.filter(F.col(symbols), lambda s: s.isNotNull()))


def plan_requests(current: DataFrame) -> DataFrame:
    """One request per current portfolio and distinct non-null symbol entry."""
    return current.select(
        "portfolio", F.explode(entries()).alias("symbol"), "start_date", "end_date"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's first failing date check as ``reject_reason`` (null: valid)."""
    return requests.withColumn(
        "reject_reason", request_date_reason(F.col("start_date"), F.col("end_date"))
    )


def valid_ranges(current: DataFrame) -> DataFrame:
    """Current portfolios whose dates pass validation, with the parsed range."""
    return current.where(request_date_reason(F.col("start_date"), F.col("end_date")).isNull()).select(
        "portfolio",
        "symbols",
        parse_request_date(F.col("start_date")).alias("start_day"),
        parse_request_date(F.col("end_date")).alias("end_day"),
    )


def definition_changes(portfolios: DataFrame) -> DataFrame:
    """Symbols added and removed by each saved version relative to the one before.

    The window runs over one portfolio's versions only, a handful of rows per
    name however large the table grows.
    """
    versions = portfolios.dropDuplicates()
    order = Window.partitionBy("portfolio").orderBy("defined_at")
    now = entries()
    before = F.array_distinct(F.filter(F.lag("symbols").over(order), lambda s: s.isNotNull()))
    paired = versions.select(
        "portfolio",
        "defined_at",
        F.row_number().over(order).alias("_n"),
        now.alias("_now"),
        before.alias("_before"),
    ).where(F.col("_n") > 1)
    added = paired.select(
        "portfolio", "defined_at", F.explode(F.array_except("_now", "_before")).alias("symbol"), F.lit("added").alias("change")
    )
    removed = paired.select(
        "portfolio",
        "defined_at",
        F.explode(F.array_except("_before", "_now")).alias("symbol"),
        F.lit("removed").alias("change"),
    )
    return added.unionByName(removed)
