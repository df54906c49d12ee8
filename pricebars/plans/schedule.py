"""When to ask the vendor for which days, within its rate limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.functions.dates import parse_request_date
from pricebars.operators.numbering import number_rows
from pricebars.operators.requests import current_portfolios, plan_requests, validate_requests
from pricebars.plans.ingest import CURRENT_SQL
from pricebars.sources.tables import read_portfolios

#: Calls that the vendor answers in a minute.
CALLS_PER_MINUTE = 4


def schedule_calls(portfolios: DataFrame, per_minute: int = CALLS_PER_MINUTE) -> DataFrame:
    """One row per vendor call: symbol, first and last day, portfolios served, and second of its start.

    Requests for a symbol whose days overlap or follow each other share a
    call, so no day is asked for twice. Equal date ranges are merged first,
    which keeps a symbol that nearly all portfolios hold small. Slots are
    numbered over ranges of calls, not in one task.
    """
    valid = validate_requests(plan_requests(current_portfolios(portfolios))).where("reject_reason is null")
    requests = valid.select(
        "portfolio",
        "symbol",
        parse_request_date(F.col("start_date")).alias("start_date"),
        parse_request_date(F.col("end_date")).alias("end_date"),
    )
    order = Window.partitionBy("symbol").orderBy("start_date", "end_date")
    reached = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranges = requests.select("symbol", "start_date", "end_date").distinct().withColumn("reached", reached)
    new = (F.col("reached").isNull() | (F.col("start_date") > F.date_add("reached", 1))).cast("int")
    call = F.sum(new).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("call")
    ranges = ranges.select("symbol", "start_date", "end_date", call)
    calls = requests.join(ranges, ["symbol", "start_date", "end_date"]).groupBy("symbol", "call").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.count_distinct("portfolio").alias("portfolios"),
    )
    slots = number_rows(calls.drop("call"), ["symbol", "start_date"], column="slot")
    return slots.select(
        "symbol", "start_date", "end_date", "portfolios", F.floor(F.col("slot") * 60 / per_minute).alias("start_second")
    )


def download_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor calls that refresh all portfolios, each with its time slot."""
    return schedule_calls(read_portfolios(spark, tables_dir))


# Slots may go to the calls in any order; here they follow symbol and date.
DOWNLOAD_SCHEDULE_SQL = f"""
WITH {CURRENT_SQL},
days AS (
    SELECT DISTINCT symbol, portfolio, unnest(generate_series(
        CAST(strptime(start_date, '%Y-%m-%d') AS DATE), CAST(strptime(end_date, '%Y-%m-%d') AS DATE), INTERVAL 1 DAY)) AS d
    FROM validated WHERE reject_reason IS NULL
),
spans AS (
    SELECT *, CAST(d AS DATE) - CAST(dense_rank() OVER (PARTITION BY symbol ORDER BY d) AS INTEGER) AS span FROM days
),
calls AS (
    SELECT symbol, CAST(min(d) AS DATE) AS start_date, CAST(max(d) AS DATE) AS end_date,
           count(DISTINCT portfolio) AS portfolios
    FROM spans GROUP BY symbol, span
)
SELECT *, 15 * (row_number() OVER (ORDER BY symbol, start_date) - 1) AS start_second FROM calls"""
