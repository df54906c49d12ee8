"""Weekly and monthly bars, and the value of a portfolio rebalanced every month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.functions.calendar import utc_date
from pricebars.functions.metrics import STAKE
from pricebars.operators.dedupe import latest_bars
from pricebars.operators.endpoints import PRICE_COLUMNS
from pricebars.sources.tables import read_bars
from pricebars.sources.workspace import new_work_dir

SERIES = ["portfolio", "symbol"]


def _real(x: str) -> Column:
    """The column without its NaN values."""
    return F.when(~F.isnan(x), F.col(x))


def aggregate_periods(bars: DataFrame) -> DataFrame:
    """One bar per series and ISO week, and one per series and calendar month.

    ``o`` and ``c`` are those of the first and last day, nulls included. The
    other fields skip null and NaN; ``vw`` is weighted by volume.
    """
    day = utc_date(F.col("t"))
    starts = F.array(
        *[
            F.struct(F.lit(name).alias("period"), F.trunc(day, name).cast("date").alias("start_date"))
            for name in ("week", "month")
        ]
    )
    each = latest_bars(bars).withColumn("_period", F.explode(starts)).where("_period.start_date is not null")
    weight = F.when(_real("vw").isNotNull(), _real("v"))
    return each.groupBy(*SERIES, "_period.period", "_period.start_date").agg(
        F.min_by("o", "t").alias("o"),
        F.max(_real("h")).alias("h"),
        F.min(_real("l")).alias("l"),
        F.max_by("c", "t").alias("c"),
        F.sum(_real("v")).alias("v"),
        F.try_divide(F.sum(F.col("vw") * weight), F.sum(weight)).alias("vw"),
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("bars"),
    )


def period_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write weekly and monthly bars as a table with a folder per period; return it."""
    path = f"{new_work_dir(spark, 'period-bars')}/period_bars"
    rows = aggregate_periods(read_bars(spark, tables_dir))
    rows.write.partitionBy("period").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def rebalanced_values(bars: DataFrame, stake: float = STAKE) -> DataFrame:
    """Value of each portfolio that spreads its money equally again at every month's end.

    It starts with ``stake`` in each symbol that has a bar on the first day.
    From one rebalance day to the next, money grows by the mean price ratio of
    the symbols held; a symbol without a bar in between keeps its price. So a
    value is the first one times all ratios since, and after one aggregate per
    series and month no step needs more than a row per series and month.
    """
    priced = latest_bars(bars.select(*PRICE_COLUMNS)).where("c > 0 and c < double('infinity')")
    monthly = (
        priced.groupBy(*SERIES, F.trunc(utc_date(F.col("t")), "month").alias("month"))
        .agg(F.min(F.struct("t", "c")).alias("first"), F.max(F.struct("t", "c")).alias("last"))
        .where("month is not null")
    )
    month_ends = monthly.groupBy("portfolio", "month").agg(F.max("last.t").alias("day"))
    begins = monthly.groupBy("portfolio").agg(F.min("first.t").alias("day"))
    at_end = monthly.join(month_ends, ["portfolio", "month"]).select(*SERIES, "day", F.col("last.c").alias("c"))
    at_begin = monthly.join(begins, "portfolio").where("first.t = day").select(*SERIES, "day", F.col("first.c").alias("c"))
    held = at_end.unionByName(at_begin).distinct()  # a first day may end its month

    days = Window.partitionBy("portfolio").orderBy("day")
    next_days = held.select("portfolio", "day").distinct().withColumn("next_day", F.lead("day").over(days))
    later = F.lead(F.struct("day", "c")).over(Window.partitionBy(*SERIES).orderBy("day"))
    ratio = F.when(F.col("later.day") == F.col("next_day"), F.col("later.c") / F.col("c")).otherwise(1.0)
    growth = (
        held.withColumn("later", later)
        .join(next_days, ["portfolio", "day"])
        .groupBy("portfolio", "day")
        .agg(F.count(F.lit(1)).alias("symbols_held"), F.avg(ratio).alias("growth"))
    )
    before = F.coalesce(F.product("growth").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    return growth.select(
        "portfolio",
        F.col("day").alias("t"),
        utc_date(F.col("day")).alias("date"),
        (F.first("symbols_held").over(days) * F.lit(stake) * before).alias("value"),
        "symbols_held",
    )


def rebalanced_portfolio_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portfolio and month's end, its value when spread equally over its symbols every month."""
    return rebalanced_values(read_bars(spark, tables_dir))
