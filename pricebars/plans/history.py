"""What the store said about each bar, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.operators.dedupe import BAR_KEY
from pricebars.sources.tables import read_bars


def known_closes(bars: DataFrame) -> DataFrame:
    """Per bar, each close that the store gave for it, from when (``known_from``) until when (``known_until``).

    A landing replaces the close before it; of rows landed together, the
    largest close counts. Landings that change nothing add no row. The latest
    close has no ``known_until``. Copies are merged before the shuffle, so the
    window sees one row for each time that a bar landed.
    """
    # Of equal landings, null is the lowest close and NaN the highest.
    landings = bars.where("t is not null").groupBy(*BAR_KEY, "landed_at").agg(F.max(F.struct("c"))["c"].alias("c"))
    order = Window.partitionBy(*BAR_KEY).orderBy("landed_at")
    before = F.lag(F.struct("c")).over(order)
    changed = landings.withColumn("before", before).where("before is null or not (before.c <=> c)")
    return changed.select(
        *BAR_KEY, "c", F.col("landed_at").alias("known_from"), F.lead("landed_at").over(order).alias("known_until")
    )


def closes_known_at(bars: DataFrame, moment: str) -> DataFrame:
    """The closes as the store stood at ``moment`` (a timestamp text): portfolio, symbol, t and c."""
    at = F.lit(moment).cast("timestamp")
    known = (F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at))
    return known_closes(bars).where(known).select(*BAR_KEY, "c")


def prices_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every close that the store gave for a bar, with the time during which it held."""
    return known_closes(read_bars(spark, tables_dir))


PRICES_AS_KNOWN_SQL = """
WITH landings AS (
    SELECT portfolio, symbol, t, landed_at, c FROM bars WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY portfolio, symbol, t, landed_at ORDER BY c DESC NULLS LAST) = 1
),
changed AS (
    SELECT * FROM landings
    WINDOW series AS (PARTITION BY portfolio, symbol, t ORDER BY landed_at)
    QUALIFY row_number() OVER series = 1 OR lag(c) OVER series IS DISTINCT FROM c
)
SELECT portfolio, symbol, t, c, landed_at AS known_from,
       lead(landed_at) OVER (PARTITION BY portfolio, symbol, t ORDER BY landed_at) AS known_until
FROM changed"""
