"""Numbering rows in order without bringing them together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.sources.workspace import stage

#: ``monotonically_increasing_id`` counts a partition's rows in these low bits.
ROW_BITS = 33


def number_rows(rows: DataFrame, order: list[str], within: list[str] | None = None, column: str = "place") -> DataFrame:
    """``rows`` with ``column``: each row's place, from 0, in ascending ``order`` within its group.

    Groups are the distinct values of ``within`` (null is one, and no columns
    make one group). Rows are dealt out by ranges and sorted, so a row's place
    is its place in its range plus the rows of earlier ranges. Only one count
    for each range and group is brought together. Rows equal in ``order`` get
    different places in no stated order. The sorted rows are written first, so
    a lost executor cannot number them anew.
    """
    within = within or []
    keys = [*within, *order]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    found = stage(sorted_rows.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_row", ROW_BITS).alias("_part")
    counts = found.groupBy(part, *within).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage(
        counts.select(
            F.col("_part").alias("_part_"),
            *[F.col(x).alias(f"_{i}_") for i, x in enumerate(within)],
            (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"),
        ),
        "numbered",
    )
    same = F.shiftright("_row", ROW_BITS) == F.col("_part_")
    for i, x in enumerate(within):
        same &= F.col(x).eqNullSafe(F.col(f"_{i}_"))
    return found.join(offsets, same).select(*rows.columns, (F.col("_row") + F.col("_offset")).alias(column))
