"""Joins of many rows with a small per-key summary, safe against hot keys.

Attaching a per-series value (a first price, a first landing time) back to
the bars is a join on the series key. If one series holds a large share of
all rows, a plain shuffle join sends all of them to one task. Here every key
whose row count exceeds ``hot_rows`` is split over ``buckets`` tasks: its rows
get a salt from a hash of their own values, so a retried task salts them the
same way, and only its summary row is copied once per bucket. Other keys keep
salt 0 and join as usual.

At most ``total rows / hot_rows`` keys can be hot, so the list of hot keys is
small by construction and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is split across tasks.
HOT_ROWS = 5_000_000
# Number of tasks a hot key's rows are spread over.
BUCKETS = 64


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Counting runs a job, so use this for small derived tables (portfolio
    definitions), not for bar-sized ones.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_per_key(
    rows: DataFrame,
    summary: DataFrame,
    keys: list[str],
    row_count: str,
    salt_by: list[str | Column],
    how: str = "inner",
    hot_rows: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Join ``rows`` with ``summary`` (one row per key, ``row_count`` rows of it each).

    ``hot_rows`` and ``buckets`` default to the module's ``HOT_ROWS`` and
    ``BUCKETS`` at call time.
    """
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    buckets = BUCKETS if buckets is None else buckets
    hot = summary.where(F.col(row_count) > hot_rows).select(*keys).withColumn("_hot", F.lit(True))
    fan = F.when(F.col("_hot"), F.lit(buckets)).otherwise(F.lit(1))
    salted_rows = (
        rows.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.pmod(F.xxhash64(*salt_by), fan.cast("long")))
        .drop("_hot")
    )
    copied_summary = (
        summary.drop(row_count)
        .join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), (fan - 1).cast("long"))))
        .drop("_hot")
    )
    return salted_rows.join(copied_summary, [*keys, "_salt"], how).drop("_salt")
