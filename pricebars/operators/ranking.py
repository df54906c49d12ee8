"""Best, worst and top-k rows per group.

Null and NaN metrics never rank. Ties are broken by the ``tie_break`` columns
in ascending order, so results do not depend on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rankable(df: DataFrame, metric: str) -> DataFrame:
    m = F.col(metric)
    return df.where(m.isNotNull() & ~F.isnan(m))


def pick_per_group(
    df: DataFrame,
    metric: str,
    group_by: tuple[str, ...] | list[str] = ("portfolio",),
    tie_break: tuple[str, ...] | list[str] = ("symbol",),
    largest: bool = True,
) -> DataFrame:
    """The one whole row per group with the largest (or smallest) ``metric``.

    This is an aggregate of the minimum of ``(±metric, tie_break..., row)``:
    each input split keeps one candidate per group before the shuffle, so a
    huge group costs no more than a small one. Groups with nothing rankable
    give no row.
    """
    m = F.col(metric)
    key = (-m) if largest else m
    rest = [c for c in df.columns if c not in group_by]
    packed = F.struct(
        key.alias("_key"),
        *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_break)],
        *[F.col(c) for c in rest],
    )
    picked = _rankable(df, metric).groupBy(*group_by).agg(F.min(packed).alias("_pick"))
    if not group_by:
        picked = picked.where(F.col("_pick").isNotNull())
    return picked.select(*group_by, *[F.col(f"_pick.{c}").alias(c) for c in rest])


def best_per_group(df: DataFrame, metric: str, group_by=("portfolio",), tie_break=("symbol",)) -> DataFrame:
    """Row with the largest ``metric`` per group."""
    return pick_per_group(df, metric, group_by, tie_break, largest=True)


def worst_per_group(df: DataFrame, metric: str, group_by=("portfolio",), tie_break=("symbol",)) -> DataFrame:
    """Row with the smallest ``metric`` per group, even when it is positive."""
    return pick_per_group(df, metric, group_by, tie_break, largest=False)


def top_k_per_group(
    df: DataFrame,
    metric: str,
    k: int,
    group_by: tuple[str, ...] | list[str] = ("portfolio",),
    tie_break: tuple[str, ...] | list[str] = ("symbol",),
    largest: bool = True,
) -> DataFrame:
    """The ``k`` best rows per group, with ``rank`` 1..k as the first non-key column.

    ``row_number() <= k`` lets Spark plan a partial group limit before the
    shuffle, so at most ``k`` rows per group leave each input split.
    """
    m = F.col(metric)
    order = [m.desc() if largest else m.asc(), *[F.col(c).asc() for c in tie_break]]
    w = Window.partitionBy(*group_by).orderBy(*order)
    ranked = _rankable(df, metric).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    rest = [c for c in df.columns if c not in group_by]
    return ranked.select(*group_by, F.col("rank").cast("int").alias("rank"), *rest)
