"""Comparing all members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, size: str, member: str, most: int) -> DataFrame:
    """Copy each group's rows so that every two of its blocks meet.

    ``size`` names the column with the number of rows in a row's group, and
    ``member`` the one that deals rows out to blocks of about ``most``. Adds
    ``own`` (the row's block) and ``block`` and ``late``, the two blocks that
    meet. Grouping by the group's key, ``block`` and ``late`` gives every two
    blocks once, and each block with itself.
    """
    blocks = F.ceil(F.col(size) / most).cast("long")
    dealt = members.withColumn("own", F.pmod(F.xxhash64(member), blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    paired = dealt.select("*", other)
    return paired.withColumns({"block": F.least("own", "other"), "late": F.greatest("own", "other")}).drop("other")
