"""Numbering rows in order, compared with a plain sort."""

from __future__ import annotations

import random

from pricebars.operators.numbering import number_rows


def test_places_within_groups(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "a", "a", "b", None]), i) for i in range(500)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "g string, k long").repartition(7)
    found = {row["k"]: row["place"] for row in number_rows(df, ["k"], ["g"]).collect()}
    expected = {k: i for g in ("a", "b", None) for i, k in enumerate(k for x, k in rows if x == g)}
    assert found == expected


def test_places_over_all_rows(spark):
    df = spark.createDataFrame([(i % 10, None if i % 3 else i) for i in range(60)], "k long, v long")
    found = number_rows(df, ["k"], column="n").collect()
    assert sorted(row["n"] for row in found) == list(range(60))
    assert all(row["n"] // 6 == row["k"] for row in found)
    assert number_rows(df.limit(0), ["k"]).count() == 0
