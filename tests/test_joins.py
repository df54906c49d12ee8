"""The hot-key join gives exactly the rows of a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricebars.operators.joins import broadcast_if_small, join_per_key


def test_hot_keys_are_split_without_changing_rows(spark):
    # One key holds most rows; a null key and a key missing from the summary are included.
    rows = spark.createDataFrame(
        [("HOT", i, float(i)) for i in range(200)] + [("COLD", 1, 1.0), ("COLD", 2, 2.0), (None, 3, 3.0), ("GONE", 4, 4.0)],
        "k string, t bigint, c double",
    )
    summary = rows.where(F.col("k") != "GONE").groupBy("k").agg(F.min("c").alias("first"), F.count(F.lit(1)).alias("_rows"))
    plain = rows.join(summary.drop("_rows"), ["k"]).collect()
    for how in ("inner", "left"):
        split = join_per_key(rows, summary, ["k"], "_rows", salt_by=["t"], how=how, hot_rows=10, buckets=7)
        want = rows.join(summary.drop("_rows"), ["k"], how)
        assert sorted(map(tuple, split.select(*want.columns).collect()), key=str) == sorted(
            map(tuple, want.collect()), key=str
        )
        salts = split.where("k = 'HOT'").select(F.pmod(F.xxhash64("t"), F.lit(7)).alias("s")).distinct().count()
        assert salts > 1
    assert len(plain) == 202


def test_broadcast_only_when_counted_small(spark):
    df = spark.range(5)
    assert "broadcast" in broadcast_if_small(df, 10)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(df, 3)._jdf.queryExecution().logical().toString().lower()


def test_late_bars_with_every_busy_series_split(spark, odd_dir, monkeypatch):
    from pricebars.operators import joins
    from pricebars.plans import quality
    from tests.oracle import assert_same_rows

    monkeypatch.setattr(joins, "HOT_ROWS", 50)
    monkeypatch.setattr(joins, "BUCKETS", 5)
    assert_same_rows(quality.late_bars(spark, odd_dir), odd_dir, quality.LATE_BARS_SQL)
