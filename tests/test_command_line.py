"""Keeping and questioning a bar store from the command line."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricebars.__main__ import main
from pricebars.functions.calendar import utc_date
from pricebars.operators.calendar import filter_dates
from pricebars.plans import store
from pricebars.sources.store import read_store, write_store
from pricebars.sources.tables import read_bars


def test_a_store_is_refreshed_and_questioned(spark, small_dir, tmp_path):
    root, out = str(tmp_path / "store"), str(tmp_path / "answers")
    write_store(read_bars(spark, small_dir), root)
    whole = {r["portfolio"]: r for r in store.refresh_and_report(spark, small_dir).collect()}
    name = next(x for x, row in whole.items() if row["refreshed"])
    before = read_store(spark, root).where(F.col("portfolio") != name).collect()

    assert main(["refresh", "--store", root, "--tables", small_dir, "--reports", str(tmp_path / "r"), "--portfolio", name, "--out", out]) == 0
    assert spark.read.parquet(out).collect() == [whole[name]]
    assert sorted(map(str, read_store(spark, root).where(F.col("portfolio") != name).collect())) == sorted(map(str, before))
    assert spark.read.parquet(str(tmp_path / "r" / "requests")).select("portfolio").distinct().count() == 1

    mine = read_store(spark, root).where(F.col("portfolio") == name)
    first = mine.select(utc_date(F.min("t"))).first()[0]
    dates = str(first + dt.timedelta(days=10)), str(first + dt.timedelta(days=70))
    assert main(["ask", "--store", root, "--portfolio", name, "--start", dates[0], "--end", dates[1], "--out", out]) == 0
    answer = spark.read.parquet(out).first()
    write_store(filter_dates(mine, *dates), str(tmp_path / "cut"))
    assert answer["gainer"] and answer == store.answer_questions(spark, str(tmp_path / "cut"), dates=dates).first()

    stored = read_store(spark, root).count()
    assert main(["compact", "--store", root]) == 0
    assert read_store(spark, root).count() == stored
    assert main(["upsert", "--store", root, "--tables", small_dir]) == 0
    upserted = read_store(spark, root).groupBy("portfolio", "symbol", "t").count()
    assert upserted.where(F.col("portfolio") == name).where("count > 1").isEmpty()


def test_half_a_date_range_is_refused(capsys):
    with pytest.raises(SystemExit):
        main(["ask", "--store", "x", "--start", "2023-01-01"])
    assert "both --start and --end" in capsys.readouterr().err
