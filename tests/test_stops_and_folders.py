"""Store rewrites that stop half-way, tables that are folders, and unusual portfolio names.

All rows here are made up for the tests.
"""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from pricebars import schemas
from pricebars.functions.text import clean_name
from pricebars.operators.dedupe import latest_bars
from pricebars.operators.responses import classify, decode_bars, screen
from pricebars.plans import store as jobs
from pricebars.plans.valuation import daily_value
from pricebars.sources import store
from pricebars.streaming import jobs as streams
from pricebars.streaming.responses import _merge_updates, seed_store

DAY = 86_400_000


def bars(spark, rows):
    """Bars of (portfolio, symbol, day, close)."""
    rows = [(p, s, day * DAY, c, c, c, c, 1.0, c, 1) for p, s, day, c in rows]
    df = spark.createDataFrame(rows, "portfolio string, symbol string, t long, o double, h double, l double, c double, v double, vw double, n long")
    return df.withColumn("landed_at", F.lit("2025-01-01").cast("timestamp")).select(*schemas.BARS.fieldNames())


def closes(df):
    return sorted((r["portfolio"], r["symbol"], r["t"] // DAY, r["c"]) for r in df.collect())


class Stopped(Exception):
    pass


@pytest.fixture
def stop_in_commit(monkeypatch):
    """The next overwrite deletes the old folder of portfolio ``a`` and stops before the new one is in place."""

    def install():
        write = store.overwrite_folders

        def stopped(rows, root, *folders):
            monkeypatch.setattr(store, "overwrite_folders", write)
            monkeypatch.undo()
            for file in glob.glob(f"{root}/portfolio=a/*/*") + glob.glob(f"{root}/portfolio=a/*/.*.crc"):
                os.remove(file)
            os.rmdir(f"{root}/portfolio=a/year=1970")
            raise Stopped

        monkeypatch.setattr(store, "overwrite_folders", stopped)

    return install


ROWS = [("a", "X", 1, 1.0), ("a", "Y", 1, 2.0), ("b", "X", 1, 3.0)]


@pytest.mark.parametrize("job", ["upsert", "compact"])
def test_a_stopped_rewrite_loses_no_bar(spark, tmp_path, stop_in_commit, job):
    root = str(tmp_path / "store")
    store.write_store(bars(spark, ROWS), root)
    new = bars(spark, [("a", "X", 2, 4.0)])
    run = (lambda: jobs.upsert(new, root, spark)) if job == "upsert" else (lambda: jobs.compact(spark, root))
    stop_in_commit()
    with pytest.raises(Stopped):
        run()
    assert closes(store.read_store(spark, root)) == [ROWS[2]]
    run()
    assert closes(store.read_store(spark, root)) == sorted(ROWS + ([("a", "X", 2, 4.0)] if job == "upsert" else []))


def test_a_refresh_outlives_an_upsert_that_stopped_before_it(spark, tmp_path, stop_in_commit):
    root, landed = str(tmp_path / "store"), F.lit("2025-01-01").cast("timestamp")
    store.write_store(bars(spark, ROWS), root)
    stop_in_commit()
    with pytest.raises(Stopped):
        jobs.upsert(bars(spark, [("a", "Y", 2, 4.0)]), root, spark)
    portfolios = spark.createDataFrame([("a", ["X"], "2024-01-01", "2024-01-31")], "portfolio string, symbols array<string>, start_date string, end_date string")
    refreshed = jobs.refresh_portfolios(
        portfolios.withColumn("defined_at", landed), responses(spark, [response(1, "a", GOOD)]), root, str(tmp_path / "rejected")
    )
    assert [r["portfolio"] for r in refreshed.collect()] == ["a"]
    jobs.upsert(bars(spark, [("b", "X", 2, 5.0)]), root, spark)
    assert closes(store.read_store(spark, root)) == [("a", "X", 1, 2.0), ROWS[2], ("b", "X", 2, 5.0)]


def test_a_stopped_keyed_merge_loses_no_key(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "table")
    rows = lambda *x: spark.createDataFrame(x, "portfolio string, symbol string, price double")
    store.overwrite_folders(rows(("a", "X", 1.0), ("a", "Y", 2.0)), root)
    staged = rows(("a", "X", 5.0), ("a", "Y", 2.0))
    staged.write.parquet(f"{root}/{store.REWRITES}/1")
    for file in glob.glob(f"{root}/portfolio=a/*.parquet"):
        os.remove(file)
    _merge_updates(spark, root, ["portfolio", "symbol"])(rows(("a", "X", 5.0)), 1)
    found = spark.read.schema(staged.schema).parquet(root).select("portfolio", "symbol", "price")
    assert sorted(map(tuple, found.collect())) == [("a", "X", 5.0), ("a", "Y", 2.0)]


def test_upsert_rewrites_only_touched_years(spark, tmp_path):
    root = str(tmp_path / "store")
    store.write_store(bars(spark, [(name, "X", day, 1.0) for name in "abcdefgh" for day in (1, 364, 365)]), root)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/portfolio=*/*/*.parquet")}
    jobs.upsert(bars(spark, [("c", "X", 2, 2.0)]), root, spark)
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/portfolio=*/*/*.parquet")}
    assert {os.path.dirname(f) for f in before if f not in after} == {f"{root}/portfolio=c/year=1970"}
    assert all(after[f] == before[f] for f in before if f in after)
    assert [x[2:] for x in closes(store.read_store(spark, root)) if x[0] == "c"] == [(1, 1.0), (2, 2.0), (364, 1.0), (365, 1.0)]


def test_a_replaced_portfolio_loses_its_old_years(spark, tmp_path):
    root = str(tmp_path / "store")
    store.write_store(bars(spark, [(name, "X", day, 1.0) for name in ("a", "b", "") for day in (1, 400, 800)]), root)
    new = bars(spark, [(name, "Y", 401, 2.0) for name in ("a", "")])
    for _ in range(2):
        store.overwrite_portfolios(new, root)
        kept = [("b", "X", day, 1.0) for day in (1, 400, 800)]
        assert closes(store.read_store(spark, root)) == [("", "Y", 401, 2.0), ("a", "Y", 401, 2.0), *kept]
    # A bar can return to a year that had become empty.
    jobs.upsert(bars(spark, [("a", "X", 2, 3.0)]), root, spark)
    jobs.compact(spark, root)
    assert closes(store.read_store(spark, root))[1:3] == [("a", "X", 2, 3.0), ("a", "Y", 401, 2.0)]


SMALL = [(name, "X", day, 1.0) for name in ("a", "b", "") for day in (1, 400, 800)]


def portfolio_files(root):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{root}/portfolio=*/*.parquet")}


@pytest.fixture
def small_store(spark, tmp_path, monkeypatch):
    """A store of more year folders than are made freely, with few bars each."""
    monkeypatch.setattr(store, "YEAR_FOLDERS", 5)
    store.write_store(bars(spark, SMALL), str(tmp_path / "small"))
    return str(tmp_path / "small")


def test_a_refresh_keeps_one_folder_for_each_small_portfolio(spark, small_store):
    assert len(portfolio_files(small_store)) == 3 and not glob.glob(f"{small_store}/*/year=*")
    store.overwrite_portfolios(bars(spark, [("a", "Y", 401, 2.0)]), small_store)
    assert len(portfolio_files(small_store)) == 3
    assert closes(store.read_store(spark, small_store)) == sorted([("a", "Y", 401, 2.0), *[x for x in SMALL if x[0] != "a"]])


def test_compaction_keeps_one_file_for_each_small_portfolio(spark, small_store):
    jobs.compact(spark, small_store)
    assert len(portfolio_files(small_store)) == 3 and closes(store.read_store(spark, small_store)) == sorted(SMALL)


def test_a_stream_store_starts_with_one_folder_for_each_small_portfolio(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "YEAR_FOLDERS", 5)
    seed_store(bars(spark, SMALL + SMALL), str(tmp_path / "seeded"))
    assert len(portfolio_files(tmp_path / "seeded")) == 3
    assert closes(store.read_store(spark, str(tmp_path / "seeded"))) == sorted(SMALL)


def test_an_upsert_follows_the_folders_it_finds(spark, small_store):
    before = portfolio_files(small_store)
    jobs.upsert(bars(spark, [("b", "X", 2, 2.0)]), small_store, spark)
    after = portfolio_files(small_store)
    assert len(after) == 3 and sum(before.get(f) == at for f, at in after.items()) == 2
    assert closes(store.read_store(spark, small_store)) == sorted([*SMALL, ("b", "X", 2, 2.0)])


def test_a_second_refresh_ends_the_same(spark, small_store):
    for _ in range(2):
        store.overwrite_portfolios(bars(spark, [("", "Y", 1, 2.0), ("new", "Y", 400, 2.0)]), small_store)
        assert closes(store.read_store(spark, small_store)) == sorted([("", "Y", 1, 2.0), ("new", "Y", 400, 2.0), *[x for x in SMALL if x[0]]])
    assert len(portfolio_files(small_store)) == 4


def test_merged_tables_have_a_file_for_each_portfolio(spark, tmp_path):
    root = str(tmp_path / "table")
    rows = [(f"p{i % 5}", f"S{i}", float(i)) for i in range(100)]
    table = spark.createDataFrame(rows, "portfolio string, symbol string, price double").repartition(8)
    store.overwrite_folders(table, root)
    assert len(glob.glob(f"{root}/portfolio=*/*.parquet")) < 2 * 5
    assert sorted(map(tuple, spark.read.parquet(root).select("portfolio", "symbol", "price").collect())) == sorted(rows)


def test_an_empty_store_is_filed_by_its_first_bars(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "YEAR_FOLDERS", 5)
    root = str(tmp_path / "empty")
    spark.createDataFrame([], schemas.BARS).write.partitionBy("portfolio").parquet(root)
    jobs.upsert(bars(spark, SMALL), root, spark)
    assert len(portfolio_files(root)) == 3 and closes(store.read_store(spark, root)) == sorted(SMALL)


def test_files_of_a_portfolio_follow_each_other(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = [("a", f"S{s:03}", day, 1.0) for s in range(60) for day in range(40)] + [("", "X", 1, 1.0)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        store.write_store(bars(spark, rows).repartition(7), root)
    finally:
        spark.conf.unset(setting)
    files = spark.read.parquet(root).where("portfolio = 'a'").groupBy(F.input_file_name())
    spans = sorted(tuple(r)[1:] for r in files.agg(F.min(F.struct("symbol", "t")), F.max(F.struct("symbol", "t"))).collect())
    assert len(spans) > 1 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert closes(store.read_store(spark, root)) == sorted(rows)


def response(number, portfolio, text):
    return (number, portfolio, "X", 200, text)


def responses(spark, rows):
    df = spark.createDataFrame(rows, "response_id long, portfolio string, symbol string, status_code int, body string")
    return df.withColumn("received_at", F.lit("2025-01-02").cast("timestamp"))


GOOD = json.dumps({"resultsCount": 1, "results": [{"t": DAY, "c": 2.0}]})


def test_text_after_the_object_is_bad_json(spark):
    bodies = [GOOD, f" {GOOD}\n", f"{GOOD} x", GOOD + GOOD, f"{GOOD},{GOOD}", f"{GOOD}] x", "[1]", "", "{"]
    rows = screen(responses(spark, [response(i, "p", x) for i, x in enumerate(bodies)])).orderBy("response_id").collect()
    assert [r["reject_reason"] for r in rows] == [None, None] + ["bad_json"] * 7


def test_bodies_are_parsed_once(spark):
    plan = decode_bars(responses(spark, [response(1, "p", GOOD)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") == 1
    assert classify(responses(spark, [response(1, "p", GOOD)])).columns[-2:] == ["_results", "reject_reason"]


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_a_folder_of_responses(spark, tmp_path, files):
    names = ["0013", "7"]
    landed = responses(spark, [response(i, names[i % 2], GOOD) for i in range(6)])
    landed.select(*schemas.RESPONSES.fieldNames()).repartition(files).write.parquet(str(tmp_path / "responses.parquet"))
    bars(spark, [("0013", "X", 0, 1.0)]).write.parquet(str(tmp_path / "bars.parquet"))
    assert streams.stream_ingest_responses(spark, str(tmp_path)).count() == 6
    assert [tuple(r) for r in streams.stream_reject_counts(spark, str(tmp_path)).collect()] == [("accepted", 6)]
    assert sorted(r["portfolio"] for r in streams.stream_endpoint_prices(spark, str(tmp_path)).collect()) == names
    assert sorted(r["portfolio"] for r in streams.stream_weekly_endpoints(spark, str(tmp_path)).collect()) == names
    assert closes(streams.stream_upsert_bars(spark, str(tmp_path))) == [("0013", "X", 0, 1.0), ("0013", "X", 1, 2.0), ("7", "X", 1, 2.0)]


def test_one_bad_close_spoils_its_own_day_only(spark):
    rows = [("p", "X", 1, 1.0), ("p", "X", 2, float("nan")), ("p", "X", 3, 2.0), ("p", "Y", 1, 4.0), ("p", "Y", 3, 4.0)]
    found = daily_value(latest_bars(bars(spark, rows)).withColumn("landed_at", F.lit("2025-01-01").cast("timestamp"))).orderBy("t").collect()
    assert [str(r["value"]) for r in found] == ["20000.0", "nan", "30000.0"]


def test_an_infinite_close_gives_an_infinite_value(spark):
    inf = float("inf")
    rows = [("p", "X", 1, 1.0), ("p", "X", 2, inf), ("p", "X", 3, 2.0), ("p", "Y", 1, 4.0), ("p", "Z", 1, 1.0), ("p", "Z", 2, -inf), ("p", "Z", 4, -inf)]
    values = lambda some: [str(r["value"]) for r in daily_value(bars(spark, some)).orderBy("t").collect()]
    assert values(rows[:4]) == ["20000.0", "inf", "30000.0"]
    assert values(rows) == ["30000.0", "nan", "-inf", "-inf"]


def test_mark_and_space_in_any_order_leave_a_name(spark):
    names = spark.createDataFrame([("﻿ Acme ",), (" ﻿Acme",), ("Ac﻿me",)], "n string")
    assert [r[0] for r in names.select(clean_name(F.col("n"))).collect()] == ["Acme", "Acme", "Ac﻿me"]
