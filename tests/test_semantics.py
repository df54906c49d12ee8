"""Hand-built cases: golden arithmetic, tie-breaks, nulls, zeros, weeks and zones."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pricebars import schemas
from pricebars.functions.calendar import calendar_fields
from pricebars.functions.metrics import cmgr, months_between_dates, pct_change, shares_bought
from pricebars.operators import (
    add_calendar,
    best_per_group,
    endpoint_prices,
    filter_dates,
    period_endpoint_prices,
    period_endpoints_per_bar,
    portfolio_value,
    running_endpoints,
    with_pct_change,
    with_position_value,
    with_shares_bought,
    worst_per_group,
)
from pricebars.operators.requests import validate_requests
from pricebars.operators.responses import decode_bars, screen
from pricebars.sources.tables import read_universe_csv

LANDED = dt.datetime(2024, 6, 1)


def ms(day: str) -> int:
    return int((dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * 86_400_000)


def bar(symbol, day, price, landed=LANDED, portfolio="p"):
    return (portfolio, symbol, ms(day), None, None, None, price, None, None, None, landed)


# Invented bars covering ties, one-bar weeks, a week across New Year, a single
# bar, a zero first price and a null first price.
EDGE = [
    bar("UP", "2024-01-02", 10.0),
    bar("UP", "2024-01-05", 12.0),
    bar("UP", "2024-01-08", 20.0),
    bar("UP2", "2024-01-02", 5.0),
    bar("UP2", "2024-01-08", 10.0),
    bar("DIP", "2024-01-08", 100.0),
    bar("DIP", "2024-01-10", 40.0),
    bar("DIP", "2024-01-12", 80.0),
    bar("WRAP", "2024-01-02", 100.0),
    bar("WRAP", "2024-12-30", 50.0),
    bar("WRAP", "2025-01-03", 55.0),
    bar("ONE", "2024-01-03", 7.0),
    bar("ZERO", "2024-01-02", 0.0),
    bar("ZERO", "2024-01-03", 5.0),
    bar("GAP", "2024-01-02", None),
    bar("GAP", "2024-01-03", 5.0),
]


@pytest.fixture
def edge(spark):
    rows = list(EDGE)
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, schemas.BARS).repartition(5)


def test_golden_arithmetic(spark):
    pairs = [("NVDA", 14.315, 49.522), ("SCHW", 76.6, 58.7), ("AAPL", 125.07, 192.53), ("BMY", 72.26, 51.31)]
    df = spark.createDataFrame(pairs, "symbol string, f double, l double").select(
        "symbol",
        pct_change(F.col("f"), F.col("l")).alias("pct"),
        shares_bought(F.col("f")).alias("shares"),
        (shares_bought(F.col("f")) * F.col("l")).alias("value"),
    )
    got = {r.symbol: r for r in df.collect()}
    assert math.isclose(got["NVDA"].pct, 245.94481313307722, rel_tol=1e-12)
    assert math.isclose(got["SCHW"].pct, -23.36814621409921, rel_tol=1e-12)
    assert math.isclose(got["AAPL"].shares, 79.95522507395859, rel_tol=1e-12)
    assert math.isclose(got["AAPL"].value, 15393.779483489247, rel_tol=1e-12)
    assert math.isclose(got["BMY"].value, 7100.747301411569, rel_tol=1e-12)
    growth = spark.createDataFrame([("NVDA", 14.315, 42.302), ("ABBV", 162.38, 134.73)], "symbol string, f double, l double")
    n = months_between_dates("2023-01-01", "2023-06-30")
    got = {r.symbol: r for r in growth.select("symbol", n.alias("n"), cmgr(F.col("f"), F.col("l"), n).alias("g")).collect()}
    assert got["NVDA"].n == 5.93548387
    assert math.isclose(got["NVDA"].g, 0.20027494115090194, rel_tol=1e-12)
    assert math.isclose(got["ABBV"].g, -0.03095986201852008, rel_tol=1e-12)


def test_endpoints_and_rankings(edge):
    ends = {r.symbol: (r.first_day_price, r.last_day_price) for r in endpoint_prices(edge).collect()}
    assert ends["ONE"] == (7.0, 7.0)
    assert ends["GAP"] == (None, 5.0)
    assert ends["WRAP"] == (100.0, 55.0)
    best = best_per_group(with_pct_change(endpoint_prices(edge)), "percentage_change").collect()
    assert [(r.symbol, r.percentage_change) for r in best] == [("UP", 100.0)]
    weekly = with_pct_change(period_endpoint_prices(edge, ["week_year", "week"]))
    worst = worst_per_group(weekly, "percentage_change", tie_break=["symbol", "week_year", "week"]).first()
    assert (worst.symbol, worst.week_year, worst.week, worst.percentage_change) == ("DIP", 2024, 2, -20.0)
    wrap = {(r.week_year, r.week): r.percentage_change for r in weekly.where("symbol = 'WRAP'").collect()}
    assert wrap == {(2024, 1): 0.0, (2025, 1): 10.0}
    merged = with_pct_change(period_endpoint_prices(edge, ["week"])).where("symbol = 'WRAP'").first()
    assert merged.percentage_change == -45.0


def test_buy_and_hold_total(edge):
    positions = with_position_value(with_shares_bought(endpoint_prices(edge)))
    total = portfolio_value(positions).first()
    assert total.portfolio_value == 63500.0 and total.symbols_valued == 5
    for r in positions.join(with_pct_change(endpoint_prices(edge)), ["portfolio", "symbol"]).collect():
        if r.value_today is not None:
            assert math.isclose(r.value_today, 10000 * (1 + r.percentage_change / 100), rel_tol=1e-12)


def test_empty_input_gives_null_total(spark):
    empty = spark.createDataFrame([], schemas.BARS)
    total = portfolio_value(with_position_value(with_shares_bought(endpoint_prices(empty)))).collect()
    assert [(r.portfolio_value, r.symbols_valued) for r in total] == [(None, 0)]
    assert best_per_group(with_pct_change(endpoint_prices(empty)), "percentage_change", group_by=()).count() == 0


def test_latest_landed_version_wins(spark):
    later = dt.datetime(2024, 7, 1)
    rows = [
        bar("A", "2024-01-02", 10.0),
        bar("A", "2024-01-02", 11.0, landed=later),
        bar("A", "2024-01-02", None, landed=later),
        bar("A", "2024-01-03", 30.0),
        bar("A", "2024-01-03", 20.0),
    ]
    got = endpoint_prices(spark.createDataFrame(rows, schemas.BARS), with_times=True, count_bars=True).first()
    assert (got.first_day_price, got.last_day_price, got.bars) == (11.0, 30.0, 2)


def test_per_bar_windows_agree_with_aggregates(edge):
    ends = {r.symbol: r for r in endpoint_prices(edge, with_times=True).collect()}
    for r in running_endpoints(edge).collect():
        assert r.first_day_price == ends[r.symbol].first_day_price
        if r.t == ends[r.symbol].last_t:
            assert r.last_day_price == ends[r.symbol].last_day_price
    weekly = {
        (r.symbol, r.week_year, r.week): (r.first_day_price, r.last_day_price)
        for r in period_endpoint_prices(edge, ["week_year", "week"]).collect()
    }
    for r in period_endpoints_per_bar(edge).collect():
        assert (r.first_day_price, r.last_day_price) == weekly[(r.symbol, r.week_year, r.week)]


def test_time_zones(spark):
    df = spark.createDataFrame([(1672722000000,), (None,)], "t bigint")
    for zone, day in [("UTC", dt.date(2023, 1, 3)), ("America/New_York", dt.date(2023, 1, 3)), ("America/Los_Angeles", dt.date(2023, 1, 2))]:
        rows = df.select(calendar_fields(F.col("t"), zone)["date"].alias("d")).collect()
        assert [r.d for r in rows] == [day, None]
    # 1672722000000 is 05:00 UTC, which is midnight in New York (UTC-5 in January).
    ts = df.select(calendar_fields(F.col("t"), "America/New_York")["timestamp"].alias("ts")).first().ts
    assert ts == dt.datetime(2023, 1, 3, 0, 0)


def test_calendar_ignores_session_zone(spark, edge):
    base = sorted(tuple(r) for r in add_calendar(edge).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = sorted(tuple(r) for r in add_calendar(edge).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[11:] for r in base] == [r[11:] for r in shifted]
    iso = add_calendar(spark.createDataFrame([bar("W", "2024-12-30", 1.0)], schemas.BARS)).first()
    assert (iso.year, iso.week_year, iso.week) == (2024, 2025, 1)


def test_date_filter_is_inclusive_and_pushed_down(spark, edge, tmp_path):
    kept = filter_dates(edge, "2024-01-03", "2024-01-08").select("symbol").collect()
    assert len(kept) == 7
    edge.write.parquet(str(tmp_path / "b"))
    plan = filter_dates(spark.read.schema(schemas.BARS).parquet(str(tmp_path / "b")), "2024-01-03", "2024-01-08")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(t), GreaterThanOrEqual(t," in text and "LessThan(t," in text


REQUESTS = [
    ("2023-01-01", "2023-12-31", None),
    ("2023-11-30", "2023-11-30", None),
    ("2024-01-01", "2023-12-31", "end_before_start"),
    ("2023-13-32", "2023-12-31", "bad_start"),
    ("2023-13-01", "2023-12-31", "bad_start"),
    ("2021-031-01", "2021-06-30", "bad_start"),
    ("2021-01-01", "2021-061-30", "bad_end"),
    ("", "", "bad_start"),
    (None, "2023-12-31", "missing_start"),
    ("2023-01-01", None, "bad_end"),
    ("2023-1-5", "2023-12-31", None),
    ("2021-001-01", "2021-06-30", "bad_start"),
    ("2023-02-29", "2023-12-31", "bad_start"),
    (" 2023-01-01", "2023-12-31", "bad_start"),
]


def test_request_date_checks(spark):
    df = spark.createDataFrame(
        [("p", str(i), s, e) for i, (s, e, _) in enumerate(REQUESTS)],
        "portfolio string, symbol string, start_date string, end_date string",
    )
    got = {int(r.symbol): r.reject_reason for r in validate_requests(df).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(REQUESTS)}


# Invented vendor replies, one per screening outcome.
RESPONSES = [
    (200, '{"resultsCount":2,"results":[{"t":1,"c":143,"x":5},{"t":2,"c":1.5}]}', None, 2),
    (200, '{"resultsCount":9,"results":[{"t":1,"c":1.0}]}', None, 1),
    (429, '{"error":"slow down"}', "bad_status", None),
    (200, "<html>", "bad_json", None),
    (200, '{"resultsCount":3,"results":[{"t":1', "bad_json", None),
    (200, "[1, 2]", "bad_json", None),
    (200, '{"resultsCount":0}', "no_results", None),
    (200, '{"resultsCount":1,"results":[]}', "no_results", None),
    (200, '{"resultsCount":1,"results":"x"}', "no_results", None),
    (200, '{"resultsCount":0,"results":[{"t":1,"c":1.0}]}', "bad_count", None),
    (200, '{"results":[{"t":1,"c":1.0}]}', "bad_count", None),
    (200, '{"resultsCount":"5","results":[{"t":1,"c":1.0}]}', "bad_count", None),
    (200, '{"resultsCount":null,"results":[{"t":1,"c":1.0}]}', "bad_count", None),
]


def test_response_screening_and_decoding(spark):
    rows = [(i, "p", "S", code, body, LANDED) for i, (code, body, _, _) in enumerate(RESPONSES)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, schemas.RESPONSES)
    got = {r.response_id: (r.reject_reason, r.result_count) for r in screen(df).collect()}
    assert got == {i: (reason, n) for i, (_, _, reason, n) in enumerate(RESPONSES)}
    decoded = sorted((r.response_id, r.t, r.c, r.n) for r in decode_bars(df).collect())
    assert decoded == [(0, 1, 143.0, None), (0, 2, 1.5, None), (1, 1, 1.0, None)]


def test_universe_csv_keeps_symbols_as_text(spark, tmp_path):
    path = tmp_path / "stocks.csv"
    # Invented rows with the traits of a hand-kept sheet: BOM, CRLF, no final newline.
    text = (
        "\ufeffcompany_name,symbol\r\nBerkshire Hathaway,BRK.B\r\nMacy’s Inc,M\r\nTencent,0700\r\n"
        '"Acme, Inc.",ACME\r\n,EMPT\r\nNadir,NA'
    )
    path.write_bytes(text.encode("utf-8"))
    got = [(r.company_name, r.symbol) for r in read_universe_csv(spark, str(path)).collect()]
    assert got == [
        ("Berkshire Hathaway", "BRK.B"),
        ("Macy’s Inc", "M"),
        ("Tencent", "0700"),
        ("Acme, Inc.", "ACME"),
        (None, "EMPT"),
        ("Nadir", "NA"),
    ]


def test_corrupt_times_give_null_calendar_fields(spark):
    rows = [bar("X", "2024-01-02", 1.0), ("p", "X", 9_000_000_000_000_000_000 // 1000 * 1000, None, None, None, 2.0, None, None, None, LANDED)]
    rows.append(("p", "X", -9_000_000_000_000_000, None, None, None, 3.0, None, None, None, LANDED))
    df = spark.createDataFrame(rows, schemas.BARS)
    got = sorted((r.t, r.date, r.week) for r in add_calendar(df).collect())
    assert [(d, w) for _, d, w in got] == [(None, None), (dt.date(2024, 1, 2), 1), (None, None)]
    assert with_pct_change(period_endpoint_prices(df, ["week_year", "week"])).count() == 2
