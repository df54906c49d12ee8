"""Period bars, monthly rebalancing, market risk, yearly answers and refresh reports.

Backtest and risk are compared with plain simulations over the odd-rows tables;
the other cases are hand-built.
"""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from pricebars import schemas
from pricebars.plans import periods, report, risk, store
from pricebars.sources.store import read_store, write_store
from pricebars.sources.tables import read_bars, read_portfolios, read_responses

LANDED = dt.datetime(2024, 6, 1)
DAY = 86_400_000


def ms(day: str) -> int:
    return (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * DAY


def bars(spark, rows):
    """Bars from (symbol, day, close) or (symbol, day, o, h, l, c, v, vw, n)."""
    full = [r if len(r) > 3 else (r[0], r[1], None, None, None, r[2], None, None, None) for r in rows]
    return spark.createDataFrame([("p", s, ms(day), *values, LANDED) for s, day, *values in full], schemas.BARS)


def stored_prices(spark, tables_dir, key):
    """The finite positive closes of each key by time, the newest version of each."""
    newest = {}
    for r in read_bars(spark, tables_dir).where("t is not null").collect():
        rank = (r.landed_at, r.c is not None, math.inf if r.c is not None and math.isnan(r.c) else r.c or 0, r.c)
        at = (*(r[k] for k in key), r.t)
        newest[at] = max(newest.get(at, rank), rank, key=lambda x: x[:3])
    return {k: v[3] for k, v in newest.items() if v[3] is not None and math.isfinite(v[3]) and v[3] > 0}


def month(t: int) -> tuple[int, int]:
    day = dt.date(1970, 1, 1) + dt.timedelta(days=t // DAY)
    return day.year, day.month


def test_rebalancing_equals_a_simulation(spark, odd_dir):
    series = defaultdict(lambda: defaultdict(dict))
    for (portfolio, symbol, t), c in stored_prices(spark, odd_dir, ["portfolio", "symbol"]).items():
        series[portfolio][t][symbol] = c
    want = {}
    for portfolio, by_time in series.items():
        times = sorted(by_time)
        ends = {month(t): t for t in times}
        listed = defaultdict(set)
        for t in times:
            listed[month(t)] |= by_time[t].keys()
        price, shares = {}, {}
        for t in times:
            price |= by_time[t]
            if t == times[0]:
                shares = {s: 10000 / c for s, c in by_time[t].items()}
                want[portfolio, t] = (10000.0 * len(shares), len(shares))
            elif t == ends[month(t)]:
                total, held = sum(n * price[s] for s, n in shares.items()), listed[month(t)]
                shares = {s: total / len(held) / price[s] for s in held}
                want[portfolio, t] = (total, len(held))
    got = {(r.portfolio, r.t): (r.value, r.symbols_held) for r in periods.rebalanced_portfolio_value(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for key, (value, held) in want.items():
        assert got[key] == (pytest.approx(value, rel=1e-9), held)


def test_risk_equals_plain_statistics(spark, odd_dir):
    prices = stored_prices(spark, odd_dir, ["symbol"])
    days = sorted({t for _, t in prices})
    returns = defaultdict(dict)
    for before, t in zip(days, days[1:]):
        for symbol in {s for s, _ in prices}:
            if (symbol, t) in prices and (symbol, before) in prices:
                returns[symbol][t] = prices[symbol, t] / prices[symbol, before] - 1
    market = {t: statistics.fmean(r[t] for r in returns.values() if t in r) for t in {t for r in returns.values() for t in r}}
    got = {r.symbol: r for r in risk.risk_against_market(spark, odd_dir).collect()}
    assert got.keys() == returns.keys()
    for symbol, own in returns.items():
        assert got[symbol].days == len(own)
        if len(own) > 1:
            pairs = [(x, market[t]) for t, x in own.items()]
            assert got[symbol].volatility == pytest.approx(statistics.stdev(own.values()), rel=1e-9)
            beta = statistics.covariance(*zip(*pairs)) / statistics.variance(m for _, m in pairs)
            assert got[symbol].beta == pytest.approx(beta, rel=1e-7)


def test_a_single_return_has_no_volatility(spark):
    rows = risk.market_risk(bars(spark, [("A", "2023-01-02", 1.0), ("A", "2023-01-03", 2.0)])).collect()
    assert [tuple(r) for r in rows] == [("A", 1, None, None)]


def test_period_bars(spark, odd_dir):
    nan = math.nan
    rows = [
        ("A", "2023-01-31", None, 5.0, nan, 4.0, 10.0, 2.0, 1),
        ("A", "2023-02-01", 3.0, nan, 1.0, 3.0, 30.0, 4.0, None),
        ("A", "2023-02-02", 3.0, 9.0, 2.0, None, 5.0, None, 2),
    ]
    got = {(r.period, str(r.start_date)): tuple(r)[4:] for r in periods.aggregate_periods(bars(spark, rows)).collect()}
    assert got == {
        ("week", "2023-01-30"): (None, 9.0, 1.0, None, 45.0, 3.5, 3, 3),
        ("month", "2023-01-01"): (None, 5.0, None, 4.0, 10.0, 2.0, 1, 1),
        ("month", "2023-02-01"): (3.0, 9.0, 1.0, None, 35.0, 4.0, 2, 2),
    }
    totals = periods.period_bars(spark, odd_dir).groupBy("portfolio", "symbol").pivot("period", ["week", "month"]).sum("n")
    assert totals.where("not week <=> month").count() == 0


def test_market_years(spark):
    universe = spark.createDataFrame([(" a ", "A"), ("B", "B")], schemas.UNIVERSE)
    rows = [("A", "2022-12-30", 1.0), ("A", "2023-01-02", 2.0), ("A", "2023-06-30", 4.0), ("A", "2023-07-03", 1.0)]
    rows += [("B", "2023-01-02", 2.0), ("B", "2023-01-03", math.nan), ("X", "2023-01-02", 1.0), ("X", "2023-01-03", 9.0)]
    got = {r.year: tuple(r)[1:] for r in report.market_years(bars(spark, rows), universe).collect()}
    assert got[2022] == ("A", 0.0, 10000.0, 1, None, None, "A", 2022, 52, 0.0)
    growth = pytest.approx(2 ** (1 / 5.93548387) - 1)
    assert got[2023] == ("A", -50.0, 5000.0, 1, "A", growth, "A", 2023, 1, 0.0)


def test_refresh_report_and_preview_agree_with_the_store(spark, odd_dir, tmp_path):
    portfolios, responses = read_portfolios(spark, odd_dir), read_responses(spark, odd_dir)
    root = f"{tmp_path}/store"
    write_store(read_bars(spark, odd_dir), root)
    assert store.refresh_changes(portfolios, responses, read_store(spark, root)).count() > 0
    first = sorted(map(str, store.refresh_and_answer(portfolios, responses, root, f"{tmp_path}/reports").collect()))
    assert store.refresh_changes(portfolios, responses, read_store(spark, root)).count() == 0
    again = store.refresh_and_answer(portfolios, responses, root, f"{tmp_path}/reports").collect()
    assert sorted(map(str, again)) == first
    name = next(r.portfolio for r in again if r.refreshed)
    one = store.refresh_and_answer(
        portfolios, responses, root, f"{tmp_path}/reports", name, ("2023-01-01", "2023-12-31")
    ).collect()
    assert [(r.portfolio, r.refreshed) for r in one] == [(name, True)]
    assert read_store(spark, root).select("portfolio").distinct().count() == len(again)
