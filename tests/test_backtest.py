"""The winners' backtest and similar stretches, replayed step by step. All hand-built bars are made up."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from pricebars.plans import backtest, similar
from pricebars.sources.tables import read_bars
from tests.oracle import duck_rows
from tests.test_stops_and_folders import DAY, bars

PRICED = """
SELECT * FROM (
    SELECT symbol, t, c FROM bars WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY landed_at DESC, c DESC NULLS LAST) = 1)
WHERE c > 0 AND isfinite(c) ORDER BY symbol, t"""


def replay(rows):
    """The strategy played month by month for every look-back and number of symbols."""
    prices = {}
    for symbol, t, c in sorted(rows, key=lambda x: x[1]):
        day = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t)
        prices.setdefault((day.year, day.month), {})[symbol] = c
    months, out = [prices[x] for x in sorted(prices)], {}
    if len(months) < 14:
        return out
    for lookback in range(1, 13):
        for top in [*range(1, 11), None]:
            money = 10_000.0
            for i in range(12, len(months) - 1):
                now, before = months[i], months[i - lookback]
                ranked = sorted((-(now[s] - before[s]) / before[s], s) for s in now if s in before)[:top]
                if ranked:
                    money = sum(money / len(ranked) * months[i + 1].get(s, now[s]) / now[s] for _, s in ranked)
            out[lookback, top] = money
    return {(a, b): (x, out[a, None]) for (a, b), x in out.items() if b}


def found(df):
    return {(r["lookback"], r["top"]): (r["value"], r["value_all"]) for r in backtest.winners_backtest(df).collect()}


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_backtest_matches_the_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    expected, got = replay(duck_rows(tables_dir, PRICED)[1]), found(read_bars(spark, tables_dir))
    assert got.keys() == expected.keys() and len(got) == 120
    assert all(math.isclose(x, y, rel_tol=1e-9) for key in got for x, y in zip(got[key], expected[key]))


def test_backtest_with_gaps_and_ties(spark):
    month = [31 * i for i in range(16)]
    rows = [("p", s, day, float(2**i)) for s in ("B", "A") for i, day in enumerate(month)]  # equal changes
    rows = [x for x in rows if x[1:3] != ("A", month[14])] + [("q", "ONCE", month[3], 5.0)]
    expected, got = replay([(s, day * DAY, c) for _, s, day, c in rows]), found(bars(spark, rows))
    assert got.keys() == expected.keys() and got[1, 1] == expected[1, 1]
    assert all(math.isclose(x, y) for key in got for x, y in zip(got[key], expected[key]))
    assert found(bars(spark, [x for x in rows if x[2] < month[13]])) == {}
    lonely = found(bars(spark, [("p", f"S{i}", day, 1.0) for i, day in enumerate(month)]))
    assert len(lonely) == 120 and set(lonely.values()) == {(10_000.0, 10_000.0)}


def search(rows, n=20):
    """The nearest earlier stretch of each symbol's latest one, from all of them."""
    series = {}
    for symbol, t, c in rows:
        series.setdefault(symbol, []).append((t, c))
    out = {}
    for symbol, own in series.items():
        if len(own) < n:
            continue
        wanted, best = np.array([c for _, c in own[-n:]]) / own[-n][1], None
        for other in sorted(series):
            closes = np.array([c for _, c in series[other]])
            for i in range(len(closes) - 2 * n + 1):
                if series[other][i + n - 1][0] < own[-n][0]:
                    distance = float(np.sqrt(((closes[i : i + n] / closes[i] - wanted) ** 2).sum()))
                    if best is None or distance < best[0] - 1e-13:
                        end = i + n - 1
                        best = distance, other, series[other][end][0], (closes[end + n] - closes[end]) / closes[end] * 100
        if best:
            out[symbol] = (own[-1][0], best[1], best[2], best[0], best[3])
    return out


def same(got, expected):
    assert {row["symbol"] for row in got} == set(expected) and len(got) == len(expected)
    for row in got:
        assert tuple(row)[1:4] == expected[row["symbol"]][:3]
        assert all(math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9) for a, b in zip(tuple(row)[4:], expected[row["symbol"]][3:]))


@pytest.mark.parametrize("series, wanted", [(256, 4096), (5, 3)])
def test_similar_stretches_match_a_full_search(spark, odd_dir, series, wanted):
    expected = search(duck_rows(odd_dir, PRICED)[1])
    same(similar.similar_stretches(read_bars(spark, odd_dir), series=series, wanted=wanted).collect(), expected)


def test_equal_stretches_go_to_the_smallest_symbol_then_the_earliest(spark):
    wave = [10.0, 20.0, 15.0, 12.0, 30.0, 22.0, 10.0]
    rows = [("p", s, day, wave[day % 7]) for s in ("C", "B") for day in range(100)] + [("p", "SHORT", 99, 1.0)]
    got = similar.similar_stretches(bars(spark, rows)).collect()
    assert sorted((r["symbol"], r["match_symbol"], r["match_t"] // DAY, r["distance"]) for r in got) == [("B", "B", 22, 0.0), ("C", "B", 22, 0.0)]
    same(got, search([(s, day * DAY, c) for _, s, day, c in sorted(rows)]))


def test_the_index_finds_the_first_of_the_nearest_curves():
    some = np.random.default_rng(7)
    curves = np.exp(np.cumsum(some.normal(0, 0.02, (6_000, 20)), 1))
    curves[3_000:] = curves[:3_000]  # equal curves
    curves[17, 5:] = 1e200  # its squares overflow
    curves, asked = curves / curves[:, :1], np.concatenate([curves[:40], np.exp(np.cumsum(some.normal(0, 0.02, (200, 20)), 1))])
    asked /= asked[:, :1]
    ends, begins = some.integers(0, 100, len(curves)), some.integers(-5, 110, len(asked))
    best, at = similar.nearest(curves, ends, asked, begins, np.full(len(asked), np.inf))
    for i in range(len(asked)):
        with np.errstate(over="ignore"):
            away = np.where(ends < begins[i], ((curves - asked[i]) ** 2).sum(1), np.inf)
        assert (best[i], at[i]) == ((away.min(), away.argmin()) if away.min() < np.inf else (np.inf, -1))
