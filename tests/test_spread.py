"""Correlations, calmest mixes and outlooks against plain computations. All hand-built bars are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pricebars.plans import spread
from pricebars.sources.tables import read_bars
from tests.oracle import duck_rows
from tests.test_stops_and_folders import bars

PRICED = """
SELECT * FROM (
    SELECT portfolio, symbol, t, c FROM bars WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY portfolio, symbol, t ORDER BY landed_at DESC, c DESC NULLS LAST) = 1)
WHERE c > 0 AND isfinite(c)"""


def returns(tables_dir):
    """Portfolio to its number of days and to each symbol's returns by day."""
    series = {}
    for portfolio, symbol, t, c in duck_rows(tables_dir, PRICED)[1]:
        series.setdefault(portfolio, {}).setdefault(symbol, {})[t] = c
    out = {}
    for portfolio, closes in series.items():
        days = sorted({t for x in closes.values() for t in x})
        out[portfolio] = len(days), {
            s: {t: x[t] / x[before] - 1 for before, t in zip(days, days[1:]) if t in x and before in x} for s, x in closes.items()
        }
    return out


@pytest.mark.parametrize("block", [256, 3])
def test_correlations_match_pairwise_ones(spark, odd_dir, block):
    expected = {}
    for portfolio, (_, found) in returns(odd_dir).items():
        for a in found:
            for b in found:
                common = sorted(found[a].keys() & found[b].keys())
                if a < b and len(common) >= 2:
                    x, y = ([found[s][t] for t in common] for s in (a, b))
                    expected[portfolio, a, b] = len(common), np.corrcoef(x, y)[0, 1]
    rows = spread.correlations(read_bars(spark, odd_dir), block).collect()
    assert len(rows) == len(expected) > 100
    for row in rows:
        days, value = expected[row["portfolio"], row["symbol_a"], row["symbol_b"]]
        assert row["days"] == days and math.isclose(row["correlation"], value, abs_tol=1e-9)


def test_correlation_of_odd_series(spark):
    series = {
        "A": [1, 2, 2, 4, 4], "B": [3, 6, 6, 12, 12], "STEADY": [1, 2, 4, 8, 16], "LATE": [None, None, None, 5, 6],
        "INVERSE": [4, 4, 8, 8, 16], "BROKEN": [1, 2, None, 4, 4], "ZERO": [1, 0, 1, 0, 1],
    }
    rows = [("p", s, day, None if c is None else float(c)) for s, x in series.items() for day, c in enumerate(x)]
    found = {(r["symbol_a"], r["symbol_b"]): (r["days"], r["correlation"]) for r in spread.correlations(bars(spark, rows)).collect()}
    assert found["A", "B"] == (4, 1.0) and math.isclose(found["A", "INVERSE"][1], -1)
    assert found["A", "STEADY"] == (4, None)
    assert found["A", "BROKEN"] == (2, 1.0)
    assert not any("LATE" in pair or "ZERO" in pair for pair in found)


def is_calmest(x, weights):
    """No column may lie nearer to the origin than the mix, seen from it."""
    x = x - x.mean(0)
    mix = x @ weights
    return (weights >= 0).all() and math.isclose(weights.sum(), 1) and (mix @ x >= mix @ mix * (1 - 1e-5) - 1e-15).all()


@pytest.mark.parametrize("days, symbols", [(300, 12), (5, 40), (2, 3), (50, 1), (400, 200)])
def test_mix_cannot_be_calmer(days, symbols):
    rng = np.random.default_rng(days)
    x = rng.normal(size=(days, symbols)) * rng.uniform(0.001, 0.05, symbols) + 0.02 * rng.normal(size=(days, 1))
    assert is_calmest(x, spread.calmest_weights(x))


def test_mix_of_equal_and_constant_columns():
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(90, 2)), 3, 1)
    assert is_calmest(x, spread.calmest_weights(x))
    x = np.insert(x, 2, 0.01, 1)
    assert np.std(x @ spread.calmest_weights(x)) < 1e-9
    assert is_calmest(np.zeros((4, 3)), spread.calmest_weights(np.zeros((4, 3))))


def test_mixes_of_the_table(spark, odd_dir):
    rows = {}
    for row in spread.calmest_mixes(read_bars(spark, odd_dir)).collect():
        rows.setdefault(row["portfolio"], {})[row["symbol"]] = row
    expected = returns(odd_dir)
    for portfolio, (days, found) in expected.items():
        present = sorted(s for s, x in found.items() if len(x) >= 0.75 * (days - 1))
        common = sorted(set.intersection(*(set(found[s]) for s in present))) if present else []
        if len(common) < 2:
            assert portfolio not in rows
            continue
        x = np.array([[found[s][t] for s in present] for t in common])
        mine = rows[portfolio]
        assert sorted(mine) == present
        weights = np.array([mine[s]["weight"] for s in present])
        assert is_calmest(x, weights)
        for row in mine.values():
            assert row["days"] == len(common) and math.isclose(row["volatility"], np.std(x @ weights, ddof=1), rel_tol=1e-9)
            assert math.isclose(row["equal_volatility"], np.std(x.mean(1), ddof=1), rel_tol=1e-9)


def test_outlook_of_two_moves(spark):
    """With two moves, a future is decided by how many of its days rise."""
    closes = [100.0, 102.0, 102.0 * 0.99]
    rows = [("two", "X", day, c) for day, c in enumerate(closes)] + [("one", "X", 0, 1.0), ("one", "X", 1, 1.01), ("none", "X", 0, 1.0)]
    found = {row["portfolio"]: row for row in spread.outlooks(bars(spark, rows)).collect()}
    assert set(found) == {"one", "two"}
    same = 10_000 * 1.01**252
    assert all(math.isclose(found["one"][x], same, rel_tol=1e-9) for x in ("low", "middle", "high"))
    chance = [math.comb(252, k) / 2**252 for k in range(253)]
    for name, percent in (("low", 5), ("middle", 50), ("high", 95)):
        ups = round(math.log(found["two"][name] / 10_000 / 0.99**252) / math.log(1.02 / 0.99))
        assert math.isclose(found["two"][name], 10_000 * 1.02**ups * 0.99 ** (252 - ups), rel_tol=1e-9)
        assert sum(chance[:ups]) <= (percent + 1) / 100 and sum(chance[: ups + 1]) >= (percent - 1) / 100
