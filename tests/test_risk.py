"""Drawdown per series against a DuckDB statement and a hand-built series."""

from __future__ import annotations

import datetime as dt

import pytest

from pricebars import schemas
from pricebars.plans import risk
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_statement(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(risk.max_drawdown(spark, tables_dir), tables_dir, risk.MAX_DRAWDOWN_SQL)


def test_hand_built_series(spark):
    landed = dt.datetime(2024, 6, 1)
    closes = [(1, 10.0), (2, 12.0), (3, None), (4, 6.0), (5, 12.0), (6, 9.0), (7, 3.0)]
    rows = [("p", "A", t, None, None, None, c, None, None, None, landed) for t, c in closes]
    rows.append(("p", "FLAT", 1, None, None, None, 5.0, None, None, None, landed))
    got = {r.symbol: tuple(r)[2:] for r in risk.drawdowns(spark.createDataFrame(rows, schemas.BARS)).collect()}
    assert got["A"] == (2, 12.0, 7, 3.0, -75.0)
    assert got["FLAT"] == (1, 5.0, 1, 5.0, 0.0)
