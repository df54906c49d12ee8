"""Per-bar views, store-health reports and daily value against DuckDB statements."""

from __future__ import annotations

import math

import pytest

from pricebars.plans import approx, bars, quality, valuation
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (bars.add_calendar_query, bars.ADD_CALENDAR_SQL),
    (bars.calendar_new_york, bars.CALENDAR_NEW_YORK_SQL),
    (bars.bars_in_range, bars.BARS_IN_RANGE_SQL),
    (bars.running_endpoints_query, bars.RUNNING_ENDPOINTS_SQL),
    (bars.period_endpoints_per_bar_query, bars.PERIOD_ENDPOINTS_PER_BAR_SQL),
    (quality.symbol_coverage, quality.SYMBOL_COVERAGE_SQL),
    (quality.bar_quality_report, quality.BAR_QUALITY_REPORT_SQL),
    (quality.bar_gaps, quality.BAR_GAPS_SQL),
    (quality.late_bars, quality.LATE_BARS_SQL),
    (quality.consolidated_closes, quality.CONSOLIDATED_CLOSES_SQL),
    (quality.duplicate_bars_query, quality.DUPLICATE_BARS_SQL),
    (valuation.daily_portfolio_value, valuation.DAILY_PORTFOLIO_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_statement(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_active_symbols_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _, exact = duck_rows(
        tables_dir,
        "SELECT CAST(year(d) AS INTEGER), CAST(month(d) AS INTEGER), count(DISTINCT symbol) "
        "FROM (SELECT symbol, CAST(epoch_ms(t) AS DATE) AS d FROM bars WHERE t IS NOT NULL) GROUP BY 1, 2",
    )
    got = {(r.year, r.month): r.symbols for r in approx.approx_active_symbols_by_month(spark, tables_dir).collect()}
    assert set(got) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= math.ceil(0.05 * n)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_weekly_quantiles_within_rank_error(spark, request, which):
    from pricebars.plans.questions import WORST_WEEK_DETAIL_SQL

    tables_dir = request.getfixturevalue(which)
    _, rows = duck_rows(
        tables_dir,
        f"SELECT portfolio, percentage_change FROM ({WORST_WEEK_DETAIL_SQL}) "
        "WHERE percentage_change IS NOT NULL AND NOT isnan(percentage_change)",
    )
    values: dict[str, list[float]] = {}
    for p, v in rows:
        values.setdefault(p, []).append(v)
    got = {r.portfolio: r for r in approx.approx_weekly_return_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for p, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[p].weeks == n
        for q, name in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            exact_rank = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == getattr(got[p], name)]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_weekly_value_matches_statement(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(
        valuation.weekly_portfolio_value(spark, tables_dir), tables_dir, valuation.WEEKLY_PORTFOLIO_VALUE_SQL
    )
