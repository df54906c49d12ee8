"""Portfolio questions against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from pricebars.plans import questions as q
from tests.oracle import assert_same_rows

CASES = [
    (q.top_gainer_detail, q.TOP_GAINER_DETAIL_SQL),
    (q.top_gainer, q.TOP_GAINER_SQL),
    (q.top_gainers_top10, q.TOP_GAINERS_TOP10_SQL),
    (q.market_top_gainer, q.MARKET_TOP_GAINER_SQL),
    (q.endpoint_prices_query, q.ENDPOINT_PRICES_SQL),
    (q.buy_and_hold_detail, q.BUY_AND_HOLD_DETAIL_SQL),
    (q.buy_and_hold, q.BUY_AND_HOLD_SQL),
    (q.buy_and_hold_total, q.BUY_AND_HOLD_TOTAL_SQL),
    (q.top_monthly_growth_detail, q.TOP_MONTHLY_GROWTH_DETAIL_SQL),
    (q.top_monthly_growth, q.TOP_MONTHLY_GROWTH_SQL),
    (q.cmgr_by_year, q.CMGR_BY_YEAR_SQL),
    (q.worst_week_detail, q.WORST_WEEK_DETAIL_SQL),
    (q.worst_week, q.WORST_WEEK_SQL),
    (q.best_week, q.BEST_WEEK_SQL),
    (q.worst_weeks_top10, q.WORST_WEEKS_TOP10_SQL),
    (q.week_number_endpoints, q.WEEK_NUMBER_ENDPOINTS_SQL),
    (q.monthly_returns, q.MONTHLY_RETURNS_SQL),
    (q.best_month, q.BEST_MONTH_SQL),
    (q.worst_month, q.WORST_MONTH_SQL),
    (q.yearly_returns, q.YEARLY_RETURNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_statement(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_growth_compounds_back_to_the_last_price(spark, request, which):
    rows = q.top_monthly_growth_detail(spark, request.getfixturevalue(which)).collect()
    checked = 0
    for r in rows:
        if r.cmgr is not None and r.cmgr == r.cmgr:
            assert abs(r.first_day_price * (1 + r.cmgr) ** r.num_months - r.last_day_price) <= 1e-9 * max(
                1.0, abs(r.last_day_price)
            )
            checked += 1
    assert checked > 0
