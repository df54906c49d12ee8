"""The portfolio report against its DuckDB statement, and its written tables."""

from __future__ import annotations

import pytest

from pricebars.plans import questions, report
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_summary_matches_statement(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(report.portfolio_report(spark, tables_dir), tables_dir, report.PORTFOLIO_REPORT_SQL)


def test_written_tables_match_their_questions(spark, odd_dir, tmp_path):
    report.write_report(spark, odd_dir, str(tmp_path))
    sql = {
        "top_gainer": questions.TOP_GAINER_SQL,
        "top_gainer_detail": questions.TOP_GAINER_DETAIL_SQL,
        "buy_and_hold": questions.BUY_AND_HOLD_SQL,
        "buy_and_hold_detail": questions.BUY_AND_HOLD_DETAIL_SQL,
        "top_monthly_growth": questions.TOP_MONTHLY_GROWTH_SQL,
        "top_monthly_growth_detail": questions.TOP_MONTHLY_GROWTH_DETAIL_SQL,
        "worst_week": questions.WORST_WEEK_SQL,
        "worst_week_detail": questions.WORST_WEEK_DETAIL_SQL,
    }
    for name in report.REPORT_TABLES:
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), odd_dir, sql[name])
