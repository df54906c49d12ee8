"""Requests, responses and universe jobs against DuckDB statements of their results."""

from __future__ import annotations

import pytest

from pricebars.plans import ingest, universe
from tests.oracle import assert_same_rows

CASES = [
    (ingest.current_portfolios_query, ingest.CURRENT_PORTFOLIOS_SQL),
    (ingest.plan_requests_query, ingest.PLAN_REQUESTS_SQL),
    (ingest.validate_requests_query, ingest.VALIDATE_REQUESTS_SQL),
    (ingest.definition_changes_query, ingest.DEFINITION_CHANGES_SQL),
    (ingest.screen_responses, ingest.SCREEN_RESPONSES_SQL),
    (ingest.decode_bars_query, ingest.DECODE_BARS_SQL),
    (ingest.request_outcomes, ingest.REQUEST_OUTCOMES_SQL),
    (ingest.reject_summary, ingest.REJECT_SUMMARY_SQL),
    (ingest.export_summary, ingest.EXPORT_SUMMARY_SQL),
    (ingest.missing_downloads, ingest.MISSING_DOWNLOADS_SQL),
    (ingest.stale_symbols, ingest.STALE_SYMBOLS_SQL),
    (ingest.unknown_symbols, ingest.UNKNOWN_SYMBOLS_SQL),
    (ingest.top_gainer_in_defined_range, ingest.TOP_GAINER_IN_DEFINED_RANGE_SQL),
    (universe.read_universe_query, universe.READ_UNIVERSE_SQL),
    (universe.normalize_universe_query, universe.NORMALIZE_UNIVERSE_SQL),
    (universe.universe_duplicates_query, universe.UNIVERSE_DUPLICATES_SQL),
    (universe.universe_coverage, universe.UNIVERSE_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_matches_statement(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_refresh_ranges_match_statement(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(ingest.refresh_ranges(spark, tables_dir), tables_dir, ingest.REFRESH_RANGES_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_refresh_gaps_match_statement(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(ingest.refresh_gaps(spark, tables_dir), tables_dir, ingest.REFRESH_GAPS_SQL)
