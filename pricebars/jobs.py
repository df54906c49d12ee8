"""Catalogue of the jobs, each a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricebars.plans import (
    alike,
    approx,
    backtest,
    bars,
    history,
    ingest,
    periods,
    quality,
    questions,
    report,
    risk,
    schedule,
    similar,
    spread,
    store,
    universe,
    valuation,
)
from pricebars.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "top_gainer": questions.top_gainer,
    "top_gainer_detail": questions.top_gainer_detail,
    "top_gainers_top10": questions.top_gainers_top10,
    "market_top_gainer": questions.market_top_gainer,
    "endpoint_prices": questions.endpoint_prices_query,
    "buy_and_hold": questions.buy_and_hold,
    "buy_and_hold_detail": questions.buy_and_hold_detail,
    "buy_and_hold_total": questions.buy_and_hold_total,
    "top_monthly_growth": questions.top_monthly_growth,
    "top_monthly_growth_detail": questions.top_monthly_growth_detail,
    "cmgr_by_year": questions.cmgr_by_year,
    "worst_week": questions.worst_week,
    "worst_week_detail": questions.worst_week_detail,
    "best_week": questions.best_week,
    "worst_weeks_top10": questions.worst_weeks_top10,
    "week_number_endpoints": questions.week_number_endpoints,
    "monthly_returns": questions.monthly_returns,
    "best_month": questions.best_month,
    "worst_month": questions.worst_month,
    "yearly_returns": questions.yearly_returns,
    "add_calendar": bars.add_calendar_query,
    "calendar_new_york": bars.calendar_new_york,
    "bars_in_range": bars.bars_in_range,
    "running_endpoints": bars.running_endpoints_query,
    "period_endpoints_per_bar": bars.period_endpoints_per_bar_query,
    "symbol_coverage": quality.symbol_coverage,
    "bar_quality_report": quality.bar_quality_report,
    "bar_gaps": quality.bar_gaps,
    "late_bars": quality.late_bars,
    "consolidated_closes": quality.consolidated_closes,
    "duplicate_bars": quality.duplicate_bars_query,
    "daily_portfolio_value": valuation.daily_portfolio_value,
    "max_drawdown": risk.max_drawdown,
    "weekly_portfolio_value": valuation.weekly_portfolio_value,
    "refresh_ranges": ingest.refresh_ranges,
    "refresh_gaps": ingest.refresh_gaps,
    "approx_weekly_return_quantiles": approx.approx_weekly_return_quantiles,
    "approx_active_symbols_by_month": approx.approx_active_symbols_by_month,
    "current_portfolios": ingest.current_portfolios_query,
    "plan_requests": ingest.plan_requests_query,
    "validate_requests": ingest.validate_requests_query,
    "definition_changes": ingest.definition_changes_query,
    "screen_responses": ingest.screen_responses,
    "decode_bars": ingest.decode_bars_query,
    "request_outcomes": ingest.request_outcomes,
    "reject_summary": ingest.reject_summary,
    "export_summary": ingest.export_summary,
    "missing_downloads": ingest.missing_downloads,
    "stale_symbols": ingest.stale_symbols,
    "unknown_symbols": ingest.unknown_symbols,
    "top_gainer_in_defined_range": ingest.top_gainer_in_defined_range,
    "read_universe": universe.read_universe_query,
    "normalize_universe": universe.normalize_universe_query,
    "universe_duplicates": universe.universe_duplicates_query,
    "universe_coverage": universe.universe_coverage,
    "export_portfolios": store.export_portfolios,
    "dedupe_bars": store.dedupe_bars,
    "upsert_bars": store.upsert_bars,
    "compact_store": store.compact_store,
    "stream_ingest_responses": streams.stream_ingest_responses,
    "stream_reject_counts": streams.stream_reject_counts,
    "stream_endpoint_prices": streams.stream_endpoint_prices,
    "stream_weekly_endpoints": streams.stream_weekly_endpoints,
    "stream_upsert_bars": streams.stream_upsert_bars,
    "portfolio_report": report.portfolio_report,
    "market_year_report": report.market_year_report,
    "period_bars": periods.period_bars,
    "rebalanced_portfolio_value": periods.rebalanced_portfolio_value,
    "risk_against_market": risk.risk_against_market,
    "refresh_preview": store.refresh_preview,
    "refresh_and_report": store.refresh_and_report,
    "return_correlations": spread.return_correlations,
    "lowest_risk_mix": spread.lowest_risk_mix,
    "value_outlook": spread.value_outlook,
    "strategy_backtest": backtest.strategy_backtest,
    "similar_price_periods": similar.similar_price_periods,
    "prices_as_known": history.prices_as_known,
    "download_schedule": schedule.download_schedule,
    "stream_price_alerts": streams.stream_price_alerts,
    "portfolio_overlap": alike.portfolio_overlap,
    "company_name_matches": alike.company_name_matches,
}

# Jobs that write a working store or run a stream before returning.
WRITING_JOBS = {
    "download_schedule",
    "stream_price_alerts",
    "period_bars",
    "refresh_and_report",
    "refresh_preview",
    "export_portfolios",
    "dedupe_bars",
    "upsert_bars",
    "compact_store",
    "stream_ingest_responses",
    "stream_reject_counts",
    "stream_endpoint_prices",
    "stream_weekly_endpoints",
    "stream_upsert_bars",
}

# Jobs whose tasks work on matrices with numpy.
MATRIX_JOBS = {"return_correlations", "lowest_risk_mix", "value_outlook", "similar_price_periods"}
