"""Plan shape: no Python but in matrix jobs, windows only where bounded, filters pushed down."""

from __future__ import annotations

import pytest

from pricebars.jobs import JOBS, MATRIX_JOBS, WRITING_JOBS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING_JOBS - MATRIX_JOBS))
def test_no_python_in_plan(spark, small_dir, name):
    text = plan_text(JOBS[name](spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


@pytest.mark.parametrize(
    "name",
    ["top_gainer", "top_gainer_detail", "buy_and_hold", "endpoint_prices", "worst_week", "monthly_returns", "top_monthly_growth"],
)
def test_endpoint_questions_have_no_window(spark, small_dir, name):
    assert "Window" not in plan_text(JOBS[name](spark, small_dir))


def test_growth_range_reaches_the_scan(spark, small_dir):
    text = plan_text(JOBS["top_monthly_growth"](spark, small_dir))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("IsNotNull(t)", "GreaterThanOrEqual(t,1672531200000)", "LessThan(t,1688169600000)"):
        assert f in pushed


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    text = plan_text(JOBS["worst_weeks_top10"](spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_used_columns(spark, small_dir):
    text = plan_text(JOBS["running_endpoints"](spark, small_dir))
    assert "ReadSchema: struct<portfolio:string,symbol:string,t:bigint,c:double,landed_at:timestamp>" in text


def test_command_line_lists_jobs(capsys):
    from pricebars.__main__ import main

    assert main(["list"]) == 0
    assert "top_gainer" in capsys.readouterr().out


def _exchange_children(text: str) -> list[str]:
    lines = text.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and "BroadcastExchange" not in line:
            depth = line.index("+-") if "+-" in line else 0
            for child in lines[i + 1 :]:
                if "+-" in child and child.index("+-") > depth:
                    out.append(child)
                    break
    return out


@pytest.mark.parametrize(
    "name",
    [
        "top_gainer",
        "buy_and_hold",
        "buy_and_hold_total",
        "market_top_gainer",
        "worst_week",
        "best_month",
        "yearly_returns",
        "top_monthly_growth",
        "portfolio_report",
        "consolidated_closes",
        "symbol_coverage",
        "bar_quality_report",
        "duplicate_bars",
        "approx_weekly_return_quantiles",
        "worst_weeks_top10",
    ],
)
def test_every_shuffle_is_pre_aggregated(spark, small_dir, name):
    children = _exchange_children(plan_text(JOBS[name](spark, small_dir)))
    assert children
    for child in children:
        assert "partial_" in child or "Partial" in child, child


def test_command_line_writes_the_report(spark, small_dir, tmp_path):
    from pricebars.__main__ import main
    from pricebars.plans.report import REPORT_TABLES

    out = str(tmp_path / "report")
    assert main(["report", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(f"{out}/summary").count() > 0
    for name in REPORT_TABLES:
        assert spark.read.parquet(f"{out}/{name}").count() >= 0
