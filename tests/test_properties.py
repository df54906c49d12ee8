"""Random bar tables against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricebars import schemas
from pricebars.operators import (
    best_per_group,
    endpoint_prices,
    period_endpoint_prices,
    with_pct_change,
    worst_per_group,
)

DAY = 86_400_000
BASE = (dt.date(2024, 12, 20) - dt.date(1970, 1, 1)).days * DAY

bar_rows = st.lists(
    st.tuples(
        st.sampled_from(["p1", "p2"]),
        st.sampled_from(["A", "B", "a", "0013"]),
        st.one_of(st.none(), st.integers(0, 20).map(lambda d: BASE + d * DAY)),
        st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 4.0, 10.0])),
        st.integers(0, 3).map(lambda h: dt.datetime(2025, 1, 1, h)),
    ),
    min_size=1,
    max_size=40,
)


def winners(rows):
    best = {}
    for p, s, t, c, landed in rows:
        if t is None:
            continue
        key = (landed, -math.inf if c is None else c)
        if (p, s, t) not in best or key > best[(p, s, t)][0]:
            best[(p, s, t)] = (key, c)
    return {k: v[1] for k, v in best.items()}


def pct(first, last):
    if first is None or last is None or first == 0:
        return None
    return (last - first) / first * 100


def iso(t):
    year, week, _ = (dt.date(1970, 1, 1) + dt.timedelta(days=t // DAY)).isocalendar()
    return year, week


def brute_ends(rows, group):
    groups = {}
    for (p, s, t), c in winners(rows).items():
        groups.setdefault(group(p, s, t), []).append((t, c))
    return {k: (min(v)[1], max(v)[1]) for k, v in groups.items()}


def to_df(spark, rows):
    full = [(p, s, t, None, None, None, c, None, None, None, landed) for p, s, t, c, landed in rows]
    return spark.createDataFrame(full, schemas.BARS).repartition(3)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=bar_rows)
def test_rules_hold_on_random_tables(spark, rows):
    bars = to_df(spark, rows)
    want = brute_ends(rows, lambda p, s, t: (p, s))
    got = {(r.portfolio, r.symbol): (r.first_day_price, r.last_day_price) for r in endpoint_prices(bars).collect()}
    assert got == want

    ranked = {}
    for (p, s), (f, l) in want.items():
        v = pct(f, l)
        if v is not None and (p not in ranked or (-v, s) < (-ranked[p][1], ranked[p][0])):
            ranked[p] = (s, v)
    best = {r.portfolio: (r.symbol, r.percentage_change) for r in best_per_group(with_pct_change(endpoint_prices(bars)), "percentage_change").collect()}
    assert best == ranked

    weekly = brute_ends(rows, lambda p, s, t: (p, s, *iso(t)))
    worst = {}
    for (p, s, y, w), (f, l) in weekly.items():
        v = pct(f, l)
        if v is not None and (p not in worst or (v, s, y, w) < worst[p]):
            worst[p] = (v, s, y, w)
    got_weeks = with_pct_change(period_endpoint_prices(bars, ["week_year", "week"]))
    picked = worst_per_group(got_weeks, "percentage_change", tie_break=["symbol", "week_year", "week"]).collect()
    assert {r.portfolio: (r.percentage_change, r.symbol, r.week_year, r.week) for r in picked} == worst
