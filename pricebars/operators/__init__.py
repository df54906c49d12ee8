"""DataFrame -> DataFrame building blocks of the portfolio analytics."""

from pricebars.operators.calendar import add_calendar, filter_dates, with_periods
from pricebars.operators.dedupe import duplicate_bars, latest_bars
from pricebars.operators.endpoints import (
    endpoint_prices,
    period_endpoint_prices,
    period_endpoints_per_bar,
    running_endpoints,
)
from pricebars.operators.metrics import (
    portfolio_value,
    with_monthly_growth,
    with_pct_change,
    with_position_value,
    with_shares_bought,
)
from pricebars.operators.ranking import (
    best_per_group,
    pick_per_group,
    top_k_per_group,
    worst_per_group,
)

__all__ = [
    "add_calendar",
    "best_per_group",
    "duplicate_bars",
    "endpoint_prices",
    "filter_dates",
    "latest_bars",
    "period_endpoint_prices",
    "period_endpoints_per_bar",
    "pick_per_group",
    "portfolio_value",
    "running_endpoints",
    "top_k_per_group",
    "with_monthly_growth",
    "with_pct_change",
    "with_periods",
    "with_position_value",
    "with_shares_bought",
    "worst_per_group",
]
