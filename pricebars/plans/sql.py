"""Shared pieces of the DuckDB statements that state what the jobs return.

The statements run over views named like the input tables (``bars``,
``responses``, ``portfolios``, ``universe``) and serve as independent
statements of each job's result in the tests.
"""

# Bars with null t dropped and one row per (portfolio, symbol, t): the row
# landed last, then the one with the largest close (null lowest).
LATEST_BARS_SQL = """
latest AS (
    SELECT * FROM bars
    WHERE t IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY portfolio, symbol, t
        ORDER BY landed_at DESC, c DESC NULLS LAST) = 1
),
dated AS (
    SELECT *, CAST(epoch_ms(t) AS DATE) AS d FROM latest
)"""

# Percentage change of a first/last price pair, null on a null or zero first.
PCT_SQL = "(last_day_price - first_day_price) / nullif(first_day_price, 0) * 100"
