"""Streaming jobs run to completion over a folder of input tables.

Each entry point streams the folder's ``responses`` table with an
available-now trigger (every landed file, then stop), keeps its state and
output in a fresh working folder under the session's checkpoint folder, and
returns the output read back. Run the ``start_*`` functions of
:mod:`pricebars.streaming.responses` with ``available_now=False`` to keep a
job running against a live landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebars.plans.ingest import DECODE_BARS_SQL, SCREENED_SQL
from pricebars.plans.store import UPSERT_BARS_SQL
from pricebars.sources.store import named_portfolios, read_store
from pricebars.sources.tables import read_bars
from pricebars.sources.workspace import new_work_dir
from pricebars.streaming.responses import (
    read_ingested,
    read_price_alerts,
    read_response_stream,
    seed_store,
    start_endpoint_prices,
    start_ingest,
    start_price_alerts,
    start_reject_counts,
    start_upsert,
    start_weekly_endpoints,
)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    # As a pattern, the path may name one file or a folder of them.
    return read_response_stream(spark, f"{tables_dir}/responses.parque[t]")


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def _read_merged(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """A merged table with ``portfolio`` first. Folder names would be read as numbers without declared columns."""
    table = named_portfolios(spark.read.schema(columns).parquet(path))
    return table.select("portfolio", *[name for name in table.columns if name != "portfolio"])


def stream_ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream responses into an appended bar store; return the bars stored."""
    root = new_work_dir(spark, "stream-ingest")
    _finish(*start_ingest(_responses(spark, tables_dir), f"{root}/store", f"{root}/quarantine", f"{root}/state"))
    return read_ingested(spark, f"{root}/store")


def stream_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream responses into a running count per screening outcome; return the counts."""
    root = new_work_dir(spark, "stream-counts")
    _finish(start_reject_counts(_responses(spark, tables_dir), f"{root}/counts", f"{root}/state"))
    return spark.read.parquet(f"{root}/counts").select("outcome", "responses")


def stream_endpoint_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream responses into per-series first and last prices; return the table."""
    root = new_work_dir(spark, "stream-endpoints")
    _finish(start_endpoint_prices(spark, _responses(spark, tables_dir), f"{root}/ends", f"{root}/state"))
    columns = "portfolio string, symbol string, first_t long, last_t long, first_day_price double, last_day_price double"
    return _read_merged(spark, f"{root}/ends", columns)


def stream_weekly_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream responses into weekly first/last prices per series; return the table."""
    root = new_work_dir(spark, "stream-weekly")
    _finish(start_weekly_endpoints(spark, _responses(spark, tables_dir), f"{root}/weeks", f"{root}/state"))
    columns = "portfolio string, symbol string, week_year int, week int, "
    columns += "first_day_price double, last_day_price double, percentage_change double"
    return _read_merged(spark, f"{root}/weeks", columns)


def stream_upsert_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream responses into a copy of the bar store by the latest-landed rule; return it."""
    root = new_work_dir(spark, "stream-upsert")
    seed_store(read_bars(spark, tables_dir), f"{root}/store")
    _finish(
        start_upsert(spark, _responses(spark, tables_dir), f"{root}/store", f"{root}/quarantine", f"{root}/state")
    )
    return read_store(spark, f"{root}/store")


def stream_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream responses into alerts on deep falls and silent symbols; return the alerts."""
    root = new_work_dir(spark, "stream-alerts")
    _finish(start_price_alerts(spark, _responses(spark, tables_dir), root, f"{root}/state"))
    return read_price_alerts(spark, root)


# ------------------------------------------------------------------- DuckDB
# The streaming jobs' final results equal these batch statements over the
# whole responses table.

STREAM_INGEST_RESPONSES_SQL = DECODE_BARS_SQL

STREAM_REJECT_COUNTS_SQL = f"""
WITH {SCREENED_SQL}
SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*) AS responses FROM screened GROUP BY ALL"""

_DECODED_LATEST = f"""
decoded AS ({DECODE_BARS_SQL}),
latest AS (
    SELECT * FROM decoded WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY portfolio, symbol, t ORDER BY landed_at DESC, c DESC NULLS LAST) = 1
)"""

STREAM_ENDPOINT_PRICES_SQL = f"""
WITH {_DECODED_LATEST}
SELECT portfolio, symbol, min(t) AS first_t, max(t) AS last_t,
       arg_min_null(c, t) AS first_day_price, arg_max_null(c, t) AS last_day_price
FROM latest GROUP BY portfolio, symbol"""

STREAM_WEEKLY_ENDPOINTS_SQL = f"""
WITH {_DECODED_LATEST},
ends AS (
    SELECT portfolio, symbol,
           CAST(isoyear(CAST(epoch_ms(t) AS DATE)) AS INTEGER) AS week_year,
           CAST(weekofyear(CAST(epoch_ms(t) AS DATE)) AS INTEGER) AS week,
           arg_min_null(c, t) AS first_day_price, arg_max_null(c, t) AS last_day_price
    FROM latest GROUP BY ALL
)
SELECT *, (last_day_price - first_day_price) / nullif(first_day_price, 0) * 100 AS percentage_change FROM ends"""

STREAM_UPSERT_BARS_SQL = UPSERT_BARS_SQL

STREAM_PRICE_ALERTS_SQL = f"""
WITH {_DECODED_LATEST},
priced AS (SELECT portfolio, symbol, t, c FROM latest WHERE c > 0 AND c < 'infinity'::DOUBLE),
highs AS (
    SELECT p.*, lead(t) OVER (PARTITION BY portfolio, symbol ORDER BY t) AS next_t
    FROM (SELECT *, max(c) OVER (PARTITION BY portfolio, symbol ORDER BY t
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM priced) p
    WHERE before IS NULL OR c > before
),
falls AS (
    SELECT p.portfolio, p.symbol, 'fall' AS alert, p.t, p.c, h.t AS high_t, h.c AS high_c
    FROM priced p JOIN highs h ON p.portfolio = h.portfolio AND p.symbol IS NOT DISTINCT FROM h.symbol
        AND p.t > h.t AND (h.next_t IS NULL OR p.t < h.next_t)
    WHERE (p.c - h.c) / h.c * 100 <= -20
    QUALIFY row_number() OVER (PARTITION BY p.portfolio, p.symbol, h.t ORDER BY p.t) = 1
),
ends AS (
    SELECT portfolio, symbol, max(t) AS t, arg_max(c, t) AS c, max(max(t)) OVER (PARTITION BY portfolio) AS newest
    FROM priced GROUP BY portfolio, symbol
)
SELECT * FROM falls
UNION ALL
SELECT portfolio, symbol, 'silent', t, c, NULL, NULL FROM ends WHERE newest - t > 96 * 3600000"""
