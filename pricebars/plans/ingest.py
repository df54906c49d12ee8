"""From portfolio definitions and landed responses to requests, outcomes and bars.

A portfolio's current definition is its latest saved version. Each distinct
symbol entry of it is a download request carrying the portfolio's date range.
Landed responses are screened (accepted, or rejected with the first failing
reason) and accepted ones decode into bars. These jobs report every step so a
bad symbol or a failed download is visible instead of lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.functions.calendar import MS_PER_DAY
from pricebars.functions.calendar import utc_date
from pricebars.functions.dates import parse_request_date, request_date_reason
from pricebars.functions.text import normalize_symbol
from pricebars.operators.endpoints import endpoint_prices
from pricebars.operators.joins import broadcast_if_small
from pricebars.operators.metrics import with_pct_change
from pricebars.operators.ranking import best_per_group
from pricebars.operators.requests import (
    current_portfolios,
    definition_changes,
    entries,
    plan_requests,
    valid_ranges,
    validate_requests,
)
from pricebars.operators.responses import SCREEN_REASONS, classify, decode_bars, distinct_responses, screen
from pricebars.plans.quality import series_gaps
from pricebars.sources.tables import read_bars, read_portfolios, read_responses, read_universe

# Portfolio date ranges broadcast to the bar scan up to this many portfolios.
RANGE_BROADCAST_ROWS = 1_000_000

# ------------------------------------------------------------------ requests


def current_portfolios_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest saved version of every portfolio, as stored."""
    return current_portfolios(read_portfolios(spark, tables_dir))


def planned_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current portfolios expanded into requests, with their date check."""
    return validate_requests(plan_requests(current_portfolios(read_portfolios(spark, tables_dir))))


def plan_requests_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One download request per current portfolio and distinct symbol entry."""
    return plan_requests(current_portfolios(read_portfolios(spark, tables_dir)))


def validate_requests_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every planned request with its first failing date check, or null."""
    return planned_requests(spark, tables_dir)


def definition_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols each portfolio redefinition added or removed."""
    return definition_changes(read_portfolios(spark, tables_dir))


# ----------------------------------------------------------------- responses


def screen_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed response accepted or rejected with its first failing check."""
    return screen(read_responses(spark, tables_dir))


def decode_bars_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar row per results element of every accepted response."""
    return decode_bars(read_responses(spark, tables_dir))


def _timed_elements() -> F.Column:
    return F.size(F.filter("_results", lambda e: F.try_variant_get(e, "$.t", "bigint").isNotNull()))


def _outcomes(requests: DataFrame, classified: DataFrame) -> DataFrame:
    accepted = F.when(
        F.col("reject_reason").isNull(),
        F.struct("received_at", "response_id", _timed_elements().alias("bars")),
    )
    per_request = classified.groupBy("portfolio", "symbol").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max(accepted).alias("_acc"),
        F.max(F.struct("received_at", "response_id", "reject_reason")).alias("_latest"),
    )
    outcome = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("_acc").isNotNull(), F.lit("accepted")),
        F.col("_latest.reject_reason"),
        F.lit("no_response"),
    )
    accepted_now = F.col("outcome") == "accepted"
    return (
        requests.join(per_request, ["portfolio", "symbol"], "left")
        .withColumn("outcome", outcome)
        .select(
            "portfolio",
            "symbol",
            "outcome",
            F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"),
            F.when(accepted_now, F.col("_acc.response_id")).alias("accepted_response_id"),
            F.when(accepted_now, F.col("_acc.bars")).alias("_chosen_bars"),
        )
    )


def outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Final outcome of each validated request after retries and screening.

    A request with a date problem keeps that reason; else it is 'accepted' if
    any of its responses was, else it takes its latest response's reason, else
    'no_response'. ``accepted_response_id`` is the latest accepted response.
    """
    return _outcomes(requests, classify(distinct_responses(responses))).drop("_chosen_bars")


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final outcome of every planned request after validation, retries and screening."""
    return outcomes(planned_requests(spark, tables_dir), read_responses(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of requests and responses per validation or screening outcome."""
    reason = F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("reason")
    requests = planned_requests(spark, tables_dir).select(F.lit("request").alias("stage"), reason)
    responses = screen(read_responses(spark, tables_dir)).select(F.lit("response").alias("stage"), reason)
    return requests.unionByName(responses).groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("rows"))


def export_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current portfolio: requests made, accepted, failed, unanswered, and bars to store.

    Each request's chosen response and its count of timed elements come out
    of one aggregate over the screened responses, so every body is parsed
    once.
    """
    current = current_portfolios(read_portfolios(spark, tables_dir))
    classified = classify(distinct_responses(read_responses(spark, tables_dir)))
    done = _outcomes(validate_requests(plan_requests(current)), classified)
    counts = done.groupBy("portfolio").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("outcome") == "accepted", 1)).alias("accepted"),
        F.count(F.when(F.col("outcome").isin(*SCREEN_REASONS), 1)).alias("failed"),
        F.count(F.when(F.col("outcome") == "no_response", 1)).alias("missing"),
        F.sum("_chosen_bars").cast("long").alias("bars"),
    )
    zero = F.lit(0).cast("long")
    return (
        current.select("portfolio", request_date_reason(F.col("start_date"), F.col("end_date")).alias("date_reason"))
        .join(counts, "portfolio", "left")
        .select(
            "portfolio",
            F.coalesce("requests", zero).alias("requests"),
            "date_reason",
            F.coalesce("accepted", zero).alias("accepted"),
            F.coalesce("failed", zero).alias("failed"),
            F.coalesce("missing", zero).alias("missing"),
            F.coalesce("bars", zero).alias("bars"),
        )
    )


# ------------------------------------------------------------ store vs. plan


def missing_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current requests for which the store holds no timed bar at all."""
    valid = planned_requests(spark, tables_dir).where(F.col("reject_reason").isNull())
    stored = read_bars(spark, tables_dir).where(F.col("t").isNotNull()).select("portfolio", "symbol").distinct()
    return valid.join(stored, ["portfolio", "symbol"], "left_anti").select(
        "portfolio", "symbol", "start_date", "end_date"
    )


def stale_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored series a full refresh would drop: no definition, or symbol no longer listed."""
    portfolios = read_portfolios(spark, tables_dir)
    stored = read_bars(spark, tables_dir).groupBy("portfolio", "symbol").agg(F.count(F.lit(1)).alias("rows"))
    defined = portfolios.select("portfolio").distinct().withColumn("_defined", F.lit(True))
    listed = (
        current_portfolios(portfolios)
        .select("portfolio", F.explode(entries()).alias("symbol"))
        .withColumn("_listed", F.lit(True))
    )
    reason = F.when(F.col("_defined").isNull(), F.lit("no_definition")).when(
        F.col("_listed").isNull(), F.lit("symbol_dropped")
    )
    return (
        stored.join(defined, "portfolio", "left")
        .join(listed, ["portfolio", "symbol"], "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("portfolio", "symbol", "reason", "rows")
    )


def unknown_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current symbol entries the universe does not list, hinting near matches."""
    universe = read_universe(spark, tables_dir)
    requested = plan_requests(current_portfolios(read_portfolios(spark, tables_dir))).select("portfolio", "symbol")
    listed = universe.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    near = (
        universe.select(normalize_symbol(F.col("symbol")).alias("_key"))
        .where(F.col("_key").isNotNull())
        .distinct()
        .withColumn("_near", F.lit(True))
    )
    unknown = requested.join(listed, "symbol", "left_anti").withColumn("_key", normalize_symbol(F.col("symbol")))
    return unknown.join(near, "_key", "left").select(
        "portfolio", "symbol", F.coalesce(F.col("_near"), F.lit(False)).alias("near_match")
    )


def top_gainer_in_defined_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current portfolio with valid dates, the top gainer inside its own date range.

    The ranges (one row per portfolio definition) are broadcast to the bar
    scan when their counted size allows, so the bars are never shuffled by
    portfolio; the range filter then runs before any aggregation.
    """
    ranges = valid_ranges(current_portfolios(read_portfolios(spark, tables_dir))).select(
        "portfolio",
        (F.unix_date("start_day").cast("long") * MS_PER_DAY).alias("_lo"),
        ((F.unix_date("end_day").cast("long") + 1) * MS_PER_DAY).alias("_hi"),
    )
    bars = read_bars(spark, tables_dir).join(broadcast_if_small(ranges, RANGE_BROADCAST_ROWS), "portfolio")
    in_range = bars.where((F.col("t") >= F.col("_lo")) & (F.col("t") < F.col("_hi")))
    return best_per_group(with_pct_change(endpoint_prices(in_range)), "percentage_change")


def refresh_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date ranges each valid current request still lacks at the edges of the store.

    A request whose series has no timed bar needs its whole range
    (``no_bars``). Otherwise the days of the defined range before the first
    stored date (``before_stored``) and after the last (``after_stored``) are
    missing; holes inside the stored span are reported by ``bar_gaps``.
    """
    valid = planned_requests(spark, tables_dir).where(F.col("reject_reason").isNull()).select(
        "portfolio",
        "symbol",
        parse_request_date(F.col("start_date")).alias("s"),
        parse_request_date(F.col("end_date")).alias("e"),
    )
    stored = (
        read_bars(spark, tables_dir)
        .where(F.col("t").isNotNull())
        .groupBy("portfolio", "symbol")
        .agg(utc_date(F.min("t")).alias("f"), utc_date(F.max("t")).alias("l"))
    )
    joined = valid.join(stored, ["portfolio", "symbol"], "left")
    before_end = F.least(F.col("e"), F.date_sub(F.col("f"), 1))
    after_start = F.greatest(F.col("s"), F.date_add(F.col("l"), 1))
    pieces = F.when(
        F.col("f").isNull(),
        F.array(F.struct(F.col("s").alias("from_date"), F.col("e").alias("to_date"), F.lit("no_bars").alias("reason"))),
    ).otherwise(
        F.filter(
            F.array(
                F.struct(F.col("s").alias("from_date"), before_end.alias("to_date"), F.lit("before_stored").alias("reason")),
                F.struct(after_start.alias("from_date"), F.col("e").alias("to_date"), F.lit("after_stored").alias("reason")),
            ),
            lambda r: r["from_date"] <= r["to_date"],
        )
    )
    return joined.select("portfolio", "symbol", F.inline(pieces))


def refresh_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes inside each valid current request's range that a refresh should fill.

    A hole is the run of days strictly between two neighbouring stored dates
    more than four days apart (see ``bar_gaps``), clipped to the request's
    defined range; ``days`` counts its calendar days. Together with
    ``refresh_ranges`` this is everything a refresh still needs to download.
    """
    valid = planned_requests(spark, tables_dir).where(F.col("reject_reason").isNull()).select(
        "portfolio",
        "symbol",
        parse_request_date(F.col("start_date")).alias("s"),
        parse_request_date(F.col("end_date")).alias("e"),
    )
    gaps = series_gaps(read_bars(spark, tables_dir))
    from_date = F.greatest(F.col("s"), F.date_add(F.col("gap_start"), 1))
    to_date = F.least(F.col("e"), F.date_sub(F.col("gap_end"), 1))
    return (
        valid.join(gaps, ["portfolio", "symbol"])
        .select("portfolio", "symbol", from_date.alias("from_date"), to_date.alias("to_date"))
        .where(F.col("from_date") <= F.col("to_date"))
        .withColumn("days", (F.datediff("to_date", "from_date") + 1).cast("int"))
    )


# ------------------------------------------------------------------- DuckDB

CURRENT_SQL = """
current AS (
    SELECT DISTINCT ON (portfolio) portfolio, symbols, start_date, end_date, defined_at
    FROM portfolios ORDER BY portfolio, defined_at DESC
),
checked_dates AS (
    SELECT portfolio, start_date,
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS s_day,
        CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try_strptime(end_date, '%Y-%m-%d')::DATE END AS e_day
    FROM current
),
current_dates AS (
    SELECT portfolio, s_day, e_day,
        CASE WHEN start_date IS NULL THEN 'missing_start'
             WHEN s_day IS NULL THEN 'bad_start'
             WHEN e_day IS NULL THEN 'bad_end'
             WHEN e_day < s_day THEN 'end_before_start' END AS date_reason
    FROM checked_dates
),
requests AS (
    SELECT DISTINCT portfolio, s AS symbol, start_date, end_date
    FROM (SELECT portfolio, unnest(symbols) AS s, start_date, end_date FROM current)
    WHERE s IS NOT NULL
),
validated AS (
    SELECT r.portfolio, r.symbol, r.start_date, r.end_date, d.date_reason AS reject_reason
    FROM requests r JOIN current_dates d USING (portfolio)
)"""

SCREENED_SQL = """
distinct_responses AS (
    SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM distinct_responses
),
screened AS (
    SELECT *, CASE
        WHEN status_code <> 200 THEN 'bad_status'
        WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
        WHEN coalesce(json_type(j, '$.results'), '') <> 'ARRAY'
             OR json_array_length(j, '$.results') = 0 THEN 'no_results'
        WHEN coalesce(json_type(j, '$.resultsCount'), '') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
             OR TRY_CAST(j ->> '$.resultsCount' AS DOUBLE) <= 0 THEN 'bad_count'
        END AS reject_reason
    FROM parsed
)"""

CURRENT_PORTFOLIOS_SQL = f"WITH {CURRENT_SQL} SELECT * FROM current"
PLAN_REQUESTS_SQL = f"WITH {CURRENT_SQL} SELECT * FROM requests"
VALIDATE_REQUESTS_SQL = f"WITH {CURRENT_SQL} SELECT * FROM validated"

DEFINITION_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT * FROM portfolios),
p AS (
    SELECT portfolio, defined_at,
           list_distinct(list_filter(symbols, lambda x: x IS NOT NULL)) AS now,
           lag(list_distinct(list_filter(symbols, lambda x: x IS NOT NULL))) OVER (PARTITION BY portfolio ORDER BY defined_at) AS before,
           row_number() OVER (PARTITION BY portfolio ORDER BY defined_at) AS n
    FROM v
)
SELECT portfolio, defined_at, s AS symbol, 'added' AS change
FROM (SELECT portfolio, defined_at, unnest(list_filter(now, lambda x: NOT list_contains(before, x))) AS s FROM p WHERE n > 1)
UNION ALL
SELECT portfolio, defined_at, s AS symbol, 'removed' AS change
FROM (SELECT portfolio, defined_at, unnest(list_filter(before, lambda x: NOT list_contains(now, x))) AS s FROM p WHERE n > 1)"""

SCREEN_RESPONSES_SQL = f"""
WITH {SCREENED_SQL}
SELECT response_id, portfolio, symbol, status_code, reject_reason,
       CASE WHEN reject_reason IS NULL THEN CAST(json_array_length(j, '$.results') AS INTEGER) END AS result_count
FROM screened"""

DECODE_BARS_SQL = f"""
WITH {SCREENED_SQL},
elements AS (
    SELECT response_id, portfolio, symbol, received_at,
           unnest(CAST(json_extract(j, '$.results') AS JSON[])) AS e
    FROM screened WHERE reject_reason IS NULL
)
SELECT response_id, portfolio, symbol,
       TRY_CAST(e ->> '$.t' AS BIGINT) AS t, TRY_CAST(e ->> '$.o' AS DOUBLE) AS o,
       TRY_CAST(e ->> '$.h' AS DOUBLE) AS h, TRY_CAST(e ->> '$.l' AS DOUBLE) AS l,
       TRY_CAST(e ->> '$.c' AS DOUBLE) AS c, TRY_CAST(e ->> '$.v' AS DOUBLE) AS v,
       TRY_CAST(e ->> '$.vw' AS DOUBLE) AS vw, TRY_CAST(e ->> '$.n' AS BIGINT) AS n,
       received_at AS landed_at
FROM elements"""

_OUTCOMES_SQL = f"""
{CURRENT_SQL},
{SCREENED_SQL},
per_request AS (
    SELECT portfolio, symbol, count(*) AS n,
           arg_max(response_id, (received_at, response_id)) FILTER (WHERE reject_reason IS NULL) AS acc_id,
           arg_max(coalesce(reject_reason, 'accepted'), (received_at, response_id)) AS latest_reason
    FROM screened GROUP BY portfolio, symbol
),
outcomes AS (
    SELECT v.portfolio, v.symbol,
           coalesce(v.reject_reason, CASE WHEN r.acc_id IS NOT NULL THEN 'accepted' END,
                    r.latest_reason, 'no_response') AS outcome,
           coalesce(r.n, 0) AS responses,
           CASE WHEN v.reject_reason IS NULL THEN r.acc_id END AS accepted_response_id
    FROM validated v LEFT JOIN per_request r USING (portfolio, symbol)
)"""

REQUEST_OUTCOMES_SQL = f"WITH {_OUTCOMES_SQL} SELECT * FROM outcomes"

REJECT_SUMMARY_SQL = f"""
WITH {CURRENT_SQL}, {SCREENED_SQL}
SELECT 'request' AS stage, coalesce(reject_reason, 'accepted') AS reason, count(*) AS rows FROM validated GROUP BY ALL
UNION ALL
SELECT 'response' AS stage, coalesce(reject_reason, 'accepted') AS reason, count(*) AS rows FROM screened GROUP BY ALL"""

EXPORT_SUMMARY_SQL = f"""
WITH {_OUTCOMES_SQL},
reasons AS (SELECT portfolio, date_reason FROM current_dates),
counts AS (
    SELECT portfolio, count(*) AS requests,
           count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
           count(*) FILTER (WHERE outcome IN ('bad_status', 'bad_json', 'no_results', 'bad_count')) AS failed,
           count(*) FILTER (WHERE outcome = 'no_response') AS missing
    FROM outcomes GROUP BY portfolio
),
chosen_bars AS (
    SELECT s.portfolio, count(*) AS bars
    FROM (SELECT portfolio, unnest(CAST(json_extract(j, '$.results') AS JSON[])) AS e
          FROM screened WHERE response_id IN (SELECT accepted_response_id FROM outcomes)) s
    WHERE TRY_CAST(e ->> '$.t' AS BIGINT) IS NOT NULL
    GROUP BY s.portfolio
)
SELECT r.portfolio, coalesce(c.requests, 0) AS requests, r.date_reason,
       coalesce(c.accepted, 0) AS accepted, coalesce(c.failed, 0) AS failed,
       coalesce(c.missing, 0) AS missing, coalesce(b.bars, 0) AS bars
FROM reasons r LEFT JOIN counts c USING (portfolio) LEFT JOIN chosen_bars b USING (portfolio)"""

MISSING_DOWNLOADS_SQL = f"""
WITH {CURRENT_SQL}
SELECT portfolio, symbol, start_date, end_date FROM validated v
WHERE reject_reason IS NULL
  AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.portfolio = v.portfolio AND b.symbol = v.symbol AND b.t IS NOT NULL)"""

STALE_SYMBOLS_SQL = f"""
WITH {CURRENT_SQL},
stored AS (SELECT portfolio, symbol, count(*) AS rows FROM bars GROUP BY portfolio, symbol)
SELECT s.portfolio, s.symbol,
       CASE WHEN s.portfolio NOT IN (SELECT portfolio FROM portfolios) THEN 'no_definition'
            ELSE 'symbol_dropped' END AS reason,
       s.rows
FROM stored s
WHERE s.portfolio NOT IN (SELECT portfolio FROM portfolios)
   OR NOT EXISTS (SELECT 1 FROM requests r WHERE r.portfolio = s.portfolio AND r.symbol = s.symbol)"""

UNKNOWN_SYMBOLS_SQL = f"""
WITH {CURRENT_SQL}
SELECT r.portfolio, r.symbol,
       EXISTS (SELECT 1 FROM universe u
               WHERE nullif(upper(regexp_replace(u.symbol, '^\\s+|\\s+$', '', 'g')), '')
                   = nullif(upper(regexp_replace(r.symbol, '^\\s+|\\s+$', '', 'g')), '')) AS near_match
FROM requests r
WHERE NOT EXISTS (SELECT 1 FROM universe u WHERE u.symbol = r.symbol)"""

TOP_GAINER_IN_DEFINED_RANGE_SQL = f"""
WITH {CURRENT_SQL},
ranges AS (SELECT portfolio, s_day, e_day FROM current_dates WHERE date_reason IS NULL),
latest AS (
    SELECT b.* FROM bars b JOIN ranges r USING (portfolio)
    WHERE b.t IS NOT NULL AND CAST(epoch_ms(b.t) AS DATE) BETWEEN r.s_day AND r.e_day
    QUALIFY row_number() OVER (PARTITION BY b.portfolio, b.symbol, b.t ORDER BY b.landed_at DESC, b.c DESC NULLS LAST) = 1
),
ends AS (
    SELECT portfolio, symbol, arg_min_null(c, t) AS first_day_price, arg_max_null(c, t) AS last_day_price
    FROM latest GROUP BY portfolio, symbol
),
detail AS (
    SELECT *, (last_day_price - first_day_price) / nullif(first_day_price, 0) * 100 AS percentage_change FROM ends
)
SELECT * FROM detail
WHERE percentage_change IS NOT NULL AND NOT isnan(percentage_change)
QUALIFY row_number() OVER (PARTITION BY portfolio ORDER BY percentage_change DESC, symbol) = 1"""

REFRESH_RANGES_SQL = f"""
WITH {CURRENT_SQL},
valid AS (
    SELECT v.portfolio, v.symbol, d.s_day AS s, d.e_day AS e
    FROM validated v JOIN current_dates d USING (portfolio)
    WHERE v.reject_reason IS NULL
),
stored AS (
    SELECT portfolio, symbol, CAST(epoch_ms(min(t)) AS DATE) AS f, CAST(epoch_ms(max(t)) AS DATE) AS l
    FROM bars WHERE t IS NOT NULL GROUP BY portfolio, symbol
),
j AS (SELECT * FROM valid LEFT JOIN stored USING (portfolio, symbol))
SELECT portfolio, symbol, s AS from_date, e AS to_date, 'no_bars' AS reason FROM j WHERE f IS NULL
UNION ALL
SELECT portfolio, symbol, s, least(e, CAST(f - INTERVAL 1 DAY AS DATE)), 'before_stored' FROM j
WHERE f IS NOT NULL AND s <= least(e, CAST(f - INTERVAL 1 DAY AS DATE))
UNION ALL
SELECT portfolio, symbol, greatest(s, CAST(l + INTERVAL 1 DAY AS DATE)), e, 'after_stored' FROM j
WHERE f IS NOT NULL AND greatest(s, CAST(l + INTERVAL 1 DAY AS DATE)) <= e"""

REFRESH_GAPS_SQL = f"""
WITH {CURRENT_SQL},
valid AS (
    SELECT v.portfolio, v.symbol, d.s_day AS s, d.e_day AS e
    FROM validated v JOIN current_dates d USING (portfolio)
    WHERE v.reject_reason IS NULL
),
days AS (SELECT DISTINCT portfolio, symbol, CAST(epoch_ms(t) AS DATE) AS d FROM bars WHERE t IS NOT NULL),
pairs AS (
    SELECT portfolio, symbol, lag(d) OVER (PARTITION BY portfolio, symbol ORDER BY d) AS gap_start, d AS gap_end
    FROM days
),
gaps AS (SELECT * FROM pairs WHERE gap_end - gap_start > 4),
clipped AS (
    SELECT g.portfolio, g.symbol,
           greatest(v.s, CAST(g.gap_start + INTERVAL 1 DAY AS DATE)) AS from_date,
           least(v.e, CAST(g.gap_end - INTERVAL 1 DAY AS DATE)) AS to_date
    FROM gaps g JOIN valid v USING (portfolio, symbol)
)
SELECT portfolio, symbol, from_date, to_date, CAST(to_date - from_date + 1 AS INTEGER) AS days
FROM clipped WHERE from_date <= to_date"""
