"""Jobs that write the bar store: refresh, upsert, de-duplication and compaction.

The store lives at a folder root (``<root>/portfolio=<name>/year=<year>/...``, or without years). The
``(spark, tables_dir)`` entry points treat the input folder's ``bars`` table
as the store's current contents: they copy it into a fresh working store
under the session's checkpoint folder (the input stays read-only), run the
job there and return the store read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.operators.calendar import filter_dates
from pricebars.operators.dedupe import latest_bars
from pricebars.operators.requests import current_portfolios, plan_requests, validate_requests
from pricebars.operators.responses import classify, decode, decode_bars, distinct_responses
from pricebars.plans.ingest import SCREENED_SQL, CURRENT_SQL, DECODE_BARS_SQL
from pricebars.plans.questions import GROWTH_END, GROWTH_START
from pricebars.plans.report import ANSWERS, report_summary, weekly_extremes
from pricebars.schemas import BAR_COLUMNS
from pricebars.sources.store import finish_store, merge_bars, open_store, overwrite_portfolios, read_store, rewrite_store, store_levels, write_store
from pricebars.sources.tables import read_bars, read_portfolios, read_responses
from pricebars.sources.workspace import new_work_dir, stage
from pricebars.streaming.responses import read_ingested

QUARANTINE_COLUMNS = ["response_id", "portfolio", "symbol", "status_code", "reject_reason", "received_at", "body"]


# ------------------------------------------------------------------ library


def downloaded_bars(classified: DataFrame, requests: DataFrame) -> DataFrame:
    """The bars that a refresh stores: those of each valid request's newest accepted response."""
    accepted = classified.where(F.col("reject_reason").isNull()).join(
        requests.select("portfolio", "symbol"), ["portfolio", "symbol"], "left_semi"
    )
    chosen = accepted.groupBy("portfolio", "symbol").agg(
        F.max(F.struct("received_at", "response_id"))["response_id"].alias("response_id")
    )
    fresh = decode(accepted.join(chosen.select("response_id"), "response_id", "left_semi"))
    return fresh.where(F.col("t").isNotNull()).select(*BAR_COLUMNS)


def refresh_portfolios(
    portfolios: DataFrame,
    responses: DataFrame,
    store_root: str,
    quarantine_root: str,
    requests_root: str | None = None,
) -> DataFrame:
    """Replace each refreshable portfolio's stored bars with its newest accepted download.

    Current portfolios with valid dates request their distinct symbol
    entries. Per request, the accepted response landed last (then the highest
    id) supplies the bars; elements without a time are dropped. A portfolio
    that gets at least one bar has all its stored rows replaced, stale symbols
    included; every other portfolio is left untouched. Rejected responses are
    written to ``quarantine_root`` with their reason, and every planned
    request with its date check to ``requests_root`` when given. Rerunning
    after a stop writes the same files again, so the store ends the same.
    Returns the names of the replaced portfolios.
    """
    finish_store(portfolios.sparkSession, store_root)
    planned = validate_requests(plan_requests(current_portfolios(portfolios)))
    if requests_root:
        planned.write.mode("overwrite").parquet(requests_root)
    requests = planned.where(F.col("reject_reason").isNull())
    # Bodies are parsed once and kept (spilling to disk) for both writes below;
    # blocks lost with an executor are recomputed from the responses.
    classified = classify(distinct_responses(responses)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode(
            "overwrite"
        ).parquet(quarantine_root)
        fresh = stage(downloaded_bars(classified, requests), "refreshed")
        overwrite_portfolios(fresh, store_root)
        return fresh.select("portfolio").distinct()
    finally:
        classified.unpersist()


def upsert(new_bars: DataFrame, store_root: str, spark: SparkSession) -> None:
    """Merge ``new_bars`` into the store, keeping the newest version of each bar.

    Only the years of portfolios receiving new rows are read, merged by the
    latest-landed rule and rewritten. Bars found only in the store stay; a rerun with the
    same rows, also after a stop at any point, changes nothing.
    """
    merge_bars(spark, new_bars, store_root, latest_bars)


def merge_ingested(spark: SparkSession, ingest_root: str, store_root: str) -> None:
    """Fold bars appended by the streaming ingest into the bar store.

    The appended rows keep every delivery; merging applies the newest-version
    rule per bar, so running it again, or over overlapping batches, changes
    nothing.
    """
    upsert(read_ingested(spark, ingest_root).select(*BAR_COLUMNS), store_root, spark)


def compact(spark: SparkSession, store_root: str) -> None:
    """Rewrite the store into fewer, larger files with identical rows.

    All rows are staged before any file is replaced, so a run after a stop
    finds every one of them.
    """
    rewrite_store(open_store(spark, store_root), store_root)


def _working_store(spark: SparkSession, tables_dir: str, job: str, bars: DataFrame | None = None) -> str:
    root, raw = new_work_dir(spark, job), read_bars(spark, tables_dir)
    write_store(raw if bars is None else bars, f"{root}/store", levels=store_levels(raw))
    return root


def refresh_changes(portfolios: DataFrame, responses: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars that a refresh of the stored ``bars`` would add, remove or reprice.

    Both sides are reduced to each bar's latest version by one aggregate, so
    no join of the two is needed. The store is only read.
    """
    requests = validate_requests(plan_requests(current_portfolios(portfolios))).where("reject_reason is null")
    fresh = stage(downloaded_bars(classify(distinct_responses(responses)), requests), "preview")
    stored = bars.join(fresh.select("portfolio").distinct(), "portfolio", "left_semi")
    version = F.struct("landed_at", "c")
    sides = [
        side.where("t is not null").select("portfolio", "symbol", "t", version.alias("version"), F.lit(new).alias("new"))
        for side, new in ((stored, False), (fresh, True))
    ]
    both = sides[0].unionByName(sides[1]).groupBy("portfolio", "symbol", "t").agg(
        F.max(F.when(~F.col("new"), F.col("version"))).alias("old"),
        F.max(F.when(F.col("new"), F.col("version"))).alias("new"),
    )
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old.c").eqNullSafe(F.col("new.c")), "repriced")
    )
    return both.select(
        "portfolio", "symbol", "t", change.alias("change"), F.col("old.c").alias("old_c"), F.col("new.c").alias("new_c")
    ).where("change is not null")


def answer_questions(
    spark: SparkSession, store_root: str, portfolio: str | None = None, dates: tuple[str, str] | None = None
) -> DataFrame:
    """The four answers from the store, one row per portfolio with bars.

    ``portfolio`` limits them to one portfolio, whose folder alone is read.
    ``dates`` (first and last day) limits the questions to these days, growth
    included.
    """
    bars = read_store(spark, store_root).where("t is not null")
    if portfolio is not None:
        bars = bars.where(F.col("portfolio") == portfolio)
    start, end = dates or (GROWTH_START, GROWTH_END)
    asked = filter_dates(bars, start, end) if dates else bars
    answers = report_summary(weekly_extremes(asked, start, end), start, end)
    return bars.select("portfolio").distinct().join(answers, "portfolio", "left").select(
        "portfolio", *[F.col(old).alias(new) for old, new in ANSWERS.items() if new != "symbols_valued"]
    )


def refresh_and_answer(
    portfolios: DataFrame,
    responses: DataFrame,
    store_root: str,
    reports_root: str,
    portfolio: str | None = None,
    dates: tuple[str, str] | None = None,
) -> DataFrame:
    """Refresh the store, then answer the four questions from it, one row per portfolio with bars.

    ``portfolio`` limits both steps to one portfolio, and ``dates`` the
    questions as in :func:`answer_questions`. Rejected responses and all requests, with their reasons, are written to
    ``quarantine`` and ``requests`` below ``reports_root``.
    """
    if portfolio is not None:
        portfolios, responses = (x.where(F.col("portfolio") == portfolio) for x in (portfolios, responses))
    refreshed = refresh_portfolios(
        portfolios, responses, store_root, f"{reports_root}/quarantine", f"{reports_root}/requests"
    )
    answers = answer_questions(portfolios.sparkSession, store_root, portfolio, dates)
    return answers.join(refreshed.withColumn("refreshed", F.lit(True)), "portfolio", "left").select(
        "portfolio", F.coalesce("refreshed", F.lit(False)).alias("refreshed"), *answers.columns[1:]
    )


# --------------------------------------------------------------- entry points


def refresh_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars that a refresh from the landed responses would add, remove or reprice."""
    return refresh_changes(
        read_portfolios(spark, tables_dir), read_responses(spark, tables_dir), read_bars(spark, tables_dir)
    )


def refresh_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a working copy of the store, then answer the four questions from it."""
    root = _working_store(spark, tables_dir, "refresh-report")
    return refresh_and_answer(
        read_portfolios(spark, tables_dir), read_responses(spark, tables_dir), f"{root}/store", root
    )


def export_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a working copy of the store from the landed responses; return the store."""
    root = _working_store(spark, tables_dir, "export")
    refresh_portfolios(
        read_portfolios(spark, tables_dir),
        read_responses(spark, tables_dir),
        f"{root}/store",
        f"{root}/quarantine",
        f"{root}/requests",
    )
    return read_store(spark, f"{root}/store")


def dedupe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store with one row per bar, the latest landed version; return it."""
    root = _working_store(spark, tables_dir, "dedupe", latest_bars(read_bars(spark, tables_dir)))
    return read_store(spark, f"{root}/store")


def upsert_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the bars of all accepted responses into a de-duplicated store; return it."""
    root = _working_store(spark, tables_dir, "upsert", latest_bars(read_bars(spark, tables_dir)))
    upsert(decode_bars(read_responses(spark, tables_dir)), f"{root}/store", spark)
    return read_store(spark, f"{root}/store")


def compact_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact a working copy of the store in place; return the store read back."""
    root = _working_store(spark, tables_dir, "compact")
    compact(spark, f"{root}/store")
    return read_store(spark, f"{root}/store")


# ------------------------------------------------------------------- DuckDB

_BAR_LIST = ", ".join(BAR_COLUMNS)
_WINNER_ORDER = (
    "landed_at DESC, c DESC NULLS LAST, o DESC NULLS LAST, h DESC NULLS LAST, l DESC NULLS LAST, "
    "v DESC NULLS LAST, vw DESC NULLS LAST, n DESC NULLS LAST"
)

DEDUPE_BARS_SQL = f"""
SELECT {_BAR_LIST} FROM bars WHERE t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY portfolio, symbol, t ORDER BY {_WINNER_ORDER}) = 1"""

COMPACT_STORE_SQL = f"SELECT {_BAR_LIST} FROM bars"

UPSERT_BARS_SQL = f"""
WITH decoded AS ({DECODE_BARS_SQL}),
merged AS (
    SELECT {_BAR_LIST} FROM bars WHERE t IS NOT NULL
    UNION ALL
    SELECT {_BAR_LIST} FROM decoded WHERE t IS NOT NULL
)
SELECT * FROM merged
QUALIFY row_number() OVER (PARTITION BY portfolio, symbol, t ORDER BY {_WINNER_ORDER}) = 1"""

EXPORT_PORTFOLIOS_SQL = f"""
WITH {CURRENT_SQL},
{SCREENED_SQL},
chosen AS (
    SELECT s.* FROM screened s
    JOIN validated v ON v.portfolio = s.portfolio AND v.symbol = s.symbol AND v.reject_reason IS NULL
    WHERE s.reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY s.portfolio, s.symbol ORDER BY s.received_at DESC, s.response_id DESC) = 1
),
elements AS (
    SELECT portfolio, symbol, received_at, unnest(CAST(json_extract(j, '$.results') AS JSON[])) AS e FROM chosen
),
fresh AS (
    SELECT portfolio, symbol,
           TRY_CAST(e ->> '$.t' AS BIGINT) AS t, TRY_CAST(e ->> '$.o' AS DOUBLE) AS o,
           TRY_CAST(e ->> '$.h' AS DOUBLE) AS h, TRY_CAST(e ->> '$.l' AS DOUBLE) AS l,
           TRY_CAST(e ->> '$.c' AS DOUBLE) AS c, TRY_CAST(e ->> '$.v' AS DOUBLE) AS v,
           TRY_CAST(e ->> '$.vw' AS DOUBLE) AS vw, TRY_CAST(e ->> '$.n' AS BIGINT) AS n,
           received_at AS landed_at
    FROM elements WHERE TRY_CAST(e ->> '$.t' AS BIGINT) IS NOT NULL
)
SELECT {_BAR_LIST} FROM bars WHERE portfolio NOT IN (SELECT portfolio FROM fresh)
UNION ALL
SELECT {_BAR_LIST} FROM fresh"""
