"""Store-writing jobs: their results, layout and rerun behaviour."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from pricebars.functions.calendar import utc_date
from pricebars.plans import store
from pricebars.schemas import BARS
from pricebars.sources.store import read_store, write_store
from tests.oracle import assert_same_rows

CASES = [
    (store.dedupe_bars, store.DEDUPE_BARS_SQL),
    (store.compact_store, store.COMPACT_STORE_SQL),
    (store.upsert_bars, store.UPSERT_BARS_SQL),
    (store.export_portfolios, store.EXPORT_PORTFOLIOS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_statement(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_dedupe_is_idempotent(spark, odd_dir, tmp_path):
    once = store.latest_bars(spark.read.schema(BARS).parquet(f"{odd_dir}/bars.parquet"))
    write_store(once, str(tmp_path / "s"))
    again = store.latest_bars(read_store(spark, str(tmp_path / "s")))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def _bars(spark, rows):
    return spark.createDataFrame(rows, BARS)


def test_refresh_spares_other_portfolios_and_drops_stale_symbols(spark, tmp_path):
    import datetime as dt

    landed = dt.datetime(2024, 1, 1)
    root = str(tmp_path / "store")
    old = [
        ("p1", "BRK.B", 1, None, None, None, 1.0, None, None, None, landed),
        ("p1", "0700", 1, None, None, None, 2.0, None, None, None, landed),
        ("p1", "OLD", 1, None, None, None, 3.0, None, None, None, landed),
        ("p10", "Z", 1, None, None, None, 4.0, None, None, None, landed),
        ("p10", "Z", 1, None, None, None, 4.0, None, None, None, landed),
        ("p1_x", "Y", 1, None, None, None, 5.0, None, None, None, landed),
    ]
    write_store(_bars(spark, old), root)
    portfolios = spark.createDataFrame(
        [("p1", ["BRK.B", "0700"], "2024-01-01", "2024-01-31", landed)],
        "portfolio string, symbols array<string>, start_date string, end_date string, defined_at timestamp",
    )
    # Made-up vendor replies for the test: two accepted bodies and a rate-limit page.
    body = '{"resultsCount":1,"results":[{"t":2,"c":7}]}'
    responses = spark.createDataFrame(
        [
            (1, "p1", "BRK.B", 200, body, landed),
            (2, "p1", "0700", 200, body, landed),
            (3, "p1", "0700", 429, "<html>", landed),
        ],
        "response_id bigint, portfolio string, symbol string, status_code int, body string, received_at timestamp",
    )
    for _ in range(2):
        store.refresh_portfolios(portfolios, responses, root, str(tmp_path / "q"), str(tmp_path / "r"))
        got = sorted((r.portfolio, r.symbol, r.t, r.c) for r in read_store(spark, root).collect())
        assert got == [
            ("p1", "0700", 2, 7.0),
            ("p1", "BRK.B", 2, 7.0),
            ("p10", "Z", 1, 4.0),
            ("p10", "Z", 1, 4.0),
            ("p1_x", "Y", 1, 5.0),
        ]
    quarantined = spark.read.parquet(str(tmp_path / "q")).select("response_id", "reject_reason").collect()
    assert [tuple(r) for r in quarantined] == [(3, "bad_status")]
    requests = spark.read.parquet(str(tmp_path / "r")).select("symbol", "reject_reason").collect()
    assert sorted(tuple(r) for r in requests) == [("0700", None), ("BRK.B", None)]


def test_compaction_writes_fewer_sorted_files(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    bars = spark.read.schema(BARS).parquet(f"{small_dir}/bars.parquet")
    filed = bars.withColumn("year", F.year(utc_date(F.col("t"))))
    filed.repartition(16).write.partitionBy("portfolio", "year").parquet(root)
    before = len(glob.glob(os.path.join(root, "*", "*", "*.parquet")))
    store.compact(spark, root)
    files = glob.glob(os.path.join(root, "*", "*", "*.parquet"))
    assert len(files) < before
    for path in files:
        rows = [(r.symbol, r.t if r.t is not None else -(2**63)) for r in spark.read.parquet(path).collect()]
        assert rows == sorted(rows, key=lambda x: (x[0], x[1]))
    assert read_store(spark, root).exceptAll(bars).count() == 0
    assert bars.exceptAll(read_store(spark, root)).count() == 0


def test_symbols_stay_text_through_the_store(spark, tmp_path):
    import datetime as dt

    rows = [("0013", "0700", 1, None, None, None, 1.0, None, None, None, dt.datetime(2024, 1, 1))]
    root = str(tmp_path / "store")
    write_store(_bars(spark, rows), root)
    got = read_store(spark, root).select("portfolio", "symbol").first()
    assert (got.portfolio, got.symbol) == ("0013", "0700")
    assert read_store(spark, root).schema["portfolio"].dataType.simpleString() == "string"


def test_refresh_without_bars_leaves_the_store_untouched(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    bars = spark.read.schema(BARS).parquet(f"{small_dir}/bars.parquet")
    write_store(bars, root)
    # Made-up responses for the test: every one is rejected, so nothing is refreshed.
    portfolios = spark.read.parquet(f"{small_dir}/portfolios.parquet")
    responses = spark.read.parquet(f"{small_dir}/responses.parquet").withColumn("status_code", F.lit(503))
    store.refresh_portfolios(portfolios, responses, root, str(tmp_path / "q"))
    after = read_store(spark, root)
    assert after.exceptAll(bars).count() == 0 and bars.exceptAll(after).count() == 0
