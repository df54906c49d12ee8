"""Known closes, the download schedule and price alerts. All hand-built rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pricebars import schemas
from pricebars.plans import history, schedule
from pricebars.streaming import jobs as streams
from pricebars.streaming.responses import read_price_alerts, read_response_stream, start_price_alerts
from tests.oracle import assert_same_rows
from tests.test_stops_and_folders import DAY


@pytest.mark.parametrize(
    "job, sql",
    [
        (history.prices_as_known, history.PRICES_AS_KNOWN_SQL),
        (schedule.download_schedule, schedule.DOWNLOAD_SCHEDULE_SQL),
        (streams.stream_price_alerts, streams.STREAM_PRICE_ALERTS_SQL),
    ],
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_statement(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, tables_dir), tables_dir, sql) > 0


def test_a_close_that_returns_is_known_again(spark):
    nan, day = float("nan"), lambda n: dt.datetime(2024, 1, n)
    landings = [(1, 5.0), (1, 4.0), (2, 5.0), (3, 6.0), (4, 5.0), (5, None), (6, None), (7, nan), (7, 9.0), (8, nan), (9, 7.0), (9, 7.0)]
    rows = [("p", "X", 1, None, None, None, c, None, None, None, day(n)) for n, c in landings]
    bars = spark.createDataFrame([*rows, ("p", "X", None, *rows[0][3:])], schemas.BARS)
    found = [(str(r["c"]), r["known_from"].day, r["known_until"] and r["known_until"].day) for r in history.known_closes(bars).orderBy("known_from").collect()]
    assert found == [("5.0", 1, 3), ("6.0", 3, 4), ("5.0", 4, 5), ("None", 5, 7), ("nan", 7, 9), ("7.0", 9, None)]
    known = lambda moment: [r["c"] for r in history.closes_known_at(bars, moment).collect()]
    assert (known("2023-12-31"), known("2024-01-03"), known("2030-01-01")) == ([], [6.0], [7.0])


def test_requests_share_calls(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [
        ("a", ["X", "Y", "X"], "2024-01-01", "2024-01-10"), ("b", ["X"], "2024-1-11", "2024-01-12"), ("c", ["X", " X"], "2024-01-05", "2024-01-06"),
        ("d", ["X"], "2024-01-14", "2024-01-14"), ("e", ["X"], "2024-01-13", "2024-01-01"), ("f", ["Y"], "2024-01-01", "2024-01-10"),
    ]
    portfolios = spark.createDataFrame([(*x, at) for x in rows], schemas.PORTFOLIOS)
    found = schedule.schedule_calls(portfolios).collect()
    assert sorted((r["symbol"], r["start_date"].day, r["end_date"].day, r["portfolios"]) for r in found) == [
        (" X", 5, 6, 1), ("X", 1, 12, 3), ("X", 14, 14, 1), ("Y", 1, 10, 2)
    ]
    assert sorted(r["start_second"] for r in found) == [0, 15, 30, 45]
    assert schedule.schedule_calls(portfolios.limit(0)).count() == 0


def response(number, portfolio, symbol, closes):
    body = json.dumps({"resultsCount": len(closes), "results": [{"t": day * DAY, "c": c} for day, c in closes]})
    return (number, portfolio, symbol, 200, body, dt.datetime(2025, 1, 1) + dt.timedelta(hours=number))


def test_alerts_follow_late_and_corrected_bars(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "alerts")

    def land(*rows):
        spark.createDataFrame(rows, schemas.RESPONSES).coalesce(1).write.mode("append").parquet(landing)
        start_price_alerts(spark, read_response_stream(spark, landing), root, f"{root}/state").awaitTermination()
        return sorted((r["portfolio"], r["symbol"], r["alert"], r["t"] // DAY, r["high_c"]) for r in read_price_alerts(spark, root).collect())

    fall = ("p", "X", "fall", 3, 10.0)
    assert land(response(1, "p", "X", [(1, 10.0), (3, 8.0), (4, 5.0), (9, 9.0)])) == [fall]
    assert land(response(2, "p", "Y", [(4, 1.0)]), response(3, "q", "Z", [(1, 1.0)])) == [fall, ("p", "Y", "silent", 4, None)]
    # An earlier bar arrives late and a higher one makes the first fall its own.
    assert land(response(4, "p", "X", [(2, 20.0)]), response(5, "p", "Y", [(5, 1.0)])) == [("p", "X", "fall", 3, 20.0)]
    # Corrected closes take the alert back.
    assert land(response(6, "p", "X", [(2, 10.0), (3, 9.0), (4, 9.0)])) == []
    assert read_price_alerts(spark, root).count() == 0


def test_alerts_of_many_portfolios_share_files(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "alerts")
    rows = [response(i, f"p{i}", "X", [(1, 10.0), (2, 5.0)]) for i in range(600)]
    spark.createDataFrame(rows, schemas.RESPONSES).write.parquet(landing)
    start_price_alerts(spark, read_response_stream(spark, landing), root, f"{root}/state").awaitTermination()
    assert {r["portfolio"] for r in read_price_alerts(spark, root).collect()} == {f"p{i}" for i in range(600)}
    for table in ("bars", "alerts"):
        assert len(list((tmp_path / "alerts" / table).glob("*=*/**/*.parquet"))) < 300
