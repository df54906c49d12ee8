"""Streaming jobs: final results equal the batch statements, across restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricebars.streaming import jobs
from pricebars.streaming.responses import (
    read_ingested,
    read_response_stream,
    seed_store,
    start_endpoint_prices,
    start_ingest,
    start_reject_counts,
    start_upsert,
)
from pricebars.sources.store import read_store
from pricebars.sources.tables import read_bars
from tests.oracle import assert_same_rows

CASES = [
    (jobs.stream_ingest_responses, jobs.STREAM_INGEST_RESPONSES_SQL),
    (jobs.stream_reject_counts, jobs.STREAM_REJECT_COUNTS_SQL),
    (jobs.stream_endpoint_prices, jobs.STREAM_ENDPOINT_PRICES_SQL),
    (jobs.stream_weekly_endpoints, jobs.STREAM_WEEKLY_ENDPOINTS_SQL),
    (jobs.stream_upsert_bars, jobs.STREAM_UPSERT_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_batch_statement(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _land(tables_dir: str, landing: str, parts: int) -> list[str]:
    """Split the responses table into files in reverse time order, re-delivering some rows."""
    table = pq.read_table(f"{tables_dir}/responses.parquet").sort_by([("received_at", "descending")])
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        if i > 0:
            chunk = pa.concat_tables([chunk, table.slice(0, min(3, n))])
        path = os.path.join(landing, f"part-{i}.parquet")
        files.append(path)
        pq.write_table(chunk, path)
    return files


def test_restarts_neither_lose_nor_repeat(spark, odd_dir, tmp_path):
    src = str(tmp_path / "all")
    os.makedirs(src)
    files = _land(odd_dir, src, 4)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    state = str(tmp_path / "state")
    out = {name: str(tmp_path / name) for name in ("store", "quarantine", "counts", "ends", "upsert", "uq")}
    seed_store(read_bars(spark, odd_dir), out["upsert"])

    def run():
        stream = read_response_stream(spark, landing, max_files_per_trigger=1)
        queries = [
            *start_ingest(stream, out["store"], out["quarantine"], f"{state}/ingest"),
            start_reject_counts(stream, out["counts"], f"{state}/counts"),
            start_endpoint_prices(spark, stream, out["ends"], f"{state}/ends"),
            start_upsert(spark, stream, out["upsert"], out["uq"], f"{state}/upsert"),
        ]
        for q in queries:
            q.awaitTermination()

    for i, path in enumerate(files):
        os.link(path, os.path.join(landing, os.path.basename(path)))
        if i % 2 == 1:
            run()
    run()
    run()

    assert_same_rows(read_ingested(spark, out["store"]), odd_dir, jobs.STREAM_INGEST_RESPONSES_SQL)
    assert_same_rows(spark.read.parquet(out["counts"]).select("outcome", "responses"), odd_dir, jobs.STREAM_REJECT_COUNTS_SQL)
    assert_same_rows(
        spark.read.parquet(out["ends"]).select(
            "portfolio", "symbol", "first_t", "last_t", "first_day_price", "last_day_price"
        ),
        odd_dir,
        jobs.STREAM_ENDPOINT_PRICES_SQL,
    )
    assert_same_rows(read_store(spark, out["upsert"]), odd_dir, jobs.STREAM_UPSERT_BARS_SQL)


def test_ingested_bars_merge_into_the_store(spark, odd_dir, tmp_path):
    from pricebars.plans.store import merge_ingested

    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(odd_dir, landing, 3)
    ingest = str(tmp_path / "ingest")
    for q in start_ingest(read_response_stream(spark, landing), ingest, str(tmp_path / "q"), str(tmp_path / "state")):
        q.awaitTermination()
    root = str(tmp_path / "store")
    seed_store(read_bars(spark, odd_dir), root)
    merge_ingested(spark, ingest, root)
    merge_ingested(spark, ingest, root)
    assert_same_rows(read_store(spark, root), odd_dir, jobs.STREAM_UPSERT_BARS_SQL)
