"""Structured Streaming jobs over landed vendor responses.

Responses arrive as Parquet files in a landing folder; each job reads them as
an unbounded stream, in any order and batch size, and keeps its output in
storage that survives restarts: a job resumes from its checkpoint folder
without losing or repeating work.

Two kinds of state are used:

* Appending and counting jobs must see each ``response_id`` once, so they
  keep a ``dropDuplicates`` state of the ids seen (ids only, no bodies), and
  write each micro-batch so that a replay replaces what it wrote.
* Merging jobs (first/last prices, weekly endpoints, store upsert) need no
  such state: a replayed or re-delivered response merges to the same
  result, because the latest-landed rule and the ``max`` aggregates are
  idempotent. Their aggregation state is one row per key.

No watermark drops anything: late responses still move earlier prices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricebars import schemas
from pricebars.functions.metrics import pct_change
from pricebars.operators.alerts import price_alerts
from pricebars.operators.calendar import with_periods
from pricebars.operators.dedupe import BAR_KEY, latest_bars
from pricebars.operators.endpoints import first_version, last_version
from pricebars.operators.joins import broadcast_if_small
from pricebars.operators.responses import classify, decode
from pricebars.sources.store import (
    TOUCHED_BROADCAST_ROWS,
    finish_rewrites,
    merge_bars,
    named_portfolios,
    overwrite_folders,
    rewrite,
    store_levels,
    write_store,
)
from pricebars.sources.workspace import stage

QUARANTINE_COLUMNS = ["response_id", "portfolio", "symbol", "status_code", "reject_reason", "received_at", "body"]
DECODED_COLUMNS = ["response_id", *schemas.BAR_COLUMNS]


def read_response_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Responses landing in ``folder``, which may be a pattern."""
    reader = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _timed_bars(stream: DataFrame) -> DataFrame:
    return decode(classify(stream)).where(F.col("t").isNotNull())


# ------------------------------------------------------------------ ingest

INGESTED = T.StructType([T.StructField("batch_id", T.LongType()), *schemas.BARS.fields, T.StructField("response_id", T.LongType())])


def _replace_batch(df: DataFrame, root: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(root)
    )


def start_ingest(
    stream: DataFrame, store_root: str, quarantine_root: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Append decoded bars of accepted responses to a store, rejected ones to quarantine.

    One query parses each body once and keeps one id-dedupe state. Each
    micro-batch writes its bars under ``batch_id=<id>/portfolio=<name>`` and
    its rejects under ``batch_id=<id>``; a replayed batch replaces exactly
    those partitions, so every response is stored once across restarts.
    """
    classified = classify(stream.dropDuplicates(["response_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tag = F.lit(batch_id).cast("long").alias("batch_id")
            overwrite_folders(decode(batch).select(tag, *DECODED_COLUMNS), store_root, "batch_id", "portfolio")
            rejected = batch.where(F.col("reject_reason").isNotNull()).select(tag, *QUARANTINE_COLUMNS)
            _replace_batch(rejected, quarantine_root, "batch_id")
        finally:
            batch.unpersist()

    return [
        _trigger(classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now).start()
    ]


def read_ingested(spark: SparkSession, store_root: str) -> DataFrame:
    """Bars appended by :func:`start_ingest`, as decoded rows (symbols kept as text)."""
    return named_portfolios(spark.read.schema(INGESTED).parquet(store_root)).select(*DECODED_COLUMNS)


# ------------------------------------------------------------------ counts


def start_reject_counts(
    stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a table of distinct responses per screening outcome current.

    The aggregate has one row per outcome, so each batch rewrites the whole
    small table; a replayed batch writes the same counts again.
    """
    counts = (
        classify(stream.dropDuplicates(["response_id"]))
        .select(F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("responses"))
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_root)

    return _trigger(
        counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint),
        available_now,
    ).start()


# --------------------------------------------------------- keyed merges


def _merge_updates(spark: SparkSession, table_root: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that replaces updated keys' rows in a portfolio-partitioned table."""

    def merge(batch: DataFrame, _batch_id: int) -> None:
        # The batch ends a stateful aggregation. Written once, it does not run again for each use.
        batch = stage(batch, "stream-merge")
        finish_rewrites(spark, table_root, batch.schema)
        touched = broadcast_if_small(batch.select("portfolio").distinct(), TOUCHED_BROADCAST_ROWS)
        old = named_portfolios(spark.read.schema(batch.schema).parquet(table_root)).join(touched, "portfolio", "left_semi")
        kept = old.join(batch.select(*keys), keys, "left_anti")
        rewrite(kept.select(*batch.columns).unionByName(batch), table_root)

    return merge


def _start_keyed(
    spark: SparkSession,
    aggregated: DataFrame,
    keys: list[str],
    table_root: str,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    spark.createDataFrame([], aggregated.schema).write.mode("ignore").partitionBy("portfolio").parquet(table_root)
    return _trigger(
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_merge_updates(spark, table_root, keys))
        .option("checkpointLocation", checkpoint),
        available_now,
    ).start()


def _ends_aggregate(bars: DataFrame, keys: list[str]) -> DataFrame:
    return bars.groupBy(*keys).agg(F.max(first_version()).alias("_first"), F.max(last_version()).alias("_last"))


def start_endpoint_prices(
    spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each series' first and last bar time and price current as responses stream in.

    Each batch emits only the series it changed; those rows replace the
    stored ones, and only the portfolios they belong to are rewritten.
    """
    ends = _ends_aggregate(_timed_bars(stream), ["portfolio", "symbol"]).select(
        "portfolio",
        "symbol",
        (-F.col("_first.neg_t")).alias("first_t"),
        F.col("_last.t").alias("last_t"),
        F.col("_first.p").alias("first_day_price"),
        F.col("_last.p").alias("last_day_price"),
    )
    return _start_keyed(spark, ends, ["portfolio", "symbol"], table_root, checkpoint, available_now)


def start_weekly_endpoints(
    spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep weekly first/last prices and change per series and ISO week current."""
    week = ["week_year", "week"]
    ends = _ends_aggregate(with_periods(_timed_bars(stream), week), ["portfolio", "symbol", *week])
    weekly = ends.select(
        "portfolio",
        "symbol",
        *week,
        F.col("_first.p").alias("first_day_price"),
        F.col("_last.p").alias("last_day_price"),
        pct_change(F.col("_first.p"), F.col("_last.p")).alias("percentage_change"),
    )
    return _start_keyed(spark, weekly, ["portfolio", "symbol", *week], table_root, checkpoint, available_now)


def start_upsert(
    spark: SparkSession,
    stream: DataFrame,
    store_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each batch of decoded bars into the store by the latest-landed rule.

    Only portfolios receiving bars are read and rewritten. Rejected
    responses of a batch go to ``quarantine_root/batch=<id>``, overwritten on
    replay, so the quarantine holds each batch once.
    """
    classified = classify(stream)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = batch.where(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS)
            rejected.write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")
            merge_bars(spark, decode(batch), store_root, latest_bars)
        finally:
            batch.unpersist()

    return _trigger(
        classified.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now
    ).start()


ALERTS = "portfolio string, symbol string, alert string, t long, c double, high_t long, high_c double"
#: Folders of the bars and alerts that an alert job keeps. Each holds many portfolios,
#: since a file of each would cost more to write than its few bars.
ALERT_PARTS = 128


def _with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.pmod(F.xxhash64("portfolio"), F.lit(ALERT_PARTS)).cast("int"))


def _replace_parts(rows: DataFrame, root: str) -> None:
    overwrite_folders(rows, root, "part", ranges=rows.sparkSession.sparkContext.defaultParallelism)


def start_price_alerts(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the alerts of all series current while responses arrive, in any order.

    A late or corrected bar can raise an alert in the past or take one back.
    So each batch merges its bars into bars of its own (``root/bars``), then
    finds the alerts again and replaces them (``root/alerts``). Both are kept
    in ``part=<n>`` folders by a hash of the portfolio, and only those that a
    batch has bars for are read and rewritten. A batch that is replayed after a
    stop gives the same bars and alerts, so none is lost or raised twice.
    """
    kept, bars_root = _with_part(spark.createDataFrame([], schemas.BARS)), f"{root}/bars"
    kept.write.mode("ignore").partitionBy("part").parquet(bars_root)
    _with_part(spark.createDataFrame([], ALERTS)).write.mode("ignore").partitionBy("part").parquet(f"{root}/alerts")

    def watch(batch: DataFrame, _batch_id: int) -> None:
        bars = decode(classify(batch)).select(*schemas.BAR_COLUMNS).where("t is not null")
        incoming = stage(_with_part(bars), "alerts")
        finish_rewrites(spark, bars_root, kept.schema, _replace_parts)
        touched = incoming.select("part").distinct()
        parts = F.col("part").isin([x["part"] for x in touched.collect()])
        stored = spark.read.schema(kept.schema).parquet(bars_root).where(parts)
        rewrite(latest_bars(stored.unionByName(incoming), ("part", *BAR_KEY)), bars_root, _replace_parts)
        found = _with_part(price_alerts(spark.read.schema(kept.schema).parquet(bars_root).where(parts)))
        # A part whose alerts are all gone needs a row to replace them with.
        _replace_parts(found.unionByName(touched, allowMissingColumns=True), f"{root}/alerts")

    return _trigger(
        stream.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint), available_now
    ).start()


def read_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The current alerts kept by :func:`start_price_alerts`."""
    rows = spark.read.schema(ALERTS).parquet(f"{root}/alerts").where("alert is not null")
    return rows.select(*[x.split()[0] for x in ALERTS.split(", ")])


def seed_store(bars: DataFrame, store_root: str) -> None:
    """Start a store from existing bars: timed rows, one latest version per bar."""
    write_store(latest_bars(bars), store_root, levels=store_levels(bars))
