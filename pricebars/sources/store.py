"""The bar store: Parquet files partitioned by portfolio and year.

``<root>/portfolio=<name>/year=<year>/part-*.parquet`` holds one portfolio's
bars of one year (UTC). Its files follow each other in order of symbol and
time. Writes replace whole year folders by dynamic partition overwrite, so new
bars of one day cost a rewrite of one year. Such a write only replaces folders
that it has rows for. A year that a refresh leaves without bars therefore gets
one row without a landing time, which readers skip.

To write or open a file costs as much as tens of thousands of bars. A store of
many portfolios with few bars a year therefore has no year level: it keeps each
portfolio's whole history in ``portfolio=<name>``. This is decided when the
store gets its first bars; later writes follow the folders that they find.

The commit of a write deletes a folder before it moves the new one in. A
rewrite of stored rows is therefore staged completely inside the store first,
under ``_rewrites``. If a job stops between the two steps, the next one finds
the staged rows and finishes.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from pricebars import schemas
from pricebars.functions.calendar import utc_date
from pricebars.operators.joins import broadcast_if_small
from pricebars.sources.workspace import stage

REWRITES = "_rewrites"
# Names of portfolios, or of their years, to broadcast at most.
TOUCHED_BROADCAST_ROWS = 100_000
FOLDERS = ["portfolio", "year"]
# A store with more year folders than this has them only if they hold this many bars on average.
YEAR_FOLDERS, BARS_A_YEAR = 1_000, 100_000
FILED_BARS = StructType([*schemas.BARS.fields]).add("year", IntegerType())


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """All bars of the store at ``root``, with the declared bar schema."""
    return _filed_bars(spark, root).select(*schemas.BAR_COLUMNS)


def _filed_bars(spark: SparkSession, root: str) -> DataFrame:
    """The store's bars with the year of their folder."""
    return named_portfolios(spark.read.schema(FILED_BARS).parquet(root)).where("landed_at is not null")


def _with_year(bars: DataFrame) -> DataFrame:
    return bars.select(*schemas.BAR_COLUMNS, F.year(utc_date(F.col("t"))).alias("year"))


def _filed(bars: DataFrame, levels: list[str]) -> DataFrame:
    return _with_year(bars) if levels == FOLDERS else bars.select(*schemas.BAR_COLUMNS)


def named_portfolios(rows: DataFrame) -> DataFrame:
    """Rows of a folder per portfolio. A folder name can't be empty: Spark reads an empty name back as null."""
    return rows.withColumn("portfolio", F.coalesce("portfolio", F.lit("")))


def store_levels(bars: DataFrame) -> list[str]:
    """The columns that name the folders of a new store of ``bars``."""
    years = _with_year(bars).groupBy(*FOLDERS).count()
    folders, mean = years.agg(F.count(F.lit(1)), F.avg("count")).first()
    return FOLDERS[:1] if folders > YEAR_FOLDERS and mean < BARS_A_YEAR else FOLDERS


def _found_levels(spark: SparkSession, root: str) -> list[str] | None:
    """The columns that name the folders of the store at ``root``; None if it has no bars yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for portfolio in files.listStatus(folder) if files.exists(folder) else []:
        if portfolio.getPath().getName().startswith("portfolio="):
            # A stopped write can leave an empty folder, which says nothing.
            for entry in files.listStatus(portfolio.getPath()):
                name = entry.getPath().getName()
                if name.startswith("year=") or name.endswith(".parquet"):
                    return FOLDERS if name.startswith("year=") else FOLDERS[:1]
    return None


def _layout(rows: DataFrame, folders: list[str], ranges: int | None = None) -> DataFrame:
    # Ranges write a folder from one task, or from neighbours if it is large,
    # and keep its files in order. Adaptive execution joins neighbouring ranges.
    order = [*folders, *[x for x in ("symbol", "t") if x in rows.columns]]
    return rows.repartitionByRange(*filter(None, [ranges]), *order).sortWithinPartitions(*order)


def write_store(bars: DataFrame, root: str, mode: str = "errorifexists", levels: list[str] | None = None) -> None:
    """Write ``bars`` as a new store at ``root`` (``mode`` as in DataFrameWriter).

    ``levels`` are those of :func:`store_levels`, if a cheaper form of the bars gives them.
    """
    levels = levels or store_levels(bars)
    _layout(_filed(bars, levels), levels).write.mode(mode).partitionBy(*levels).parquet(root)


def overwrite_years(bars: DataFrame, root: str) -> None:
    """Replace exactly the years of portfolios that ``bars`` has rows for; all others stay as they are.

    In a store without a year level these are whole portfolios.
    ``bars`` must not be read from ``root`` itself (see :func:`rewrite_store`).
    """
    levels = _found_levels(bars.sparkSession, root) or store_levels(bars)
    overwrite_folders(_filed(bars, levels), root, *levels)


def overwrite_portfolios(bars: DataFrame, root: str) -> None:
    """Replace exactly the portfolios present in ``bars``; others stay as they are.

    Symbols and years that a replaced portfolio no longer has disappear.
    ``bars`` must not be read from ``root`` itself.
    """
    spark, filed = bars.sparkSession, _with_year(bars)
    levels = _found_levels(spark, root) or store_levels(bars)
    if levels != FOLDERS:
        return overwrite_folders(_filed(bars, levels), root, *levels)
    names = broadcast_if_small(bars.select("portfolio").distinct(), TOUCHED_BROADCAST_ROWS)
    stored = named_portfolios(spark.read.schema(FILED_BARS).parquet(root)).select(*FOLDERS)
    stored = stored.join(names, "portfolio", "left_semi")
    emptied = stage(stored.subtract(filed.select(*FOLDERS)), "emptied")
    others = [F.lit(None).cast(x.dataType).alias(x.name) for x in FILED_BARS if x.name not in FOLDERS]
    overwrite_folders(filed.unionByName(emptied.select(*FOLDERS, *others)), root, *FOLDERS)


def overwrite_folders(rows: DataFrame, root: str, *folders: str, ranges: int | None = None) -> None:
    """Replace the folders that ``rows`` belong to: those of their portfolios, or of the columns ``folders``.

    ``ranges`` is the number of tasks that write them, if not left to adaptive execution.
    """
    levels = list(folders) or ["portfolio"]
    # Tables by portfolio alone have few rows each. Adaptive execution would leave all their files to one task.
    ranges = ranges if folders else rows.sparkSession.sparkContext.defaultParallelism
    writer = _layout(rows, levels, ranges).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*levels).parquet(root)


Writer = Callable[[DataFrame, str], None]


def rewrite(rows: DataFrame, root: str, write: Writer = overwrite_folders) -> None:
    """Replace the folders of ``rows``, which may be derived from ``root``, and survive a stop.

    Call :func:`finish_rewrites` before reading the rows that go into ``rows``.
    """
    spark, path = rows.sparkSession, f"{root}/{REWRITES}/{time.time_ns():020d}"
    rows.write.parquet(path)
    write(spark.read.schema(rows.schema).parquet(path), root)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)  # written above


def finish_rewrites(spark: SparkSession, root: str, schema: StructType, write: Writer = overwrite_folders) -> None:
    """Write the rows that an earlier, stopped rewrite had staged completely; mark them as applied."""
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    folder = new_path(f"{root}/{REWRITES}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    left = files.listStatus(folder) if files.exists(folder) else []
    for path in sorted(x.getPath().toString() for x in left):
        applied = new_path(f"{path}/_APPLIED")
        if files.exists(new_path(f"{path}/_SUCCESS")) and not files.exists(applied):
            write(spark.read.schema(schema).parquet(path), root)
            files.create(applied).close()


def finish_store(spark: SparkSession, root: str) -> None:
    """Finish a stopped rewrite of the store. Every job that writes bars does this first.

    Otherwise rows staged before the job would later replace what it wrote.
    """
    finish_rewrites(spark, root, schemas.BARS, overwrite_years)


def open_store(spark: SparkSession, root: str) -> DataFrame:
    """The store's bars for a job that will rewrite them, after finishing a stopped rewrite."""
    finish_store(spark, root)
    return read_store(spark, root)


def rewrite_store(bars: DataFrame, root: str) -> None:
    """Replace the years of portfolios that ``bars`` has rows for; ``bars`` may come from :func:`open_store`."""
    rewrite(bars.select(*schemas.BARS.fieldNames()), root, overwrite_years)


def merge_bars(spark: SparkSession, incoming: DataFrame, root: str, latest: Callable[[DataFrame], DataFrame]) -> None:
    """Add bars to the store; ``latest`` picks the version of each bar that stays.

    Only the years of portfolios that receive bars are read and rewritten.
    Their names are broadcast unless there are very many, which lets Spark skip
    all other folders.
    """
    incoming = incoming.where("t is not null").select(*schemas.BAR_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        finish_store(spark, root)
        levels = _found_levels(spark, root) or store_levels(incoming)
        touched = broadcast_if_small(_filed(incoming, levels).select(*levels).distinct(), TOUCHED_BROADCAST_ROWS)
        stored = _filed_bars(spark, root).join(touched, levels, "left_semi").select(*schemas.BAR_COLUMNS)
        rewrite_store(latest(stored.unionByName(incoming)), root)
    finally:
        incoming.unpersist()
