"""Readers of the input tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebars import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table: one row per stored bar, repeats and corrections included."""
    return spark.read.schema(schemas.BARS).parquet(table_path(tables_dir, "bars"))


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed vendor responses, one row per delivery."""
    return spark.read.schema(schemas.RESPONSES).parquet(table_path(tables_dir, "responses"))


def read_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved portfolio definitions, one row per saved version."""
    return spark.read.schema(schemas.PORTFOLIOS).parquet(table_path(tables_dir, "portfolios"))


def read_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol universe with symbols kept as text (``0013``, ``NA``)."""
    return spark.read.schema(schemas.UNIVERSE).parquet(table_path(tables_dir, "universe"))


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """The symbol universe from a hand-kept CSV file with a header line.

    The schema is declared, so ``0700`` is not read as a number; only an empty
    field is null, so ``NA`` stays a symbol. A byte-order mark, CRLF line ends
    and quoted names holding commas or line breaks are accepted.
    """
    return (
        spark.read.schema(schemas.UNIVERSE)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .csv(path)
    )
