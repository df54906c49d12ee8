"""The symbol universe: loading it as text, cleaning it and checking coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.operators.universe import keyed_universe, normalize_universe, universe_duplicates
from pricebars.sources.tables import read_bars, read_universe

_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
_NAME = r"regexp_replace(regexp_replace(company_name, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g')"


def read_universe_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every universe row as stored; symbols stay text."""
    return read_universe(spark, tables_dir)


def normalize_universe_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trimmed, upper-cased symbol with its most common company name."""
    return normalize_universe(read_universe(spark, tables_dir))


def universe_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols listed more than once once case and surrounding spaces are ignored."""
    return universe_duplicates(read_universe(spark, tables_dir))


def universe_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalized universe symbol: portfolios storing it and its stored rows."""
    symbols = keyed_universe(read_universe(spark, tables_dir)).select(F.col("key").alias("symbol")).distinct()
    stored = (
        read_bars(spark, tables_dir)
        .groupBy("symbol", "portfolio")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("portfolios"), F.sum("rows").alias("rows"))
    )
    zero = F.lit(0).cast("long")
    return symbols.join(stored, "symbol", "left").select(
        "symbol",
        F.coalesce("portfolios", zero).alias("portfolios"),
        F.coalesce(F.col("rows").cast("long"), zero).alias("rows"),
    )


READ_UNIVERSE_SQL = "SELECT company_name, symbol FROM universe"

_KEYED = f"""
keyed AS (
    SELECT nullif(upper({_TRIM.format('symbol')}), '') AS key, {_NAME} AS name
    FROM universe WHERE symbol IS NOT NULL
)"""

NORMALIZE_UNIVERSE_SQL = f"""
WITH {_KEYED},
counts AS (SELECT key, name, count(*) AS n FROM keyed WHERE key IS NOT NULL AND name IS NOT NULL GROUP BY ALL),
top AS (SELECT key, name FROM counts QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, name) = 1)
SELECT k.key AS symbol, top.name AS company_name, count(*) AS rows
FROM keyed k LEFT JOIN top USING (key)
WHERE k.key IS NOT NULL GROUP BY k.key, top.name"""

UNIVERSE_DUPLICATES_SQL = f"""
WITH {_KEYED}
SELECT key AS symbol, count(*) AS rows, count(DISTINCT name) AS names
FROM keyed WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2"""

UNIVERSE_COVERAGE_SQL = f"""
WITH {_KEYED},
symbols AS (SELECT DISTINCT key AS symbol FROM keyed WHERE key IS NOT NULL)
SELECT s.symbol, count(DISTINCT b.portfolio) AS portfolios, count(b.symbol) AS rows
FROM symbols s LEFT JOIN bars b ON b.symbol = s.symbol GROUP BY s.symbol"""
