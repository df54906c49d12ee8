"""Portfolios that hold nearly the same symbols, and companies whose names differ only in spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.functions.text import clean_name, normalize_symbol
from pricebars.operators.overlap import candidate_pairs
from pricebars.operators.requests import current_portfolios
from pricebars.sources.tables import read_portfolios, read_universe
from pricebars.sources.workspace import stage

#: Percentage of all symbols of two portfolios that both must hold.
OVERLAP = 50
#: Letters of a name for each edit that another spelling may take, and the most edits.
LETTERS_PER_EDIT, EDITS = 5, 2


def overlapping_portfolios(portfolios: DataFrame) -> DataFrame:
    """Pairs of different symbol lists of which both hold at least half of all their symbols.

    ``portfolios`` needs portfolio and symbols. Case, order, surrounding spaces
    and repeats in a list don't matter, and lists without symbols are left out.
    Portfolios with equal lists are named by the first of them, and
    ``portfolios`` and ``other_portfolios`` count them; a list held by several
    also gives a row with itself. ``overlap`` is the shared part of all symbols.
    """
    symbols = F.array_sort(F.array_compact(F.array_distinct(F.transform("symbols", normalize_symbol))))
    lists = portfolios.select("portfolio", symbols.alias("elements")).where("size(elements) > 0")
    lists = lists.groupBy("elements").agg(F.min("portfolio").alias("id"), F.count("*").alias("portfolios"))
    lists = stage(lists, "symbol-lists")
    # Both hold at least half of all symbols, hence also at least half of each list.
    size = F.size("elements")
    pairs = candidate_pairs(lists, size - F.ceil(size * OVERLAP / 100).cast("int"))
    pairs = pairs.unionByName(lists.where("portfolios > 1").select(F.col("id").alias("a"), F.col("id").alias("b")))
    for side in "ab":
        pairs = pairs.join(lists.select(*[F.col(x).alias(f"{side}_{x}" if x != "id" else side) for x in lists.columns]), side)
    shared = F.size(F.array_intersect("a_elements", "b_elements"))
    return (
        pairs.withColumn("shared", shared)
        .withColumn("symbols", F.size("a_elements") + F.size("b_elements") - F.col("shared"))
        .where(F.col("shared") * 100 >= F.col("symbols") * OVERLAP)
        .select(
            F.col("a").alias("portfolio"),
            F.col("b").alias("other"),
            F.col("a_portfolios").alias("portfolios"),
            F.col("b_portfolios").alias("other_portfolios"),
            "shared",
            (F.col("shared") / F.col("symbols")).alias("overlap"),
        )
    )


def alike_names(universe: DataFrame) -> DataFrame:
    """Pairs of company names that differ by a few letters, each pair once, with one symbol of each.

    One inserted, removed or replaced letter is allowed for every five letters
    of the shorter name, and two at most. Names are compared without regard to
    case and surrounding spaces; those that are equal then are one name, with
    its first symbol. Names that are null or empty are left out.
    """
    key = F.lower(clean_name(F.col("company_name")))
    names = universe.select(key.alias("id"), normalize_symbol(F.col("symbol")).alias("symbol")).where("id != ''")
    names = names.groupBy("id").agg(F.min("symbol").alias("symbol"))
    # Two neighbouring letters at each place, the ends of the name included. One edit changes two of them at most.
    ends = F.concat(F.lit("\n"), "id", F.lit("\n"))
    places = F.sequence(F.lit(1), F.length("id") + 1)
    letters = F.array_distinct(F.transform(places, lambda i: F.substring(ends, i, F.lit(2))))
    edits = lambda name: F.least(F.lit(EDITS), F.floor(F.length(name) / LETTERS_PER_EDIT).cast("int"))
    names = stage(names.where(edits("id") > 0).withColumn("elements", letters), "company-names")
    pairs = candidate_pairs(names, 2 * edits("id"))
    allowed = F.least(edits("a"), edits("b"))
    pairs = pairs.where(F.abs(F.length("a") - F.length("b")) <= allowed).withColumn("edits", F.levenshtein("a", "b"))
    pairs = pairs.where(F.col("edits") <= allowed)
    for side in "ab":
        pairs = pairs.join(names.select(F.col("id").alias(side), F.col("symbol").alias(f"{side}_symbol")), side)
    return pairs.select(
        F.col("a").alias("name"), F.col("a_symbol").alias("symbol"), F.col("b").alias("other_name"), F.col("b_symbol").alias("other_symbol"), "edits"
    )


def portfolio_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current portfolios that hold nearly the same symbols, so that owning both spreads little."""
    return overlapping_portfolios(current_portfolios(read_portfolios(spark, tables_dir)))


def company_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names on the universe list that are likely to be one company in two spellings."""
    return alike_names(read_universe(spark, tables_dir))


PORTFOLIO_OVERLAP_SQL = r"""
WITH newest AS (
    SELECT DISTINCT portfolio, symbols FROM portfolios
    QUALIFY row_number() OVER (PARTITION BY portfolio ORDER BY defined_at DESC) = 1
),
entries AS (SELECT portfolio, upper(regexp_replace(unnest(symbols), '^\s+|\s+$', '', 'g')) AS symbol FROM newest),
lists AS (
    SELECT portfolio, list(DISTINCT symbol ORDER BY symbol) AS held
    FROM entries WHERE symbol != '' GROUP BY portfolio
),
named AS (SELECT held, min(portfolio) AS portfolio, count(*) AS portfolios FROM lists GROUP BY held),
pairs AS (
    SELECT a.portfolio, b.portfolio AS other, a.portfolios, b.portfolios AS other_portfolios,
           CAST(len(list_intersect(a.held, b.held)) AS INTEGER) AS shared, len(a.held) + len(b.held) AS total
    FROM named a JOIN named b ON a.portfolio < b.portfolio OR (a.portfolio = b.portfolio AND a.portfolios > 1)
)
SELECT portfolio, other, portfolios, other_portfolios, shared, shared / (total - shared) AS overlap
FROM pairs WHERE 2 * shared >= total - shared"""
