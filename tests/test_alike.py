"""Portfolios and company names that are nearly the same, against comparing every two of them."""

from __future__ import annotations

import itertools
import random

import pytest

from pricebars.plans import alike
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_overlap_matches_statement(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(alike.portfolio_overlap(spark, tables_dir), tables_dir, alike.PORTFOLIO_OVERLAP_SQL)


def test_every_overlap_is_found(spark):
    draw = random.Random(3)
    # Made-up portfolios; A is in most of them, so sharing it alone must not be enough.
    rows = [(f"p{i:03}", ["a ", *draw.sample("ABCDEFGH", draw.randint(0, 6)), None, ""]) for i in range(150)]
    rows += [("none", [None, " "]), ("null", None), ("empty", [])]
    held = {}
    for name, symbols in rows[:150]:
        held.setdefault(frozenset(x.strip().upper() for x in symbols if x), []).append(name)
    want = set()
    for (x, a), (y, b) in itertools.combinations_with_replacement(held.items(), 2):
        if 2 * len(x & y) >= len(x | y) and (a is not b or len(a) > 1):
            (first, n), (last, m) = sorted([(min(a), len(a)), (min(b), len(b))])
            want.add((first, last, n, m, len(x & y), len(x & y) / len(x | y)))
    found = [tuple(r) for r in alike.overlapping_portfolios(spark.createDataFrame(rows, "portfolio string, symbols array<string>")).collect()]
    assert len(found) == len(want) and set(found) == want


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_similar_name_is_found(spark):
    draw = random.Random(5)
    names = {"aaaaaaaaaa", "aaaaaaaaab", "baaaaaaaac", "abcd", "abce", "日本電気株式会社", "日本電機株式会社"}
    for _ in range(60):  # made-up names, most with a misspelt copy
        name = "".join(draw.choices("abcñ ", k=draw.randint(4, 14))).strip()
        place = draw.randrange(len(name) + 1)
        names |= {name, (name[:place] + draw.choice("xñ") + name[place + draw.randint(0, 2) :]).strip()}
    names.discard("")
    allowed = lambda x: min(alike.EDITS, len(x) // alike.LETTERS_PER_EDIT)
    want = {
        (a, b, edits(a, b)) for a, b in itertools.combinations(sorted(names), 2) if edits(a, b) <= min(allowed(a), allowed(b))
    }
    rows = [(f" {x.upper()} ", "s1") for x in names] + [(x, " s0") for x in names] + [(None, "X"), (" ", "Y")]
    found = alike.alike_names(spark.createDataFrame(rows, "company_name string, symbol string")).collect()
    assert len(want) > 30 and {(r["name"], r["other_name"], r["edits"]) for r in found} == want and len(found) == len(want)
    assert {(r["symbol"], r["other_symbol"]) for r in found} == {("S0", "S0")}


def test_empty_tables_give_no_pairs(spark):
    assert alike.alike_names(spark.createDataFrame([], "company_name string, symbol string")).isEmpty()
    assert alike.overlapping_portfolios(spark.createDataFrame([], "portfolio string, symbols array<string>")).isEmpty()
