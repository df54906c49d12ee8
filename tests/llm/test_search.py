"""Ranked search against scores of every document."""

import math
import random
import re
from collections import Counter

import pytest

from pricebars.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, term string, shard string"


def words(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x) for x in TERM.findall(text or "")]


def best(docs, query, top=10):
    """The rule applied to every document in turn."""
    bags = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    bags = [(doc_id, bag, sum(bag.values())) for doc_id, bag in bags if bag]
    n, total, scores = len(bags), sum(x[2] for x in bags), []
    df = Counter(term for _, bag, _ in bags for term in bag)
    for doc_id, bag, size in bags:
        m = 25 + 75 * size * n // total
        score = sum(
            math.floor(1000 * math.log((2 * n + 2) / (2 * df[x] + 1))) * (10**9 * bag[x] // (1000 * bag[x] + 8 * m))
            for x in words(query) if x in bag
        )
        if score > 0:
            scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
    return [(rank + 1, x[3], -x[0]) for rank, x in enumerate(sorted(scores)[:top])]


@pytest.fixture(scope="module")
def table():
    """Made-up texts with common and rare words, copies, odd characters and one very long document."""
    rng = random.Random(9)
    pool = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    texts = [" ".join(rng.choices(pool, k=rng.choice([1, 5, 30, 200]))) for _ in range(1500)]
    texts += texts[:40] + [None, "", "-- ;", "É é ß 日本 w1-W2_w3", "w1 " * 70_000, "W1"]
    return [(i * 7 % 5003, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("shard, together", [(4 << 20, 512), (9000, 7)])
def test_every_query_gets_the_best(spark, table, tmp_path, monkeypatch, shard, together):
    monkeypatch.setattr(search, "TOGETHER", together)
    rng = random.Random(3)
    queries = [(i, " ".join(rng.sample(table[i][1].split(), min(12, len(table[i][1].split()))))) for i in range(40)]
    queries += [(100, "w1"), (101, "w1 w1 w2"), (102, "É 日本"), (103, None), (104, "unknown"), (105, " W3-w9 "), (105, "w2"), (None, "w5")]
    docs = spark.createDataFrame([(*row, "x", "y") for row in table], SCHEMA).repartition(3)
    root = str(tmp_path / "index")
    search.write_index(docs, root, shard)
    found = {}
    for row in search.search(spark, root, spark.createDataFrame(queries, "item_id long, text string")).collect():
        found.setdefault(row["item_id"], []).append((row["rank"], row["doc_id"], row["score"]))
    for item_id in {x[0] for x in queries}:
        expected = [x for i, text in queries if i == item_id for x in best(table, text)]
        assert sorted(found.get(item_id, [])) == sorted(expected), item_id


def test_blocks_without_a_chance_stay_compressed(monkeypatch):
    """A rare word decides; the common word's blocks are read only where it can matter."""
    import numpy as np

    n = 40 * search.BLOCK
    sizes = np.full(n, 2)
    sizes[::500] = 3
    common, rare = np.uint64(5), np.uint64(9)
    hashes = np.concatenate([[common, rare, rare] if i % 500 == 0 else [common, np.uint64(100 + i)] for i in range(n)])
    _, lists = search._lists(0, np.arange(n), sizes, hashes, n, len(hashes))
    length_part = 25 + 75 * sizes * n // len(hashes)
    rows = {row["term"]: search._List(row, length_part) for row in lists.to_pylist()}
    read = []
    whole = search._List.read
    monkeypatch.setattr(search._List, "read", lambda self, blocks=None: read.append((self, blocks)) or whole(self, blocks))
    at, scores = search.best_documents([(1, rows[5]), (9000, rows[9])], n, 10)
    assert set(at) == set(range(0, n, 500)) and len(set(scores)) == 1
    assert [len(blocks) for found, blocks in read if found is rows[5]] == [11]


def test_odd_tables(spark, tmp_path):
    rows = spark.createDataFrame([(None, "a b", "", ""), (1, "a", "", ""), (1, "a", "", ""), (2, None, "", "")], SCHEMA)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    search.write_index(rows, str(tmp_path / "some"))
    found = search.search(spark, str(tmp_path / "some"), items).collect()
    assert sorted((row["rank"], row["doc_id"]) for row in found) == [(1, 1), (2, 1), (3, None)]
    assert search.search(spark, str(tmp_path / "some"), items.limit(0)).count() == 0
    search.write_index(rows.limit(0), str(tmp_path / "none"))
    assert search.search(spark, str(tmp_path / "none"), items).count() == 0
