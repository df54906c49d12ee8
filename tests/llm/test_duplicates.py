"""Duplicate operators against brute force."""

import random

import numpy as np
import pytest

from pricebars.llm import cuckoo, minhash, vectors
from pricebars.llm.components import components


def smallest_reachable(nodes, linked):
    """Component of every node by repeated relabelling."""
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(5, 5), (12, 11), (200, 150)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = smallest_reachable({x for e in edges for x in e} - {5}, [e for e in edges if e[0] != e[1]])
    assert found == expected


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def edited():
    """Made-up texts: families of copies with more and more words replaced, and short ones."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["a", "b", "c", "d"], k=rng.randint(1, 6))) for _ in range(60)]
    for family in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([8, 40, 150]))]
        for _ in range(25):
            copy = list(words)
            for place in rng.sample(range(len(copy)), rng.randint(0, 1 + len(copy) // 30)):
                copy[place] = f"W{rng.randrange(10**6)}"
            texts.append(rng.choice([" ", "\n"]).join(copy))
    return texts


@pytest.mark.parametrize("block", [256, 8])
def test_near_duplicates_lose_no_link(spark, edited, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    sets = [shingles(text) for text in edited]
    linked = [
        (i, j)
        for i, x in enumerate(sets)
        for j, y in enumerate(sets[:i])
        if x and y and 100 * len(x & y) >= 75 * len(x | y)
    ]
    expected = smallest_reachable(range(len(sets)), linked)
    rows = minhash.near_duplicates(spark.createDataFrame(list(enumerate(edited)), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected
    assert all(row["n_shingles"] == len(sets[row["doc_id"]]) and row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_small_sets_are_compared_in_full():
    """Of sets with 3 and 4 shingles, those are taken whose fourth one hides another in the sketch."""
    import pyarrow as pa

    rng, tried = np.random.default_rng(2), 0
    while tried < 20:
        four = np.sort(rng.integers(0, 1 << 64, 4, np.uint64))
        sketches = [np.frombuffer(minhash.sketch(x), np.uint8) for x in (four, four[1:])]
        keys, bins = zip(*((x[: 4 * minhash.BANDS].view(np.uint32), x[4 * minhash.BANDS :]) for x in sketches))
        if np.count_nonzero(bins[0]) == 4 or not (keys[0] == keys[1]).any():
            continue
        tried += 1
        rows = {"band": [int((keys[0] == keys[1]).argmax())] * 2, "block": [0, 0], "late": [0, 0], "own": [0, 0]}
        rows |= {"doc_id": [1, 2], "component": [1, 2], "sketch": [x.tobytes() for x in sketches]}
        assert minhash._alike(pa.table(rows)).to_pylist() == [{"a": 1, "b": 2}]


@pytest.mark.parametrize("union", [4, 20, 100, 400, 5000])
def test_sketches_of_alike_sets_pass(union):
    rng, lost = np.random.default_rng(union), 0
    for _ in range(500):
        hashes = np.sort(rng.integers(0, 1 << 64, union, np.uint64))
        only = rng.permutation(union)[: union // 4]
        side = rng.random(len(only)) < 0.5
        x, y = (np.frombuffer(minhash.sketch(np.delete(hashes, only[k])), np.uint8)[4 * minhash.BANDS :] for k in (side, ~side))
        lost += np.count_nonzero((x == y) & (x > 0)) < minhash.least_shared(np.array([np.count_nonzero(x | y)]))[0]
    assert lost == 0


def test_copies_match_the_statement(spark, mid_dir):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{mid_dir}/documents.parquet'")
    expected = con.execute(cuckoo.DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, cuckoo.document_copies(spark, mid_dir).collect())) == sorted(expected)


def test_digest_index_grows_and_forgets():
    rng, index, live = random.Random(1), cuckoo.DigestIndex(buckets=2), {}
    digests = [rng.randbytes(32) for _ in range(3000)]
    digests += [x[:10] + rng.randbytes(22) for x in digests[:20]]  # same buckets and fingerprint, other content
    for number in range(12_000):
        digest = rng.choice(digests)
        if rng.random() < 0.3:
            assert index.delete(digest) == (live.pop(digest, None) is not None)
        else:
            assert index.insert(digest, number) == (digest not in live)
            first, n = live.get(digest, (number, 0))
            live[digest] = (first, n + 1)
    assert {row[0]: (row[1], row[2]) for row in index.rows.values()} == live


def test_index_updates(spark):
    rows = lambda pairs: spark.createDataFrame([(bytes([d]) * 32, i) for d, i in pairs], "digest binary, doc_id long")
    stored = cuckoo.update_index(rows([(1, 5), (1, 3), (2, 4)]))
    after = cuckoo.update_index(rows([(1, 9), (2, 1)]), stored, rows([(1, 0)]).select("digest"))
    assert sorted((row["digest"][0], row["keep_id"], row["group_size"]) for row in after.collect()) == [(1, 9, 1), (2, 1, 2)]


@pytest.mark.parametrize("cell, block", [(4096, 1024), (20, 16)])
def test_vector_links_lose_none(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vectors, "CELL", cell)
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 12))
    x = (centres[rng.integers(0, 30, 600)] + rng.normal(size=(600, 12)) * rng.uniform(0, 0.5, (600, 1))).astype(np.float32)
    label = rng.integers(0, 3, 600)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label == label[:, None]) & ~np.eye(600, dtype=bool)
    expected = smallest_reachable(range(600), np.argwhere(near).tolist())
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))]
    found = vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found} == {
        i: (int(near[i].sum()), expected[i]) for i in range(600)
    }
