"""Merkle proofs against trees that are built whole."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pricebars.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    values = [row[0], row[3], row[2], row[4], row[1]]
    return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def tree(nodes):
    """All levels, from the leaves to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def path(levels, place):
    return [level[place >> k ^ 1] for k, level in enumerate(levels[:-1]) if place >> k ^ 1 < len(level)]


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, leaf(x))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([leaf(row) for row in groups[lang]]) for lang in langs}
    top = tree([trees[lang][-1][0] for lang in langs])
    return sorted(
        (str(row[0]), leaf(row), trees[lang][-1][0], top[-1][0], path(trees[lang], i) + path(top, k))
        for k, lang in enumerate(langs) for i, row in enumerate(groups[lang])
    )


@pytest.mark.parametrize("step", [1, 3, 8])
def test_proofs_match_whole_trees(spark, step):
    langs = ["en"] * 7 + ["fr", None, "é"]
    rows = [(i, f"text {i}", langs[i % 10], None, i, "t", "p") for i in range(333)] + [(900, None, "zz", "", None, "t", "p"), (901, "", "b", None, 1, "t", "p")]
    rows += [(5, "again", langs[5], "s", 3, "t", "p"), rows[6], (None, "no id", "en", "s", 3, "t", "p")]
    proven = manifest.document_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), step=step)
    found = sorted(
        (str(x["doc_id"]), x["leaf"].hex(), x["subroot"].hex(), x["root"].hex(), [x["siblings"][i : i + 32].hex() for i in range(0, len(x["siblings"]), 32)])
        for x in proven.collect()
    )
    assert found == expected(rows)


def test_changed_and_missing_documents_are_found(spark):
    rows = [(i, f"text {i}", "en" if i % 3 else None, "s", i, "t", "p") for i in range(40)] + [(7, "again", "en", "s", 1, "t", "p")]
    docs = spark.createDataFrame(rows, SCHEMA)
    proven = manifest.document_proofs(docs)
    assert manifest.verify_documents(docs, proven).where("not verified or folded_root is null").isEmpty()
    now = docs.where("doc_id != 12").withColumn("source", F.when(F.col("doc_id") == 20, None).otherwise(F.col("source")))
    found = {x["doc_id"]: (x["verified"], x["folded_root"] is None) for x in manifest.verify_documents(now, proven).collect()}
    assert {k: v for k, v in found.items() if v != (True, False)} == {12: (False, True), 20: (False, False)}


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "a", None, None, None, "t", "p")], SCHEMA)
    row = manifest.document_proofs(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["siblings"] == b""
    assert manifest.document_proofs(one.limit(0)).count() == 0
    assert manifest.verify_documents(one, manifest.document_proofs(one.limit(0))).count() == 0
