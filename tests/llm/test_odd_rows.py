"""Every operator over nulls, empty and very long texts, repeated rows, clashing column names and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from pricebars.llm import cuckoo, language, minhash, packing, pieces, pseudolikelihood, rollups, toxicity, urls, vectors

FOLDER = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, lang string, source string, n long, key string, words string, component string, ids string"
WORDS = "the quick brown fox jumps over the lazy dog and runs away from it"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "  \n", WORDS, WORDS, WORDS.upper(), "x", "word " * 60_000, "y" * 100_000, "… ▁ 😀 Ω", "1 2 3"]
    rows = [(i, text, "en" if i % 3 else None, None, i, "k", None, "c", "i") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, WORDS, "en", None, 1, "k", None, "c", "i")], SCHEMA)


LABELS = "doc_id long, toxic int, text string"
OPERATORS = {
    "copies": lambda docs, labels: cuckoo.exact_duplicates(docs),
    "near": lambda docs, labels: minhash.near_duplicates(docs),
    "language": lambda docs, labels: language.identify(docs),
    "toxicity": lambda docs, labels: toxicity.score_toxicity(docs, labels),
    "scores": lambda docs, labels: pseudolikelihood.score_texts(docs),
    "packing": lambda docs, labels: packing.pack(docs, f"{FOLDER}/word_bpe_49k.json"),
    "tokens": lambda docs, labels: rollups.count_tokens(docs, f"{FOLDER}/byte_bpe_50k.tiktoken"),
    "pieces": lambda docs, labels: pieces.encode_pieces(docs, f"{FOLDER}/piece_bpe_32k.model"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_a_result(spark, docs, name):
    labels = spark.createDataFrame([(3, 1, "t"), (5, None, "t"), (9, 0, "t"), (None, 1, "t")], LABELS)
    found = [row["doc_id"] for row in OPERATORS[name](docs, labels).collect()]
    keyed = name in ("copies", "near")
    if name == "packing":
        assert set(found) == {*range(11), None}
    else:
        assert sorted(x for x in found if x is not None) == sorted([*range(11), 3])
        assert found.count(None) == (0 if keyed else 1)


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_give_no_rows(spark, name):
    nothing = spark.createDataFrame([], SCHEMA)
    assert OPERATORS[name](nothing, spark.createDataFrame([], LABELS)).count() == 0


def test_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int, id string, component string, copies string"
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0], [1.0, 0.0], [2.0, 0.0], [-0.0, 1.0], [0.0, 1.0]]
    rows = [(i, x, 1, "i", "c", "n") for i, x in enumerate(odd)] + [(20, [1.0, 0.0], None, "i", "c", "n"), (7, [1.0, 0.0], 1, "", "", "")]
    found = {row["vec_id"]: row for row in vectors.vector_links(spark.createDataFrame(rows, schema)).collect()}
    assert [found[i]["n_links"] for i in range(11)] == [0] * 7 + [2, 2, 1, 1]
    assert [found[i]["component_id"] for i in (6, 7, 8, 9, 10, 20)] == [6, 7, 7, 9, 9, 20]
    assert vectors.vector_links(spark.createDataFrame([], schema)).count() == 0


def test_pages(spark):
    schema = "page_id long, url string, html string, host string, words string"
    rows = [(1, None, None, "h", "w"), (2, "", "", "h", "w"), (3, "no scheme", "x", "h", "w"), (3, "a://B.Org", "x", "h", "w"), (None, "a://b/c", "x", "h", "w")]
    pages = spark.createDataFrame(rows, schema)
    texts = pages.select(F.col("html").alias("text"))
    found = urls.judge_urls(pages, texts).collect()
    assert sorted((row["page_id"] or 0, row["host"], row["path"]) for row in found) == [(0, "b", "/c"), (1, "", ""), (2, "", ""), (3, "", ""), (3, "b.org", "")]
    assert urls.judge_urls(pages.limit(0), texts).count() == 0
    assert urls.judge_urls(pages, texts.limit(0)).count() == 5
