"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: each letter's vector, rotated by its place, multiplied
together. The sum of such vectors describes a text or, over many texts, a
language, and the cosine compares the two.

A text's vector is a sum, so its product with a language's vector is the sum
of its n-grams' products. Those are computed once, in a table. The vectors of
different n-grams are close to orthogonal, which gives the text's length.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.words import LETTER, character_kinds, characters, string_slices

#: Components of a vector, letters told apart, and the seed of the letters' vectors.
SIZE, LETTERS, SEED = 2048, 64, 7
NONE = "und"


@functools.cache
def letter_numbers() -> np.ndarray:
    """A number below ``LETTERS`` for each lower-case character; 0 if it is no letter. Only a to z are sure to differ."""
    codes = np.arange(len(character_kinds()))
    numbers = np.where(codes < 128, codes - 96, 27 + codes % (LETTERS - 27))
    return np.where(character_kinds() == LETTER, numbers, 0).clip(0).astype(np.int32)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The three-letter codes of all texts, 0 where no letter is in the middle, and where each text's begin."""
    codes, offsets = characters([x.lower() for x in texts])
    letters = letter_numbers()[codes]
    around = np.concatenate([[0], letters, [0]])
    return np.where(letters > 0, (around[:-2] * LETTERS + letters) * LETTERS + around[2:], 0), offsets


def gram_vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vectors of three-letter codes."""
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (LETTERS, SIZE))
    first, second, third = codes // LETTERS**2, codes // LETTERS % LETTERS, codes % LETTERS
    return np.roll(letters, 2, 1)[first] * np.roll(letters, 1, 1)[second] * letters[third]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, first = batch["lang"].to_pylist(), 0
        for texts in string_slices(batch["text"]):
            codes, offsets = grams(texts)
            for lang, a, b in zip(langs[first:], offsets[:-1], offsets[1:]):
                if lang not in found:
                    found[lang] = np.zeros(LETTERS**3, np.int64)
                found[lang] += 0 if a == b else np.bincount(codes[a:b], minlength=LETTERS**3)
            first += len(texts)
    for lang, counts in found.items():
        seen = np.flatnonzero(counts[1:]) + 1
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()), "gram": seen, "n": counts[seen]})


def learn_profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (text, lang) in order of name, and each n-gram's product with each language's vector.

    All texts with a language count. What reaches the driver is bounded by the
    number of languages and of n-grams.
    """
    counts = docs.where("lang is not null").select("text", "lang").mapInArrow(_counts, "lang string, gram long, n long")
    rows = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(rows["lang"].to_pylist()))
    found, place = np.unique(rows["gram"].to_numpy(), return_inverse=True)
    weights = np.zeros((len(langs), len(found)), np.float32)
    weights[[langs.index(x) for x in rows["lang"].to_pylist()], place] = rows["n"].to_numpy()
    profiles = np.zeros((len(langs), SIZE), np.float32)
    blocks = [slice(i, i + 4096) for i in range(0, len(found), 4096)]
    for part in blocks:
        profiles += weights[:, part] @ gram_vectors(found[part])
    profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
    if len(langs) > 1:  # what all languages share tells none of them from the others
        profiles -= profiles.mean(0)
        profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
    table = np.zeros((LETTERS**3, len(langs)), np.float32)
    for part in blocks:
        table[found[part]] = gram_vectors(found[part]) @ profiles.T
    return langs, table


def _identify(langs: list[str], shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            best, scores = [], []
            for texts in string_slices(batch["text"]):
                codes, offsets = grams(texts)
                for a, b in zip(offsets[:-1], offsets[1:]):
                    seen, n = np.unique(codes[a:b], return_counts=True)
                    seen, n = (seen[1:], n[1:]) if len(seen) and not seen[0] else (seen, n)
                    if not len(seen) or not langs:
                        best.append(NONE)
                        scores.append(0.0)
                        continue
                    cosines = n @ table[seen] / (np.sqrt(SIZE) * np.linalg.norm(n))
                    best.append(langs[int(cosines.argmax())])
                    scores.append(float(cosines.max().clip(0, 1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names[1:], "lang_pred", "score"],
            )

    return run


def identify(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Predict the language of every text.

    ``docs`` needs doc_id, text and lang; other columns are ignored.
    ``learn_from`` picks the rows to learn from, by default all. Returns
    doc_id, lang_pred and score, the cosine with that language from 0 to 1. A
    text that is null or has no letter gets ``und`` and 0, and so does every
    text when no row has a language. Equal cosines go to the first name.
    """
    langs, table = learn_profiles(docs if learn_from is None else docs.where(learn_from))
    shared = docs.sparkSession.sparkContext.broadcast(table)
    texts = docs.select("text", "doc_id")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_identify(langs, shared), f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the documents table, learned from three quarters of it.

    The rest, chosen by a checksum of doc_id, is marked ``held_out``, so that
    its predictions show the accuracy.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
