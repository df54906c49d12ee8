"""Toxic documents by a chain of linear classifiers.

The first classifiers recognise kinds of abuse, the last one toxicity. The
kinds come from the labelled texts: words that hardly occur in others than
toxic ones, grouped by the texts that they share. Each classifier also sees the probabilities of those
before it. While a classifier learns, these come from models that did not see
the row, so that it learns how reliable they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.words import LETTER, SPACE, character_kinds, characters, mix, span_hashes, spans_from, string_slices
from pricebars.sources.workspace import stage

#: Number of kinds of abuse to tell apart.
KINDS = 3
CHAIN = [*(f"kind_{i + 1}" for i in range(KINDS)), "toxicity"]
#: Labelled rows to learn from, and parts for predictions on unseen rows.
SAMPLE, FOLDS = 10_000, 5
#: A feature counts if its toxic rows are so many standard deviations from their expected number, and if its
#: correlation with toxicity is so large. The second limit keeps their number from growing with the rows.
TELLING, CORRELATION = 6.0, 0.12
#: A word marks a kind of abuse by itself if at least so many toxic rows have it, and this share of its rows is toxic.
#: Copies of one toxic text would otherwise make marks of its harmless words.
MARKED, SURE = 20, 0.9
#: Lengths of the word beginnings that count as features too, for languages that join words.
BEGINNINGS = (4, 5, 6, 7)
#: Strength of the pull of all weights towards 0.
DECAY = 0.5


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Hashes of all words in lower case, then of their beginnings, with the text of each.

    Also the number of words of each text and of all.
    """
    codes, offsets = characters([x.lower() for x in texts])
    kinds = np.where(character_kinds()[codes] == LETTER, LETTER, SPACE)
    begins = kinds == LETTER
    begins[1:] &= kinds[:-1] == SPACE
    starts, ends = spans_from(begins, kinds)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    hashes, owners = [span_hashes(codes, starts, ends)], [owner]
    for size in BEGINNINGS:
        longer = ends - starts > size
        first = starts[longer]
        hashes.append(mix(span_hashes(codes, first, first + size) + np.uint64(size)))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners), np.bincount(owner, minlength=len(texts)), len(starts)


def feature_values(texts: list[str], wanted: np.ndarray) -> np.ndarray:
    """A row for each text: 1 for a wanted word that it has, and for a wanted beginning up to 1 by its share of words.

    ``wanted`` holds hashes in ascending order.
    """
    hashes, owner, sizes, words = text_features(texts)
    some = np.zeros(1 << 16, bool)
    some[wanted >> np.uint64(48)] = True
    near = np.flatnonzero(some[hashes >> np.uint64(48)])
    place = np.searchsorted(wanted, hashes[near])
    equal = wanted[np.minimum(place, len(wanted) - 1)] == hashes[near] if len(wanted) else place > 0
    near, cell = near[equal], owner[near[equal]] * len(wanted) + place[equal]
    cells = len(texts) * len(wanted)
    whole = np.bincount(cell[near < words], minlength=cells).reshape(len(texts), -1)
    begun = np.bincount(cell[near >= words], minlength=cells).reshape(len(texts), -1)
    return np.minimum(1, whole + np.sqrt(20 * begun / np.maximum(sizes, 1)[:, None]))


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, first = batch["toxic"].to_numpy() > 0, 0
        for texts in string_slices(batch["text"]):
            hashes, owner, *_ = text_features(texts)
            rows = np.unique(np.stack([hashes.view(np.int64), owner], 1), axis=0)
            seen, place = np.unique(rows[:, 0], return_inverse=True)
            n, inside = np.bincount(place), np.bincount(place, toxic[first + rows[:, 1]]).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"feature": seen, "n": n, "inside": inside})
            first += len(texts)


def _examples(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for texts in string_slices(batch["text"]):
                values += [x.tobytes() for x in feature_values(texts, wanted).astype(np.float32)]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(values, pa.binary())], ["toxic", "features"])

    return run


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on ``x`` with a constant as its last column, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, pull = np.zeros(x.shape[1]), np.full(x.shape[1], DECAY)
    pull[-1] = 1e-3
    for _ in range(12):
        p = predict(weights, x[:, :-1])
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(pull), x.T @ (p - y) + pull * weights)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def predict(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def least_strength(rows: int) -> float:
    """The :func:`strength` that a feature must have among so many rows."""
    return max(TELLING, CORRELATION * rows**0.5)


def strength(n, inside, rows: int, toxic: int):
    """How far ``inside`` toxic rows of the ``n`` with a feature are from their expected number, in standard deviations."""
    rate = toxic / max(rows, 1)
    return (inside - n * rate) / (np.maximum(n, 1) * max(rate * (1 - rate), 1e-9)) ** 0.5


def group_words(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The kind of abuse that each feature marks, -1 for none."""
    has = x > 0
    n, inside = has.sum(0), has[toxic].sum(0)
    marks = np.flatnonzero((inside >= MARKED) & (inside >= SURE * n))
    kinds = np.full(x.shape[1], -1)
    if not len(marks):
        return kinds
    rows = has[np.ix_(toxic, marks)].T / np.sqrt(inside[marks])[:, None]
    # The first centre is the most common word, each further one the word that shares the fewest texts with those before.
    centres = rows[[inside[marks].argmax()]]
    while len(centres) < KINDS:
        centres = np.vstack([centres, rows[(rows @ centres.T).max(1).argmin()]])
    for _ in range(20):
        kinds[marks] = (rows @ centres.T).argmax(1)
        sums = np.stack([rows[kinds[marks] == i].sum(0) for i in range(KINDS)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return kinds


def with_kinds(x: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The feature values, then for each kind of abuse whether the text has one of its words."""
    return np.hstack([x, *((x[:, kinds == i] > 0).any(1)[:, None] for i in range(KINDS))])


class Chain:
    """A classifier for each step of the chain, over the features in ``wanted``."""

    def __init__(self, wanted: np.ndarray, x: np.ndarray, toxic: np.ndarray):
        """``x`` has a row of features for each example, and ``toxic`` tells which are toxic."""
        self.wanted, self.kinds, self.steps = wanted, group_words(x, toxic), []
        part, has, telling = np.arange(len(x)) % FOLDS, x > 0, []
        for k in range(FOLDS):  # rows to predict must not take part in the choice of features either
            known = part != k
            apart = strength(has[known].sum(0), has[known & toxic].sum(0), known.sum(), (known & toxic).sum())
            telling.append(np.abs(apart) >= least_strength(known.sum()))
        marked, before = with_kinds(x, self.kinds), np.zeros((len(x), 0))
        for y in np.hstack([(marked[:, -KINDS:] > 0) & toxic[:, None], toxic[:, None]]).T:
            self.steps.append(fit(np.hstack([marked, before]), y))
            unseen = np.zeros(len(x))
            for k in range(FOLDS):
                some = np.hstack([with_kinds(x[:, telling[k]], self.kinds[telling[k]]), before])
                unseen[part == k] = predict(fit(some[part != k], y[part != k]), some[part == k])
            before = np.hstack([before, unseen[:, None]])

    def score(self, texts: list[str]) -> np.ndarray:
        """A probability for each text and step."""
        x = with_kinds(feature_values(texts, self.wanted), self.kinds)
        for weights in self.steps:
            x = np.hstack([x, predict(weights, x)[:, None]])
        return x[:, -len(self.steps) :]


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Chain | None:
    """Fit a chain to at most ``sample`` labelled documents, chosen by a hash of their doc_id; None without any."""
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = stage(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "toxicity")  # ``sample`` rows
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return None
    seen = rows.select("text", "toxic").mapInArrow(_seen, "feature long, n long, inside long")
    seen = seen.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("inside").alias("inside"))
    rate = toxic / n
    apart = F.abs(F.col("inside") - F.col("n") * rate) / F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
    best = seen.where(apart >= least_strength(n)).select("feature").toArrow()["feature"].to_numpy()
    wanted = np.unique(best.astype(np.int64).view(np.uint64))
    found = rows.repartition(8, "doc_id").sortWithinPartitions("doc_id").select("text", "toxic")
    found = found.mapInArrow(_examples(wanted), "toxic int, features binary").toArrow()
    x = np.frombuffer(b"".join(found["features"].to_pylist()), np.float32).reshape(len(found), len(wanted)).astype(float)
    return Chain(wanted, x, found["toxic"].to_numpy() > 0)


def _scores(chain: Chain) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.vstack([np.zeros((0, len(CHAIN))), *(chain.score(x) for x in string_slices(batch["text"]))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, scores.T)], ["doc_id", *CHAIN])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Probabilities of each kind of abuse and of toxicity for every document.

    ``docs`` needs doc_id (long) and text, ``labels`` doc_id and toxic (0 or
    1); other columns and null labels are ignored. Adds ``toxic``, true where
    any of them is 0.5 or more, since every kind is toxic. A null text is
    empty, a very long one counts whole, and repeated rows get equal results.
    With no labelled document, nothing is toxic.
    """
    chain = learn(docs, labels, sample)
    if chain is None:
        return docs.select("doc_id", *[F.lit(0.0).alias(x) for x in CHAIN], F.lit(False).alias("toxic"))
    schema = "doc_id long, " + ", ".join(f"{x} double" for x in CHAIN)
    found = docs.select("doc_id", "text").mapInArrow(_scores(chain), schema)
    return found.withColumn("toxic", F.greatest(*CHAIN) >= 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of the documents table, learned from the labels table."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{x}.parquet") for x in ("documents", "labels"))
    return score_toxicity(docs, labels)
