"""Language-model scores from a network that sees both sides of every token.

A network predicts a token from its neighbours on the left and right. A
document's score is the sum of the log-probabilities of all its tokens, each
predicted from the others around it (its pseudo-log-likelihood).

The vocabulary grows with the corpus: every token that is frequent enough to
learn from has an entry. Rarer ones share entries by kind and length, and
each gets its own part of the entry's probability from its count in the corpus,
so no two tokens are taken for the same. The entries are the leaves of Huffman
trees. The network chooses a tree, then a side at each fork, so that a token
costs few steps however large the vocabulary is. Tasks train on parts of the
corpus, and the mean of what they learned is the network.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.words import LETTER, character_kinds, characters, kind_spans, span_hashes, string_slices
from pricebars.sources.workspace import stage

#: Occurrences, and share of all tokens, from which a token has an entry of its own.
LEAST, SHARE = 5, 1e-7
#: Kinds of rarer tokens, by kind and length.
GROUPS = 16
#: The entry that stands for what lies outside a text.
EDGE = 0
#: Where the neighbours stand that predict a token.
NEAR = np.array([-2, -1, 1, 2])
#: Numbers for a neighbour and in the hidden layer, tokens of a training step and its size.
WIDTH, STEP, RATE = 16, 4096, 0.2
INPUTS = len(NEAR) * WIDTH
#: Huffman trees of entries. The network chooses one of them at once, then a side at each fork.
TREES = 64
#: Tokens that one task learns from, so that the network depends on the corpus and not on the cluster.
PART = 8_000_000
#: Distinct tokens that a task counts before it passes them on.
HELD = 1 << 21


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash and a group for each token in lower case, and where each text's begin."""
    codes, offsets = characters([x.lower() for x in texts])
    kinds = character_kinds()[codes]
    starts, ends = kind_spans(kinds)
    length = np.minimum(ends - starts, GROUPS - 4)
    group = np.where(kinds[starts] == LETTER, length - 1, GROUPS - 5 + kinds[starts].astype(np.int64))
    return span_hashes(codes, starts, ends), group, np.searchsorted(starts, offsets)


def _sums(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, first, place = np.unique(np.concatenate([x[0] for x in parts]), return_index=True, return_inverse=True)
    n = np.bincount(place, np.concatenate([x[2] for x in parts]), len(keys)).astype(np.int64)
    return keys, np.concatenate([x[1] for x in parts])[first], n


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out(keys: np.ndarray, group: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"token": keys.view(np.int64), "kind": group, "n": n})

    parts, held = [], 0
    for batch in batches:
        for texts in string_slices(batch["text"]):
            hashes, group, _ = tokens(texts)
            keys, first, n = np.unique(hashes, return_index=True, return_counts=True)
            parts.append((keys, group[first], n))
            held += len(keys)
            if held > HELD:
                parts = [_sums(parts)]
                held = len(parts[0][0])
                if held > HELD // 2:
                    yield out(*parts[0])
                    parts, held = [], 0
    if parts:
        yield out(*_sums(parts))


class Vocabulary(NamedTuple):
    """Entries in this order: the edge, the common tokens by ascending hash, and the groups that have tokens."""

    common: np.ndarray
    #: The entry of each group and the logarithm of its tokens' number.
    group_entry: np.ndarray
    group_size: np.ndarray
    #: For each entry but the edge, then for each fork: the fork above it and its side there.
    above: np.ndarray
    side: np.ndarray
    #: For each entry but the edge: its tree and the forks between it and the root.
    tree: np.ndarray
    depth: np.ndarray


def vocabulary(common: np.ndarray, counts: np.ndarray, groups: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary of tokens with their counts and of groups with theirs.

    Also returns the log-odds of each fork's sides, then the logarithm of each tree's share.
    """
    order = np.argsort(common)
    some = np.flatnonzero(groups)
    group_entry = np.zeros(GROUPS, np.int64)
    group_entry[some] = 1 + len(common) + np.arange(len(some))
    sizes = np.concatenate([counts[order], groups[some]]).astype(np.float64)
    n, forks = len(sizes), max(len(sizes) - TREES, 0)
    above, side, odds = np.full(n + forks, -1), np.ones(n + forks, np.float32), np.zeros(forks)
    by_size = np.argsort(sizes, kind="stable").tolist()
    weights, leaf, fork = sizes.tolist(), 0, n
    for new in range(n, n + forks):  # join the two smallest
        pair = []
        for _ in range(2):
            if fork == new or (leaf < n and weights[by_size[leaf]] <= weights[fork]):
                pair.append(by_size[leaf])
                leaf += 1
            else:
                pair.append(fork)
                fork += 1
        above[pair], side[pair[0]] = new - n, -1
        weights.append(weights[pair[0]] + weights[pair[1]])
        odds[new - n] = np.log(weights[pair[1]] / weights[pair[0]])
    roots = np.flatnonzero(above < 0)
    depth, at = np.zeros(n, np.int64), np.arange(n)
    while (inner := above[at] >= 0).any():
        depth += inner
        at = np.where(inner, above[at] + n, at)
    shares = np.log(np.array(weights)[roots] / max(sizes.sum(), 1))
    known = Vocabulary(
        common[order], group_entry, np.log(np.maximum(groups, 1)), above, side, np.searchsorted(roots, at), depth
    )
    return known, np.concatenate([odds, shares])


def entries(texts: list[str], known: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The entry of every token, with edges around each text; then each token's hash and group, and where each text's begin."""
    hashes, group, at = tokens(texts)
    found = known.group_entry[group]
    if len(known.common):
        place = np.minimum(np.searchsorted(known.common, hashes), len(known.common) - 1)
        found = np.where(known.common[place] == hashes, 1 + place, found)
    return np.insert(found, np.repeat(at, NEAR.max()), EDGE), hashes, group, at


def first_weights(known: Vocabulary, odds: np.ndarray) -> np.ndarray:
    """A network that gives each entry its share of the corpus.

    It has a row for each entry as a neighbour, for each input of the hidden
    layer and its bias, for each fork and for each tree. The last number of a
    fork or tree is its bias.
    """
    top = 1 + len(known.depth) + INPUTS
    rows = np.zeros((top + 1 + len(odds), WIDTH + 1), np.float32)
    rows[:top, :WIDTH] = np.random.default_rng(11).standard_normal((top, WIDTH), np.float32) / np.sqrt(WIDTH)
    rows[top + 1 :, WIDTH] = odds
    return rows


class _Step:
    """The network's answers for up to STEP tokens, which it puts in descending order of depth.

    ``begin`` is where the text around them starts, which ``near`` holds, and ``place`` is where
    each token stands there. Neighbours lie side by side, so each is looked up once for all.
    """

    def __init__(self, entry: np.ndarray, at: np.ndarray, known: Vocabulary, weights: np.ndarray):
        leaf = entry[at] - 1
        depth = known.depth[leaf]
        self.order = np.argsort(-depth, kind="stable")
        at, leaf = at[self.order], leaf[self.order]
        self.first = 1 + len(known.depth)
        begin, end = at.min(), at.max() + 1
        self.place, self.size = at - begin, end - begin
        self.near = entry[begin + NEAR[0] : end + NEAR[-1]]
        self.x = weights.take(self.near, 0)[:, :WIDTH].copy()
        self.inner = weights[self.first : self.first + INPUTS, :WIDTH].reshape(len(NEAR), WIDTH, WIDTH)
        hidden = sum(self.x[a : a + self.size] @ inner for a, inner in zip(NEAR - NEAR[0], self.inner))
        self.hidden = np.tanh(hidden.take(self.place, 0) + weights[self.first + INPUTS, :WIDTH])

        self.trees = len(weights) - min(len(known.depth), TREES)
        self.tree = known.tree[leaf]
        scores = weights[self.trees :, :WIDTH] @ self.hidden.T
        scores += weights[self.trees :, WIDTH:]
        scores -= scores.max(0)
        own = scores[self.tree, np.arange(len(at))]
        self.shares = np.exp(scores, out=scores)
        self.sums = self.shares.sum(0)
        self.log_p = own.astype(np.float64) - np.log(self.sums)

        # Forks on the way from each token to its root, level by level.
        self.levels = (len(at) - np.cumsum(np.bincount(depth)))[:-1].tolist()
        self.fork, sides, node = [np.zeros(0, np.int64)], [np.zeros(0, np.float32)], leaf
        for size in self.levels:
            node = node[:size]
            self.fork.append(known.above.take(node))
            sides.append(known.side.take(node))
            node = self.fork[-1] + len(known.depth)
        self.side = np.concatenate(sides)
        self.fork = np.concatenate(self.fork) + self.first + INPUTS + 1
        self.forks = weights.take(self.fork, 0)
        seen = self.at_forks(self.hidden)
        self.score = self.side * (np.einsum("ij,ij->i", seen, self.forks[:, :WIDTH]) + self.forks[:, WIDTH])
        self.small = np.exp(-np.abs(self.score))
        self.add_levels(self.log_p, np.minimum(self.score, 0) - np.log1p(self.small))

    def at_forks(self, values: np.ndarray) -> np.ndarray:
        """Each token's value, repeated for its forks."""
        return np.concatenate([values[:0], *[values[:size] for size in self.levels]])

    def add_levels(self, sums: np.ndarray, values: np.ndarray) -> None:
        """Add the values of each token's forks to its row of ``sums``."""
        begin = 0
        for size in self.levels:
            sums[:size] += values[begin : begin + size]
            begin += size


def log_probabilities(entry: np.ndarray, known: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """The log-probability of every entry but the edges, given its neighbours."""
    inside = np.flatnonzero(entry != EDGE)
    out = np.zeros(len(inside))
    for a in range(0, len(inside), STEP):
        step = _Step(entry, inside[a : a + STEP], known, weights)
        out[a + step.order] = step.log_p
    return out


def learn(entry: np.ndarray, known: Vocabulary, weights: np.ndarray, squares: np.ndarray, uses: np.ndarray) -> None:
    """Train ``weights`` on every token in place. Steps shrink with ``squares``; ``uses`` counts each row's uses."""
    inside = np.flatnonzero(entry != EDGE)
    place = np.zeros(len(weights), np.int64)
    for a in range(0, len(inside), STEP):
        step = _Step(entry, inside[a : a + STEP], known, weights)
        n = len(step.tree)
        missed = np.divide(step.shares, -step.sums, out=step.shares)
        missed[step.tree, np.arange(n)] += 1
        error = step.side * np.where(step.score > 0, step.small, 1) / (1 + step.small)
        back = missed.T @ weights[step.trees :, :WIDTH]
        step.add_levels(back, error[:, None] * step.forks[:, :WIDTH])
        back *= 1 - step.hidden**2

        # Rows that few tokens use, then those that all use.
        near, backs = len(step.near), np.zeros((step.size, WIDTH), np.float32)
        backs[step.place] = back
        slopes = np.zeros((near, WIDTH), np.float32)
        dense = np.zeros((INPUTS + 1 + len(weights) - step.trees, WIDTH + 1), np.float32)
        for k, (first, inner) in enumerate(zip(NEAR - NEAR[0], step.inner)):
            slopes[first : first + step.size] += backs @ inner.T
            dense[k * WIDTH : (k + 1) * WIDTH, :WIDTH] = step.x[first : first + step.size].T @ backs
        rows = np.concatenate([step.near, step.fork])
        place[rows] = turn = np.arange(len(rows))
        used = np.sort(rows[place.take(rows) == turn])  # each once
        place[used] = turn[: len(used)]
        rows = place.take(rows)
        slope = np.zeros((len(used), WIDTH + 1), np.float32)
        values, hidden, token = np.empty(len(rows)), step.hidden.T.copy(), step.at_forks(np.arange(n))
        for k in range(WIDTH):
            values[:near] = slopes[:, k]
            np.multiply(hidden[k].take(token), error, out=values[near:])
            slope[:, k] = np.bincount(rows, values, len(used))
        slope[:, WIDTH] = np.bincount(rows[near:], error, len(used))
        dense[INPUTS, :WIDTH] = back.sum(0)
        dense[INPUTS + 1 :, :WIDTH], dense[INPUTS + 1 :, WIDTH] = missed @ step.hidden, missed.sum(1)
        shared = np.concatenate([step.first + np.arange(INPUTS + 1), np.arange(step.trees, len(weights))])

        uses[used] += np.bincount(rows, minlength=len(used))
        uses[shared] += n
        used, slope = np.concatenate([used, shared]), np.concatenate([slope, dense])
        sums = squares.take(used, 0)
        sums += slope * slope
        squares[used] = sums
        slope *= RATE
        slope /= np.sqrt(sums, out=sums)
        slope += weights.take(used, 0)
        weights[used] = slope


def _train(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        weights, squares, uses = start.copy(), np.ones_like(start), np.zeros(len(start), np.int64)
        for batch in batches:
            for texts in string_slices(batch["text"]):
                learn(entries(texts, known)[0], known, weights, squares, uses)
        used = np.flatnonzero(uses)
        for a in range(0, len(used), 1 << 14):
            rows = used[a : a + (1 << 14)]
            change = {f"w{k}": weights[rows, k] - start[rows, k] for k in range(WIDTH + 1)}
            yield pa.RecordBatch.from_pydict({"row": rows, "uses": uses[rows], **change})

    return run


def _score(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        for batch in batches:
            first = 0
            for texts in string_slices(batch["text"]):
                entry, hashes, group, at = entries(texts, known)
                value = log_probabilities(entry, known, weights)
                rare = entry[entry != EDGE] > len(known.common)
                value[rare] -= known.group_size[group[rare]]
                run = np.concatenate([[0], np.cumsum(value)])
                begins = np.concatenate([[0], np.cumsum(rare)])[at]
                columns = [
                    batch["doc_id"].slice(first, len(texts)),
                    pa.array(np.diff(at)),
                    pa.array(run[at[1:]] - run[at[:-1]]),
                    pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(hashes[rare].view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "network", "rare"])
                first += len(texts)

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """The pseudo-log-likelihood of every document under a network trained on all of them.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns
    doc_id, n_tokens, log_likelihood and its mean for a token, which is null
    for a text without tokens. Higher means more usual.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", "text")
    counts = texts.mapInArrow(_count_tokens, "token long, kind long, n long")
    counts = stage(counts.groupBy("token").agg(F.first("kind").alias("kind"), F.sum("n").alias("n")), "scores")
    total = counts.agg(F.sum("n")).first()[0] or 0
    own = F.col("n") >= max(LEAST, total * SHARE)
    common = counts.where(own).select("token", "n").toArrow()
    groups = np.zeros(GROUPS, np.int64)
    for kind, n in counts.where(~own).groupBy("kind").agg(F.sum("n")).collect():
        groups[kind] = n
    hashes = common["token"].to_numpy().astype(np.int64).view(np.uint64)
    known, odds = vocabulary(hashes, common["n"].to_numpy(), groups)
    weights = first_weights(known, odds)

    # Equal corpora give equal parts in equal order, however their files are split. A part is one task's, so
    # that the networks sent out to be averaged are as many as the corpus needs, whatever the session's settings.
    parts, n = texts.select("text", F.xxhash64("doc_id", "text").alias("place")), -(-total // PART) or 1
    parts = parts.repartitionById(n, F.pmod("place", F.lit(n)).cast("int")).sortWithinPartitions("place").select("text")
    numbers = [f"w{k}" for k in range(WIDTH + 1)]
    learned = parts.mapInArrow(
        _train(context.broadcast((known, weights))), "row long, uses long, " + ", ".join(f"{x} float" for x in numbers)
    )
    means = [(F.sum(F.col(x) * F.col("uses")) / F.sum("uses")).cast("float").alias(x) for x in numbers]
    learned = learned.groupBy("row").agg(*means).toArrow()
    weights = weights.copy()
    weights[learned["row"].to_numpy()] += np.stack([learned[x].to_numpy() for x in numbers], 1)

    # A rare token's part of its entry is its count by that of the entry; a count of one adds nothing.
    found = texts.mapInArrow(
        _score(context.broadcast((known, weights))), "doc_id long, n_tokens long, network double, rare array<long>"
    )
    found = stage(found.withColumn("line", F.monotonically_increasing_id()), "scores")
    rare = found.select("line", F.explode("rare").alias("token")).join(counts.where(~own & (F.col("n") > 1)), "token")
    rare = rare.groupBy("line").agg(F.sum(F.log("n")).alias("own"))
    found = found.drop("rare").join(rare, "line", "left")
    found = found.select("doc_id", "n_tokens", (F.col("network") + F.coalesce("own", F.lit(0.0))).alias("log_likelihood"))
    return found.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the documents table."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
