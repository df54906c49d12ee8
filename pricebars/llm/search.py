"""Ranked lexical search over an inverted index that can skip most of what it stores.

A term is a run of ASCII letters, digits and other characters beyond ASCII; A
to Z count as a to z. The index deals documents out to shards. In a shard,
each term has a list of the documents that hold it, compressed in blocks.
Beside each block lie its first document and the largest contribution that a
document in it can make.

A query adds up lists from the most valuable one down until the rest together
cannot lift a new document into the best results. From then on, only documents
found so far count. For them, the largest contribution of the block they would
lie in decides whether that block is decompressed at all. The best documents of
all shards are merged at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.words import LOWER, span_hashes, text_slices, word_spans
from pricebars.operators.ranking import top_k_per_group
from pricebars.sources.workspace import new_work_dir, stage

#: Bytes that part terms.
GAP = np.ones(256, bool)
GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Documents of a block in a list.
BLOCK = 128
#: Terms that a shard holds; one with more is a single document.
SHARD = 4 << 20
#: Queries that are answered together in a shard.
TOGETHER = 512
#: Best documents of a query.
TOP = 10
#: Stands for a null document id.
NO_ID = np.iinfo(np.int64).min

#: A row without a term describes the shard: its documents' ids are in gaps, their lengths' parts of the score in counts.
SHARDS = "shard long, term long, documents long, gaps binary, counts binary, firsts binary, best binary"


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and for each text the position of its first (one more at the end)."""
    starts, ends, at = word_spans(data, offsets, GAP)
    return span_hashes(LOWER[data], starts, ends), at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents = total = 0
    for batch in batches:
        for data, offsets in text_slices(batch["text"]):
            sizes = np.diff(word_spans(data, offsets, GAP)[2])
            documents, total = documents + int((sizes > 0).sum()), total + int(sizes.sum())
    yield pa.RecordBatch.from_pydict({"documents": [documents], "terms": [total]})


def pack(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Each list of numbers as binary, with as few bytes a number as its largest one needs."""
    sizes = np.diff(begins)
    width = np.array([1, 2, 4])[np.searchsorted([1 << 8, 1 << 16], np.maximum.reduceat(values, begins[:-1]), "right")]
    ends = np.concatenate([[0], np.cumsum(sizes * width)])
    place = np.repeat(ends[:-1] - begins[:-1] * width, sizes)
    width = np.repeat(width, sizes)
    place += np.arange(len(values)) * width
    out = np.zeros(ends[-1], np.uint8)
    for byte in range(4):
        some = slice(None) if byte == 0 else np.flatnonzero(width > byte)
        out[place[some] + byte] = values[some] >> (8 * byte) & 255
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)])


def unpack(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of a packed list."""
    return np.frombuffer(data, f"<u{len(data) // n}").astype(np.int64)


def contribution(counts: np.ndarray, length_part: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score, but for the term's weight."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * length_part)


def _lists(shard: int, ids: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, n: int, total: int) -> Iterator[pa.RecordBatch]:
    """The index rows of one shard."""
    names = [field.split()[0] for field in SHARDS.split(", ")]
    length_part = 25 + 75 * sizes * n // max(total, 1)
    whole = [[shard], [None], [len(ids)], [ids.tobytes()], [length_part.tobytes()], [None], [None]]
    kinds = [pa.int64()] * 3 + [pa.binary()] * 4
    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(whole, kinds)], names)
    if not len(hashes):
        return
    order = np.argsort(hashes, kind="stable")
    hashes, document = hashes[order], np.repeat(np.arange(len(ids)), sizes)[order]
    new_term = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    first = np.flatnonzero(new_term | np.concatenate([[True], document[1:] != document[:-1]]))
    counts = np.diff(np.append(first, len(hashes)))
    document, new_term = document[first], new_term[first]
    begins = np.append(np.flatnonzero(new_term), len(first))
    term, length = hashes[first[begins[:-1]]].view(np.int64), np.diff(begins)

    # Every BLOCK documents of a list make a block; gaps start anew in each.
    blocks = -(-length // BLOCK)
    block_ends = np.concatenate([[0], np.cumsum(blocks)])
    starts = np.repeat(begins[:-1] - BLOCK * block_ends[:-1], blocks) + BLOCK * np.arange(block_ends[-1])
    gaps = np.diff(document, prepend=0)
    gaps[starts] = 0
    best = np.maximum.reduceat(contribution(counts, length_part[document]), starts)
    packed = [pack(gaps, begins), pack(counts, begins), pack(document[starts], block_ends), pack(best, block_ends)]
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(term), shard)), pa.array(term), pa.array(length), *packed], names)


def _index(n: int, total: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            first, ids = 0, batch["doc_id"].fill_null(NO_ID).to_numpy()
            for data, offsets in text_slices(batch["text"]):
                hashes, at = terms(data, offsets)
                last = first + len(offsets) - 1
                if parts and held + len(hashes) > most:
                    yield from _lists(shard, *map(np.concatenate, zip(*parts)), n, total)
                    shard, parts, held = shard + 1, [], 0
                parts.append((ids[first:last], np.diff(at), hashes))
                first, held = last, held + len(hashes)
        if parts:
            yield from _lists(shard, *map(np.concatenate, zip(*parts)), n, total)

    return run


def write_index(docs: DataFrame, root: str, shard: int = SHARD) -> None:
    """Write the index of all documents to the new folder ``root``.

    ``docs`` needs doc_id (long) and text; other columns are ignored. A null
    text or one without terms is never found. A text of any length is indexed
    whole. Rows with equal ids are documents of their own. ``shard`` is the
    number of terms of a shard.
    """
    texts = docs.select("doc_id", "text")
    n, total = texts.mapInArrow(_count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    n, total = n or 0, total or 0
    texts.mapInArrow(_index(n, total, shard), SHARDS).write.parquet(f"{root}/lists")
    docs.sparkSession.range(1).select(F.lit(n).cast("long").alias("documents")).write.parquet(f"{root}/size")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for data, offsets in text_slices(batch["text"]):
            hashes, at = terms(data, offsets)
            query = np.repeat(batch["query"].to_numpy()[first : first + len(offsets) - 1], np.diff(at))
            yield pa.RecordBatch.from_pydict({"query": query, "term": hashes.view(np.int64)})
            first += len(offsets) - 1


class _List:
    """One term's list in a shard; blocks are decompressed when they are needed."""

    def __init__(self, row: dict, length_part: np.ndarray):
        self.n, self.row, self.length_part, self.whole = row["documents"], row, length_part, None
        blocks = -(-self.n // BLOCK)
        self.firsts, self.best = unpack(row["firsts"], blocks), unpack(row["best"], blocks)

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks (by default all) and what the term adds to each."""
        if self.whole is not None:
            return self.whole
        every = blocks is None or len(blocks) == len(self.firsts)
        at = np.arange(self.n)
        if not every:
            at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).reshape(-1)
            at = at[at < self.n]
        width = [len(self.row[x]) // self.n for x in ("gaps", "counts")]
        gaps, counts = (np.frombuffer(self.row[x], f"<u{w}")[at].astype(np.int64) for x, w in zip(("gaps", "counts"), width))
        starts = np.flatnonzero(at % BLOCK == 0)
        document = np.cumsum(gaps)
        document += np.repeat(self.firsts[at[starts] // BLOCK] - document[starts], np.diff(np.append(starts, len(at))))
        found = document, contribution(counts, self.length_part[document])
        if every:
            self.whole = found
        return found


def best_documents(lists: list[tuple[int, _List]], documents: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that can be among the ``top`` best of a query, and their scores.

    ``lists`` has the weight and list of each of the query's terms.
    """
    lists = sorted(lists, key=lambda x: -x[0] * int(x[1].best.max()))
    bounds = [weight * int(found.best.max()) for weight, found in lists]
    rest = sum(bounds)
    scores, least = np.zeros(documents, np.int64), 0

    def lowest(values: np.ndarray) -> int:
        return int(np.partition(values, -top)[-top]) if len(values) >= top else 0

    essential = 0
    while essential < len(lists) and rest >= least:  # documents not met yet can still get in
        weight, found = lists[essential]
        at, values = found.read()
        scores[at] += weight * values
        rest -= bounds[essential]
        essential += 1
        least = lowest(scores)
    at = np.flatnonzero(scores + rest >= max(least, 1))
    for (weight, found), bound in zip(lists[essential:], bounds[essential:]):
        rest -= bound
        block = np.searchsorted(found.firsts, at, "right") - 1
        most = np.where(block >= 0, weight * found.best[block], 0)
        keep = scores[at] + most + rest >= least
        at, block = at[keep], block[keep]
        if len(wanted := np.unique(block[block >= 0])):
            document, values = found.read(wanted)
            place = np.minimum(np.searchsorted(document, at), len(document) - 1)
            scores[at] += np.where(document[place] == at, weight * values[place], 0)
            least = max(least, lowest(scores[at]))
    at = at[(scores[at] >= least) & (scores[at] > 0)]
    return at, scores[at]


def _search(top: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        whole = next(row for row in rows if row["term"] is None)
        ids, length_part = np.frombuffer(whole["gaps"], np.int64), np.frombuffer(whole["counts"], np.int64)
        queries: dict[int, list] = {}
        for row in rows:
            if row["term"] is not None:
                found = _List(row, length_part)
                for use in row["uses"]:
                    queries.setdefault(use["query"], []).append((row["weight"] * use["n"], found))
        out = []
        for query, lists in queries.items():
            at, scores = best_documents(lists, len(ids), top)
            for i in np.lexsort([ids[at], -scores])[:top]:
                out.append((query, int(ids[at[i]]), int(scores[i])))
        columns = [pa.array(x, pa.int64()) for x in (zip(*out) if out else ([], [], []))]
        return pa.Table.from_arrays(columns, ["query", "doc_id", "score"])

    return run


def search(spark: SparkSession, root: str, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of the index at ``root`` for each item.

    ``items`` needs item_id and text; each row is a query of its own, also
    when ids repeat. Returns item_id, rank (from 1), doc_id and score. Equal
    scores rank by ascending doc_id, a null id first. Items without a term in
    the index get no rows. Scores count an item's repeated terms each time.
    """
    items = stage(items.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "search")
    lists = spark.read.schema(SHARDS).parquet(f"{root}/lists")
    n = spark.read.parquet(f"{root}/size").first()["documents"]
    used = items.select("query", "text").mapInArrow(_query_terms, "query long, term long")
    used = stage(used.groupBy("query", "term").agg(F.count("*").alias("n")), "search")
    hits = stage(lists.join(used.select("term").distinct(), "term"), "search")

    blocks = -(-items.count() // TOGETHER) or 1
    uses = used.groupBy(F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"), "term").agg(
        F.collect_list(F.struct("query", "n")).alias("uses")  # at most one for each of the block's queries
    )
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.sum("documents") + 1)))
    weights = hits.groupBy("term").agg(weight.alias("weight"))
    found = hits.join(weights, "term").join(uses, "term")
    shards = lists.where("term is null").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    best = found.unionByName(shards, allowMissingColumns=True).groupBy("shard", "block").applyInArrow(
        _search(top), "query long, doc_id long, score long"
    )
    ranked = top_k_per_group(best, "score", top, group_by=["query"], tie_break=["doc_id"])
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return ranked.join(items.select("query", "item_id"), "query").select("item_id", "rank", doc_id.alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item, the ten documents that match its words best."""
    root = new_work_dir(spark, "search-index")
    write_index(spark.read.parquet(f"{tables_dir}/documents.parquet"), root)
    return search(spark, root, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
