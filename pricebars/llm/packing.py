"""Training sequences of equal length with balanced attention cost."""

from __future__ import annotations

import heapq
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.words import (
    LETTER,
    NUMBER,
    SPACE,
    character_kinds,
    characters,
    gather,
    span_hashes,
    spans_from,
    string_slices,
)

#: Tokens of a sequence and the token that ends a document.
LENGTH = 2048
END = 1
#: Estimated cost of a piece: each token's own, and that of its attention to the piece's other tokens.
LINEAR, QUADRATIC = 1.0, 1 / 1024
#: Tokens that one task packs at a time.
POOL = 1 << 20


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file whose merges stay within words.

    Words repeat, so each is encoded once and remembered by its hash, in a
    table of fixed size. The words are those of the file's split pattern:
    English contractions, runs of letters, digits, and runs of other characters.
    """

    SLOTS = 19
    #: Words encoded in one call, and ids remembered before all are forgotten.
    CALL, POOL = 2048, 1 << 22

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Texts come normalised and split already.
        self.tokenizer.normalizer = normalizers.Sequence([])
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(1 << self.SLOTS, np.uint64)
        self.at = np.zeros(1 << self.SLOTS, np.int32)
        self.sizes = np.zeros(1 << self.SLOTS, np.int32)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new words; where their ids begin in the pool, and how many they are."""
        start, sizes = self.used, []
        for first in range(0, len(words), self.CALL):
            found = self.tokenizer.encode_batch_fast(words[first : first + self.CALL], add_special_tokens=False)
            ids = [x.ids for x in found]
            sizes += map(len, ids)
            end = start + sum(sizes)
            while end > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
            self.pool[self.used : end] = np.fromiter((i for x in ids for i in x), np.uint32, end - self.used)
            self.used = end
        sizes = np.array(sizes, np.int64)
        return start + np.cumsum(sizes) - sizes, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin (one more at the end)."""
        if self.used > self.POOL:
            self.forget()
        # The final form of sigma depends on its neighbours in Python's lower(), not in the tokenizer's.
        texts = [unicodedata.normalize("NFC", x).replace("Σ", "σ").lower() for x in texts]
        codes, offsets = characters(texts)
        starts, ends = word_spans(codes)
        hashes = span_hashes(codes, starts, ends)
        slots = (hashes >> np.uint64(64 - self.SLOTS)).astype(np.int64)
        at, sizes = self.at[slots].astype(np.int64), self.sizes[slots].astype(np.int64)
        if len(new := np.flatnonzero(self.keys[slots] != hashes)):
            _, first, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            joined, first = "\n".join(texts) + "\n", new[first]
            new_at, new_sizes = self._learn([joined[a:b] for a, b in zip(starts[first], ends[first])])
            at[new], sizes[new] = new_at[same], new_sizes[same]
            self.keys[slots[first]], self.at[slots[first]], self.sizes[slots[first]] = hashes[first], new_at, new_sizes
        before = np.concatenate([[0], np.cumsum(sizes)])
        return gather(self.pool, at, sizes), before[np.searchsorted(starts, offsets)]


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of the tokenizer's split pattern."""
    kinds = character_kinds()[codes]
    begins = kinds != SPACE
    begins[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
    # 's 't 'm 'd 're 've 'll stay together where nothing but a letter adjoins the apostrophe.
    marks = np.flatnonzero(begins[:-1] & (codes[:-1] == ord("'")) & (kinds[1:] == LETTER))
    next_two = codes[np.minimum(marks[:, None] + [1, 2], len(codes) - 1)]
    one = np.isin(next_two[:, 0], [ord(x) for x in "stmd"])
    two = np.isin(next_two[:, 0] * 256 + next_two[:, 1] * (next_two[:, 1] < 256), [ord(x) * 256 + ord(y) for x, y in ("re", "ve", "ll")])
    for size, found in ((1, marks[one]), (2, marks[two])):
        begins[found + 1] = False
        after = found[kinds[found + 1 + size] == LETTER] + 1 + size
        begins[after] = True
    return spans_from(begins, kinds)


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for a file."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def cost(tokens: int) -> float:
    return tokens * (LINEAR + QUADRATIC * tokens)


def assign(sizes: list[int], spaces: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Place pieces in sequences; (piece, start, size, sequence, offset) for each part placed.

    Descending, each piece goes to the cheapest sequence with room left. What
    does not fit there is cut off and waits for its turn by size. Pieces that
    find no room at all are not placed.
    """
    waiting = [(-size, piece, 0) for piece, size in enumerate(sizes)]
    heapq.heapify(waiting)
    open_ones = [(0.0, sequence, 0) for sequence, space in enumerate(spaces) if space]
    heapq.heapify(open_ones)
    out = []
    while waiting and open_ones:
        size, piece, start = heapq.heappop(waiting)
        spent, sequence, offset = heapq.heappop(open_ones)
        size = -size
        part = min(size, spaces[sequence] - offset)
        out.append((piece, start, part, sequence, offset))
        if part < size:
            heapq.heappush(waiting, (part - size, piece, start + part))
        if offset + part < spaces[sequence]:
            heapq.heappush(open_ones, (spent + cost(part), sequence, offset + part))
    return out


class _Packer:
    """Packs the documents of one task, pool by pool."""

    def __init__(self, length: int, first: int):
        self.length, self.next = length, first
        self.pieces: list[tuple[int, int, int, np.ndarray]] = []
        self.size = 0

    def add(self, doc_id: int, ids: np.ndarray) -> list[tuple]:
        """Whole sequences leave at once; the rest waits for company."""
        whole = len(ids) // self.length * self.length
        rows = []
        for start in range(0, whole, self.length):
            rows.append((doc_id, start, ids[start : start + self.length], len(ids), self.next, 0))
            self.next += 1
        if whole < len(ids):
            self.pieces.append((doc_id, whole, len(ids), ids[whole:].copy()))
            self.size += len(ids) - whole
        return rows

    def pack(self, last: bool = False) -> list[tuple]:
        """Fill sequences from the waiting pieces. The last ones are as long as a power of two, so all are full."""
        spaces = [self.length] * (self.size // self.length)
        if last:
            rest = self.size % self.length
            spaces += [1 << bit for bit in range(rest.bit_length())[::-1] if rest >> bit & 1]
        rows, placed = [], [0] * len(self.pieces)
        for piece, start, size, sequence, offset in assign([len(x[3]) for x in self.pieces], spaces):
            doc_id, first, tokens, ids = self.pieces[piece]
            rows.append((doc_id, first + start, ids[start : start + size], tokens, self.next + sequence, offset))
            placed[piece] += size
        self.next += len(spaces)
        self.size -= sum(spaces)
        self.pieces = [(a, b + n, c, ids[n:]) for (a, b, c, ids), n in zip(self.pieces, placed) if n < len(ids)]
        return rows


def _packed(path: str, length: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows_to_batch(rows: list[tuple]) -> pa.RecordBatch:
        doc_ids, starts, ids, tokens, sequences, offsets = zip(*rows)
        numbers = {"doc_id": doc_ids, "start": starts, "length": [len(x) for x in ids], "doc_tokens": tokens}
        numbers |= {"sequence_id": sequences, "offset": offsets}
        columns = {k: pa.array(v, pa.int64()) for k, v in numbers.items()}
        return pa.RecordBatch.from_pydict(columns | {"ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            first = 0
            for texts in string_slices(batch["text"]):
                ids, begins = tokenizer(path).encode(texts)
                ids = np.insert(ids, begins[1:], end)
                begins = begins + np.arange(len(begins))
                doc_ids = batch["doc_id"].slice(first, len(texts)).to_pylist()
                rows = [x for i, a, b in zip(doc_ids, begins[:-1], begins[1:]) for x in packer.add(i, ids[a:b])]
                first += len(texts)
                if packer.size >= POOL:
                    rows += packer.pack()
                if rows:
                    yield rows_to_batch(rows)
        if rows := packer.pack(last=True):
            yield rows_to_batch(rows)

    return run


def pack(docs: DataFrame, path: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    ``docs`` needs doc_id (long) and text; other columns are ignored and a null
    text is empty. ``path`` names the tokenizer's file,
    which every executor must have. Returns a row for each piece of a
    document: doc_id, start (tokens of the document before it), length,
    doc_tokens, sequence_id, offset in the sequence, and ids (little-endian
    32-bit). Each task packs what it reads, so no text crosses the network. A
    task's last sequences may be shorter, each as long as a power of two.
    """
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(_packed(path, length, end), schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of the packed documents table, with a checksum for their ids.

    ``tokenizers`` is the folder of tokenizer files, TOKENIZER_DIR by default.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
