"""Sampled segmentations with a SentencePiece vocabulary, and their decoding.

A word can be put together from pieces in many ways. Seeing different ones
makes a model robust. Here each way has the product of its pieces'
probabilities as its weight, and one is drawn exactly by that weight: sums of
all beginnings of a word, from left to right, then a draw from its end back to
its start. The draws depend on the row's key and the place in the text only,
so a rerun gives the same pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricebars.llm.words import BASE, UNBASE, characters, gather, mix, powers, span_hashes, string_slices

#: The mark that stands for a space.
MARK = 0x2581
#: A piece's probability falls with its rank r in the vocabulary as 1 / (r + SHIFT).
SHIFT = 100.0
#: Hashes are looked up by the 20 bits that remain after this shift.
SLOT_BITS = np.uint64(44)
#: Characters handled at once.
SLICE = 1 << 19


class Pieces:
    """The vocabulary of a SentencePiece model file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = np.zeros(256, np.int64)  # ids of single bytes
        texts, ids = [], []
        spelled = [b""] * len(names)
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.bytes[int(name[3:-1], 16)] = i
                spelled[i] = bytes([int(name[3:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts.append(name)
                ids.append(i)
                spelled[i] = name.replace(chr(MARK), " ").encode()
        self.size = np.array([len(x) for x in spelled], np.int64)
        self.at, self.text = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(spelled), np.uint8)
        self.longest = max(map(len, texts))
        codes, at = characters(texts)
        hashes = span_hashes(codes, at[:-1], at[1:] - 1)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int64)[order]
        rank = np.array([-model.get_score(i) for i in ids])[order]
        self.weights = 1 / (np.maximum(rank, 0) + SHIFT)
        # Pieces whose hashes begin with the same bits follow each other.
        slot, begin, shared = np.unique(self.hashes >> SLOT_BITS, return_index=True, return_counts=True)
        self.slots, self.shared = np.full(1 << 20, -1, np.int32), int(shared.max())
        self.slots[slot] = begin
        self.single = np.zeros(0x110001, bool)  # characters that are pieces
        self.single[[ord(x) for x in texts if len(x) == 1]] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes belong to pieces, and the places of these pieces."""
        places = self.slots[hashes >> SLOT_BITS]
        open_, found = np.flatnonzero(places >= 0), []
        places = places[open_]
        for _ in range(self.shared):
            equal = self.hashes[places] == hashes[open_]
            found.append((open_[equal], places[equal]))
            rest = ~equal & (places + 1 < len(self.hashes))
            open_, places = open_[rest], places[rest] + 1
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])

    def lattice(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each character of the given words: pieces that end there, by size, and their weights added up.

        The weight of a last piece counts all ways to put together what is
        before it. Words come in descending order of size. The rows of all
        first characters come first, then those of all second ones and so on;
        the last result says where each of these blocks begins.
        """
        reach = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")  # words longer than 0, 1, ...
        block = np.concatenate([[0], np.cumsum(reach)]).astype(np.int64)
        where = gather(starts, np.zeros(len(reach), np.int64), reach) + np.repeat(np.arange(len(reach)), reach)
        run = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(codes)), out=run[1:])
        back, ends = powers(UNBASE, len(codes) + 1), run[where + 1]
        pieces, weights = np.full((len(where), self.longest), -1, np.int32), np.zeros((len(where), self.longest))
        for size in range(1, min(self.longest, len(reach)) + 1):
            skip = block[size - 1]  # characters before which there is too little
            first = where[skip:] - (size - 1)
            hit, found = self.find(mix((ends[skip:] - run[first]) * back[first]))
            pieces[skip + hit, size - 1] = found
            weights[skip + hit, size - 1] = self.weights[found]
        # Sums of all ways to reach the last places, the nearest one first. They are kept relative to
        # it: only their proportions count, and products over a long word would leave the numbers' range.
        before = np.zeros((len(sizes), self.longest))
        before[:, 0] = 1
        for end, n in enumerate(reach):
            rows, before = weights[block[end] : block[end + 1]], before[:n]
            rows *= before
            np.cumsum(rows, 1, out=rows)
            before[:, 1:] = before[:, :-1] / rows[:, -1:]
            before[:, 0] = 1
        return pieces, weights, block

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled ids of all texts, and where each text's begin (one more at the end)."""
        original, at = characters([" " + x for x in texts])
        codes = np.where(original == 32, MARK, np.where(original == MARK, 0x110000, original)).astype(np.uint32)
        known = self.single[codes]
        known[at[1:] - 1] = False
        begins = np.ones(len(codes), bool)
        begins[1:] = ~known[1:] | ~known[:-1] | ((codes[1:] == MARK) & (codes[:-1] != MARK))
        starts = np.flatnonzero(begins)
        sizes = np.diff(np.append(starts, len(codes)))
        starts, sizes = starts[known[starts]], sizes[known[starts]]

        _, first, word = np.unique(span_hashes(codes, starts, starts + sizes), return_index=True, return_inverse=True)
        order = np.argsort(-sizes[first], kind="stable")
        word, first = np.argsort(order)[word], first[order]
        pieces, sums, block = self.lattice(codes, starts[first], sizes[first])
        pieces, sums, last = pieces.ravel(), sums.ravel(), self.longest - 1

        seeds = mix(keys.astype(np.int64).view(np.uint64) + np.uint64(0x51ED27))
        seeds = np.repeat(seeds, np.diff(at))[starts] - np.repeat(at[:-1], np.diff(at))[starts].astype(np.uint64)
        out, left = np.full(len(codes), -1), sizes.copy()
        while len(left):
            row = (block[left - 1] + word) * self.longest
            draw = (mix(seeds + (starts + left).astype(np.uint64)) >> np.uint64(11)) * 2.0**-53 * sums[row + last]
            size = np.zeros(len(left), np.int64)  # the number of sums up to the draw, by halving
            for step in 1 << np.arange(last.bit_length())[::-1]:
                size += step * (sums[row + np.minimum(size + step - 1, last)] <= draw)
            left = left - size - 1
            out[starts + left] = self.ids[pieces[row + size]]
            more = left > 0
            starts, left, word, seeds = starts[more], left[more], word[more], seeds[more]

        # Characters outside the vocabulary are spelled in bytes.
        strange = np.flatnonzero(~known)
        strange = strange[~np.isin(strange, at[1:] - 1)]
        count = (out >= 0).astype(np.int64)
        spelled = [chr(x).encode("utf-8", "surrogatepass") for x in original[strange]]
        count[strange] = [len(x) for x in spelled]
        ids = np.repeat(out, count)
        ids[ids < 0] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, np.concatenate([[0], np.cumsum(count)])[at]


_loaded: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """This process's vocabulary for a model file."""
    if path not in _loaded:
        _loaded[path] = Pieces(path)
    return _loaded[path]


def _encode(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in string_slices(batch["text"], SLICE):
                rows = batch.slice(first, len(texts))
                ids, at = pieces(path).encode(texts, rows["doc_id"].fill_null(0).to_numpy())
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "ids"])
                first += len(texts)

    return run


def _decode(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(path)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids = part["ids"].flatten().to_numpy()
                counts = np.array([len(x) for x in part["ids"]], np.int64)
                text = gather(known.text, known.at[ids], known.size[ids]).tobytes()
                ends = np.concatenate([[0], np.cumsum(known.size[ids])])[np.concatenate([[0], np.cumsum(counts)])]
                texts = [text[a + 1 : b].decode("utf-8", "surrogatepass") for a, b in zip(ends[:-1], ends[1:])]
                columns = [*part.columns, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "decoded"])

    return run


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, text and ids (array of int), one sampled segmentation of each text.

    ``docs`` needs doc_id (long) and text; other columns are ignored and a null
    text counts as empty. ``path`` names the model file, which every executor
    must have. Spaces in a row and runs without a space are segmented whole,
    however long. Repeated rows get the same pieces.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_encode(path), "doc_id long, text string, ids array<int>")


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, exactly the text that ``ids`` came from."""
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])
    return encoded.mapInArrow(_decode(path), schema)


def document_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """For each row of the documents table the number of sampled pieces, their checksum, and whether they decode to the text.

    ``tokenizers`` is the folder of tokenizer files, TOKENIZER_DIR by default.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = decode_pieces(encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), path), path)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        F.xxhash64("ids").alias("ids_hash"),
        (F.col("decoded") == F.col("text")).alias("lossless"),
    )
