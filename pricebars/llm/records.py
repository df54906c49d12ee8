"""Token ids in binary record files, with an index for reading them in any order.

A file holds one record after another. A record is the payload's length in
bytes (unsigned 64 bits), a checksum of the length, the payload and a checksum
of the payload. Checksums are CRC-32C, rotated and shifted by a constant so
that data holding checksums stays checkable. Common readers of training
records know this framing. A payload is the document's id (64 bits), its number
of token ids (32 bits) and these: 16 bits each if the tokenizer's ids all fit,
with zeros up to a multiple of 32 bits, and 32 bits each otherwise. All numbers
are little-endian.

The index is a Parquet table with the file, place and size of every record.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.llm.packing import END, tokenizer
from pricebars.llm.words import gather, string_slices
from pricebars.sources.workspace import new_work_dir

#: 32-bit words of a record before the payload, of the payload before the token ids, and after the payload.
HEAD, KEY, TAIL = 3, 3, 1
#: Stands for a null document id.
NO_ID = np.iinfo(np.int64).min
#: Bytes of neighbouring records that are read at once, and of records for one task.
READ, PART = 8 << 20, 64 << 20
INDEX = "doc_id long, file string, place long, size long, before long, n_tokens long"


def _shift_tables(polynomial: int = 0x82F63B78, levels: int = 32) -> np.ndarray:
    """For each level k, what follows from a checksum's low and high 16 bits when 4 * 2**k zero bytes come after it."""

    def tables(images: np.ndarray) -> np.ndarray:
        out = np.zeros((2, 1 << 16), np.uint32)
        for half in range(2):
            for bit in range(16):
                out[half, 1 << bit : 2 << bit] = out[half, : 1 << bit] ^ images[16 * half + bit]
        return out

    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(32):
        bits = (bits >> np.uint32(1)) ^ np.where(bits & np.uint32(1), np.uint32(polynomial), np.uint32(0))
    found = [tables(bits)]
    for _ in range(levels - 1):
        found.append(tables(_shift(found[-1], _shift(found[-1], np.uint32(1) << np.arange(32, dtype=np.uint32)))))
    return np.stack(found)


def _shift(table: np.ndarray, x: np.ndarray) -> np.ndarray:
    return table[0][x & np.uint32(0xFFFF)] ^ table[1][x >> np.uint32(16)]


_tables: list[np.ndarray] = []


def masked_checksums(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The masked CRC-32C of consecutive spans of 32-bit words; every span has at least one.

    A checksum is linear in its data, so neighbouring words are joined in
    pairs, then pairs of pairs, for all spans at once.
    """
    if not _tables:
        _tables.append(_shift_tables())
    x, sizes = words.astype(np.uint32), sizes.copy()
    x[np.cumsum(sizes) - sizes] ^= np.uint32(0xFFFFFFFF)
    for table in _tables[0]:
        if sizes.max(initial=1) == 1:
            break
        odd = sizes % 2 == 1
        x = np.insert(x, (np.cumsum(sizes) - sizes)[odd], 0)  # zeros in front change nothing
        x = _shift(table, x[::2]) ^ x[1::2]
        sizes = (sizes + 1) // 2
    x = ~_shift(_tables[0][0], x)
    return ((x >> np.uint32(15)) | (x << np.uint32(17))) + np.uint32(0xA282EAD8)


def frame(doc_ids: np.ndarray, ids: np.ndarray, begins: np.ndarray, narrow: bool) -> tuple[np.ndarray, np.ndarray]:
    """The records of documents as 32-bit words, and each record's size in words; ``narrow`` ids have 16 bits."""
    tokens = np.diff(begins)
    used = (tokens + 1) // 2 if narrow else tokens
    sizes = used + HEAD + KEY + TAIL
    at = np.cumsum(sizes) - sizes
    out = np.zeros(sizes.sum(), np.uint32)
    length = (used + KEY) * 4
    out[at], out[at + 1] = length & 0xFFFFFFFF, length >> 32
    out[at + 2] = masked_checksums(np.stack([out[at], out[at + 1]], 1).reshape(-1), np.full(len(at), 2))
    out[at + HEAD], out[at + HEAD + 1], out[at + HEAD + 2] = doc_ids & 0xFFFFFFFF, (doc_ids >> 32) & 0xFFFFFFFF, tokens
    places, first = (out.view(np.uint16), 2 * (at + HEAD + KEY)) if narrow else (out, at + HEAD + KEY)
    places[np.repeat(first - begins[:-1], tokens) + np.arange(begins[-1])] = ids
    out[at + sizes - 1] = masked_checksums(gather(out, at + HEAD, used + KEY), used + KEY)
    return out, sizes


def unframe(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, token ids and where each document's begin, of a file's consecutive records; raises if one is damaged."""
    at = np.cumsum(sizes) - sizes
    used = sizes - HEAD - KEY - TAIL
    length = words[at].astype(np.int64) | words[at + 1].astype(np.int64) << 32
    right = length == (used + KEY) * 4
    right &= words[at + 2] == masked_checksums(np.stack([words[at], words[at + 1]], 1).reshape(-1), np.full(len(at), 2))
    right &= words[at + sizes - 1] == masked_checksums(gather(words, at + HEAD, used + KEY), used + KEY)
    if not right.all():
        raise ValueError(f"damaged record, number {int(np.argmin(right))} of those read together")
    doc_ids = words[at + HEAD].astype(np.int64) | words[at + HEAD + 1].astype(np.int64) << 32
    tokens = words[at + HEAD + 2].astype(np.int64)
    narrow = (used < tokens).any()
    places, first = (words.view(np.uint16), 2 * (at + HEAD + KEY)) if narrow else (words, at + HEAD + KEY)
    return doc_ids, gather(places, first, tokens), np.concatenate([[0], np.cumsum(tokens)])


def _write(path: str, root: str, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(root)
        narrow = tokenizer(path).tokenizer.get_vocab_size() <= 1 << 16 and end < 1 << 16
        name = f"part-{TaskContext.get().partitionId():08d}.records"
        draft, out, place, before = f"{folder}/_draft-{uuid.uuid4().hex}", None, 0, 0
        for batch in batches:
            first = 0
            for texts in string_slices(batch["text"]):
                if out is None:
                    out = files.open_output_stream(draft)
                ids, begins = tokenizer(path).encode(texts)
                ids = np.insert(ids, begins[1:], end)
                begins = begins + np.arange(len(begins))
                column = batch["doc_id"].slice(first, len(texts))
                first += len(texts)
                words, sizes = frame(column.fill_null(NO_ID).to_numpy(), ids, begins, narrow)
                out.write(words.astype("<u4", copy=False).data)
                sizes = sizes * 4
                places = place + np.cumsum(sizes) - sizes
                columns = [column, pa.repeat(name, len(texts)), places, sizes, before + begins[:-1], np.diff(begins)]
                place, before = place + int(sizes.sum()), before + int(begins[-1])
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in columns],
                    ["doc_id", "file", "place", "size", "before", "n_tokens"],
                )
        if out is not None:
            out.close()
            files.move(draft, f"{folder}/{name}")  # a repeated task puts the same records there

    return run


def write_records(docs: DataFrame, path: str, root: str, end: int = END) -> None:
    """Write the token ids of all documents to record files in ascending order of doc_id.

    ``docs`` needs doc_id (long) and text; other columns are ignored. A null
    text is empty, so its record holds only ``end``, as does that of a text of
    white space. A text of any length is one record. Null ids come first, and
    rows with equal ids are all written. ``path`` names the tokenizer's file,
    which every executor must have. ``root`` is a new folder on storage that
    all executors share: files in order of name below ``data``, the index
    below ``index``. No documents give an index without rows.
    """
    files, folder = fs.FileSystem.from_uri(root)
    files.create_dir(f"{folder}/data")
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(_write(path, f"{root}/data", end), INDEX).write.parquet(f"{root}/index")


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Every record's doc_id, file, place, size, n_tokens and start: the ids of all records before it."""
    index = spark.read.schema(INDEX).parquet(f"{root}/index")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")
    )
    return index.join(F.broadcast(files), "file").select(
        "doc_id", "file", "place", "size", "n_tokens", (F.col("before") + F.col("earlier")).alias("start")
    )


def _read(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(root)
        name, source = None, None
        for batch in batches:
            place, size, start = (batch[x].to_numpy() for x in ("place", "size", "start"))
            names, first = batch["file"].to_pylist(), 0
            while first < len(names):
                # Records that follow each other in a file are read at once.
                last = first + 1
                while (
                    last < len(names) and names[last] == names[first] and place[last] == place[last - 1] + size[last - 1]
                    and place[last] + size[last] - place[first] <= READ
                ):
                    last += 1
                if names[first] != name:
                    name, source = names[first], files.open_input_file(f"{folder}/{names[first]}")
                data = source.read_at(int(size[first:last].sum()), int(place[first]))
                doc_ids, ids, begins = unframe(np.frombuffer(data, "<u4"), size[first:last] // 4)
                ids = pa.py_buffer(ids.astype("<u4", copy=False).tobytes())
                at = pa.py_buffer((begins * 4).astype(np.int64).tobytes())
                columns = [
                    pa.array(doc_ids, mask=doc_ids == NO_ID),
                    pa.array(start[first:last]),
                    pa.array(np.diff(begins)),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, at, ids]).cast(pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                first = last

    return run


def read_records(spark: SparkSession, root: str, seed: int | None = None) -> DataFrame:
    """Documents from the record files: doc_id, start, n_tokens and ids, after a check of both checksums.

    With a ``seed``, they come in a random order that the seed determines:
    the index is shuffled, then each record is read from its place.
    """
    index = read_index(spark, root).select("file", "place", "size", "start")
    order = ["file", "place"] if seed is None else [F.xxhash64(F.lit(seed), "file", "place")]
    parts = -(-(index.agg(F.sum("size")).first()[0] or 0) // PART) or 1
    index = index.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return index.mapInArrow(_read(f"{root}/data"), "doc_id long, start long, n_tokens long, ids binary")


def document_records(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The documents table written to record files and read back, with a checksum of each document's ids.

    ``tokenizers`` is the folder of tokenizer files, TOKENIZER_DIR by default.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    root = new_work_dir(spark, "records")
    write_records(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, root)
    return read_records(spark, root).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
