"""Exact duplicates found through cuckoo-filter indexes of text digests."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.sources.workspace import stage

#: Places of a bucket, and how many entries an insertion may move before the filter grows.
PLACES = 4
MOVES = 200


class DigestIndex:
    """Live digests of one hash partition, each with its smallest row id and number of rows.

    A cuckoo filter keeps a 16-bit fingerprint of each digest in one of two
    buckets. A digest whose fingerprint is in neither is new. A fingerprint
    that matches leads to the stored digest beside it, which settles whether
    it is the same. When an insertion finds no free place, the filter doubles
    and is filled again from the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self.rows: dict[int, list] = {}
        self.next = 0
        self._grow(buckets)

    def __len__(self) -> int:
        return len(self.rows)

    def _grow(self, buckets: int) -> None:
        while True:
            self.mask = buckets - 1
            self.prints = [[] for _ in range(buckets)]
            self.stored = [[] for _ in range(buckets)]
            if all(self._place(row[0], number) for number, row in self.rows.items()):
                return
            buckets *= 2

    def _where(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:10], "big") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _place(self, digest: bytes, number: int) -> bool:
        mark, first, second = self._where(digest)
        bucket = first if len(self.prints[first]) <= len(self.prints[second]) else second
        for move in range(MOVES):
            if len(self.prints[bucket]) < PLACES:
                self.prints[bucket].append(mark)
                self.stored[bucket].append(number)
                return True
            place = move % PLACES
            self.prints[bucket][place], mark = mark, self.prints[bucket][place]
            self.stored[bucket][place], number = number, self.stored[bucket][place]
            bucket = self._other(bucket, mark)
        return False

    def _find(self, digest: bytes) -> tuple[int, int] | None:
        mark, *buckets = self._where(digest)
        for bucket in buckets:
            if mark in self.prints[bucket]:
                for place, number in enumerate(self.stored[bucket]):
                    if self.rows[number][0] == digest:
                        return bucket, place
        return None

    def insert(self, digest: bytes, row_id: int, rows: int = 1) -> bool:
        """Add ``rows`` rows with this digest, the smallest of them ``row_id``; true if the digest is new."""
        if found := self._find(digest):
            row = self.rows[self.stored[found[0]][found[1]]]
            row[1], row[2] = min(row[1], row_id), row[2] + rows
            return False
        self.rows[self.next] = [digest, row_id, rows]
        if not self._place(digest, self.next):
            self._grow(2 * (self.mask + 1))
        self.next += 1
        return True

    def delete(self, digest: bytes) -> bool:
        """Forget a digest and its rows; false if it isn't live."""
        if not (found := self._find(digest)):
            return False
        bucket, place = found
        del self.prints[bucket][place]
        del self.rows[self.stored[bucket].pop(place)]
        return True


STORED, DELETED, INSERTED = range(3)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = pa.table(batch).group_by(["digest", "step"]).aggregate([("keep_id", "min"), ("group_size", "sum")])
        sums = sums.select(["digest", "step", "keep_id_min", "group_size_sum"])
        yield from sums.rename_columns(["digest", "step", "keep_id", "group_size"]).combine_chunks().to_batches()


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = DigestIndex()
    for batch in batches:
        for digest, step, keep_id, size in zip(*(column.to_pylist() for column in batch.columns)):
            if step == DELETED:
                index.delete(digest)
            else:
                index.insert(digest, keep_id, size)
    rows = list(index.rows.values())
    for first in range(0, len(rows), 10_000):
        columns = zip(*rows[first : first + 10_000])
        types = (pa.binary(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, types)], ["digest", "keep_id", "group_size"]
        )


def update_index(inserted: DataFrame, stored: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The live digests after a batch of changes: digest, keep_id, group_size.

    ``stored`` is an earlier result. ``deleted`` (digest) takes effect before
    ``inserted`` (digest, doc_id). Rows are combined where they are read, so a
    text that fills a third of the table sends few rows to its partition.
    """
    one = F.lit(1).cast("long")
    rows = inserted.select("digest", F.lit(INSERTED).alias("step"), F.col("doc_id").alias("keep_id"), one.alias("group_size"))
    if stored is not None:
        rows = rows.unionByName(stored.select("digest", F.lit(STORED).alias("step"), "keep_id", "group_size"))
    if deleted is not None:
        rows = rows.unionByName(
            deleted.select("digest", F.lit(DELETED).alias("step"), (one * 0).alias("keep_id"), one.alias("group_size"))
        )
    rows = rows.mapInArrow(_combine, "digest binary, step int, keep_id long, group_size long").repartition("digest")
    if stored is not None or deleted is not None:
        rows = rows.sortWithinPartitions("step")
    return rows.mapInArrow(_apply, "digest binary, keep_id long, group_size long")


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each text, with every run of white space as one space; null is empty."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " ")
    return docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal up to white space.

    ``docs`` needs doc_id (long, unique) and text; other columns and rows
    without doc_id are ignored. Returns for every row doc_id, keep_id (the smallest doc_id with
    its text), group_size, kept (doc_id = keep_id) and text_sha256. Null,
    empty and missing texts are equal.
    """
    digests = stage(text_digests(docs.where("doc_id is not null")), "digests")
    groups = update_index(digests).where("group_size > 1")
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates in the documents table."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""
