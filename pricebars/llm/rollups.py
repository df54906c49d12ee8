"""Token counts that follow every change of the documents.

Totals are sums, so a change only adds: a new document counts once, a deleted
one minus once, and a revised one takes its old count back and adds the new
one. A store keeps these additions by batch and counts each batch once.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.words import string_slices

#: The split pattern of byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of this many white-space characters is more than the split pattern's matcher can hold.
RUN = 100_000
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % RUN)
KEYS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"

_encodings: dict = {}


def encoding(path: str, pattern: str = PATTERN):
    """This process's tokenizer for a rank file."""
    if (path, pattern) not in _encodings:
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _encodings[path, pattern] = tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return _encodings[path, pattern]


def token_count(text: str, path: str) -> int:
    """The number of tokens of a text of any length, with runs of white space of any length.

    The split pattern makes one piece of a run but for its last character,
    which may belong to the next word, or of the whole run at the text's end.
    Very long runs are cut out that way first.
    """
    count, start = 0, 0
    for run in SPACES.finditer(text) if len(text) >= RUN else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        count += len(encoding(path).encode_ordinary(text[start : run.start()]))
        count += len(encoding(path, r"[\s\S]+").encode_ordinary(text[run.start() : end]))
        start = end
    return count + len(encoding(path).encode_ordinary(text[start:]))


def _count(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [token_count(text, path) for texts in string_slices(batch["text"]) for text in texts]
            columns = [*batch.columns[1:], pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[1:], "tokens"])

    return run


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the file's name) and tokens of every document.

    A null text has no tokens, texts of any length are counted whole, and
    repeated rows are counted each.
    """
    found = docs.select("text", "doc_id", "source", "lang").mapInArrow(
        _count(path), "doc_id long, source string, lang string, tokens long"
    )
    version = F.lit(os.path.basename(path))
    return found.select("doc_id", "source", "lang", version.alias("tokenizer"), "tokens")


def changes(new: DataFrame | None = None, old: DataFrame | None = None) -> DataFrame:
    """Signed counts of a change: ``new`` rows come in, ``old`` rows go out.

    Both are results of ``count_tokens``. Inserts are new only, deletes old
    only, and a revised document is in both.
    """
    parts = [
        df.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
        for df, sign in ((new, 1), (old, -1))
        if df is not None
    ]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


class RollupStore:
    """Additive totals in a folder that all executors share.

    ``commit`` writes a batch's sums under a new name, then notes that name in
    the log. Totals read what the log names, one write for each batch, so a
    batch that failed half-way or was sent again counts once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.log_schema = "batch string, attempt string, at timestamp"
        nothing = spark.createDataFrame([], self.log_schema)
        nothing.write.mode("append").parquet(f"{path}/log")

    def _log(self) -> DataFrame:
        return self.spark.read.schema(self.log_schema).parquet(f"{self.path}/log")

    def commit(self, batch: str, deltas: DataFrame) -> bool:
        """Add a batch's signed counts; false if the batch is in the store already."""
        if not self._log().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        sums = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.write.parquet(f"{self.path}/deltas/attempt={attempt}")
        note = self.spark.range(1).select(
            F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at")
        )
        note.write.mode("append").parquet(f"{self.path}/log")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer; combinations without documents are left out."""
        used = self._log().groupBy("batch").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))
        if used.isEmpty():
            return self.spark.createDataFrame([], DELTAS)
        deltas = self.spark.read.schema(f"{DELTAS}, attempt string").parquet(f"{self.path}/deltas")
        sums = deltas.join(used, "attempt").groupBy(*KEYS)
        sums = sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")
