"""Near-duplicate documents by one-permutation MinHash.

Each document is the set of its distinct five-word shingles. One hash of every
shingle gives the whole signature: the hash's leading part names a bin, and a
bin keeps its smallest hash. Empty bins borrow from filled ones in an order
that depends on the bin alone, so equal sets borrow alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.blocks import block_pairs
from pricebars.llm.components import components
from pricebars.llm.words import mix, text_slices, word_hashes
from pricebars.sources.workspace import stage

#: Words of a shingle.
WIDTH = 5
#: Bands of a signature and bins of a band. Two sets with a similarity of 0.75
#: share no band once in about 200,000 pairs.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
PLACES = mix(np.arange(1, WIDTH + 2, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin.

    A text of one to four words has one shingle, the whole sequence; a text
    without words has none.
    """
    words, at = word_hashes(data, offsets)
    n = np.diff(at)
    sizes = np.where(n >= WIDTH, n - WIDTH + 1, np.minimum(n, 1))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    first = np.repeat(at[:-1] - begins[:-1], sizes) + np.arange(begins[-1])
    left = np.repeat(n, sizes)
    padded = np.concatenate([words, np.zeros(WIDTH, np.uint64)])
    found = np.zeros(len(first), np.uint64)
    for k in range(WIDTH):
        found += np.where(left > k, padded[first + k] * PLACES[k], np.uint64(0))
    found = mix(found + np.minimum(left, WIDTH).astype(np.uint64) * PLACES[WIDTH])
    for a, b in zip(begins[:-1], begins[1:]):
        found[a:b].sort()
    keep = np.ones(len(found), bool)
    keep[1:] = found[1:] != found[:-1]
    keep[begins[:-1][sizes > 0]] = True
    return found[keep], np.concatenate([[0], np.cumsum(keep)])[begins]


def signatures(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The signature of each non-empty set: one row of ``BINS`` values."""
    sizes = np.diff(begins)
    row = np.repeat(np.cumsum(sizes > 0) - 1, sizes)
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    place = row * BINS + bins
    least = np.ones(len(place), bool)
    least[1:] = place[1:] != place[:-1]
    out, filled = np.zeros((np.count_nonzero(sizes), BINS), np.uint64), np.zeros((np.count_nonzero(sizes), BINS), bool)
    out.reshape(-1)[place[least]] = hashes[least]
    filled.reshape(-1)[place[least]] = True
    rows, empty = np.nonzero(~filled)
    tries = 0
    while len(rows):
        tries += 1
        lender = (mix(empty.astype(np.uint64) + np.uint64(tries << 16)) % np.uint64(BINS)).astype(np.int64)
        found = filled[rows, lender]
        out[rows[found], empty[found]] = out[rows[found], lender[found]]
        rows, empty = rows[~found], empty[~found]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of each signature."""
    parts = signature.reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        key = mix(key * np.uint64(3) + parts[:, :, k])
    return key


#: Bins of the finer sketch, and documents of one bucket that are compared at once.
SKETCH_BINS, BLOCK = 1024, 256


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for data, offsets in text_slices(batch["text"]):
            n = len(offsets) - 1
            hashes, begins = shingle_sets(data, offsets)
            sizes = np.diff(begins)
            bands = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)])
            keys = band_keys(signatures(hashes, begins)).reshape(-1).view(np.int64)
            digests = [hashlib.blake2b(hashes[a:b], digest_size=16).digest() for a, b in zip(begins[:-1], begins[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(first, n),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(bands, pa.int32()), pa.array(keys)),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )
            first += n


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for data, offsets in text_slices(batch["text"]):
            hashes, begins = shingle_sets(data, offsets)
            sets = [hashes[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
            ids = batch["doc_id"].slice(first, len(sets))
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.binary())], ["doc_id", "hashes"])
            first += len(sets)


def sketch(hashes: np.ndarray) -> bytes:
    """The band keys of one set, then a byte for each finer bin, 0 where it is empty."""
    keys = band_keys(signatures(hashes, np.array([0, len(hashes)]))).astype(np.uint32)
    bins = ((hashes >> np.uint64(32)) * np.uint64(SKETCH_BINS) >> np.uint64(32)).astype(np.int64)
    out = np.zeros(SKETCH_BINS, np.uint8)
    out[bins[::-1]] = (hashes % np.uint64(255) + np.uint64(1))[::-1]  # the smallest hash of a bin is written last
    return keys.tobytes() + out.tobytes()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sketch(np.frombuffer(x.as_buffer(), np.uint64)) for x in batch["hashes"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "sketch"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for i, (x, y) in enumerate(zip(batch["x"], batch["y"])):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y)
            keep[i] = 100 * both >= 75 * (len(x) + len(y) - both)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep))


def least_shared(filled: np.ndarray) -> np.ndarray:
    """How many bins two sketches share at least if their sets have a similarity of 0.75.

    ``filled`` counts the bins that either one fills. On average they share
    0.75 of these. What varies comes from hashes hidden behind others in their
    bin, so it is little for small sets. Five standard deviations and two
    bins below the average, sketches lose fewer pairs than the bands do.
    """
    hashes = -SKETCH_BINS * np.log1p(-np.minimum(filled, SKETCH_BINS - 1) / SKETCH_BINS)
    return 0.75 * filled - 5 * np.sqrt(0.75 * 0.25 * filled * (1 - filled / hashes)) - 2


def _alike(group: pa.Table) -> pa.Table:
    """Pairs of one bucket that no link joins yet and whose sketches are alike.

    The group holds one block of the bucket (``left``) against itself or a
    later one. A pair counts in the first band that it shares only.
    """
    band, block, late = (group[name][0].as_py() for name in ("band", "block", "late"))
    ids, labels = group["doc_id"].to_numpy(), group["component"].to_numpy()
    sketches = np.stack([np.frombuffer(x.as_buffer(), np.uint8) for x in group["sketch"]])
    keys, bins = sketches[:, : 4 * BANDS].copy().view(np.uint32), sketches[:, 4 * BANDS :]
    own = group["own"].to_numpy() == block
    a, b = [], []
    for i in np.flatnonzero(own):
        rest = np.flatnonzero((labels != labels[i]) & (ids > ids[i] if late == block else ~own))
        rest = rest[(keys[rest] == keys[i]).argmax(1) == band]
        same = (bins[rest] == bins[i]) & (bins[i] > 0)
        filled = ((bins[rest] > 0) | (bins[i] > 0)).sum(1)
        alike = same.sum(1) >= least_shared(filled)
        b += ids[rest[alike]].tolist()
        a += [ids[i]] * (len(b) - len(a))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets have a similarity of 0.75 or more."""
    x = sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("x"), F.length("hashes").alias("nx"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("y"), F.length("hashes").alias("ny"))
    both = pairs.join(x, "a").join(y, "b").where("100 * least(nx, ny) >= 75 * greatest(nx, ny)")
    return both.select("a", "b", "x", "y").mapInArrow(_confirmed, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Link documents whose shingle sets have a similarity of 0.75 or more.

    ``docs`` needs doc_id (long, unique) and text; other columns and rows
    without doc_id are ignored. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links, itself included) and kept (doc_id = component_id). A
    null, empty or blank text has no shingles and links with nothing.

    Equal sets count as one. Of the others, all members of a bucket are
    compared with its smallest doc_id only, so pairs grow with the rows. A
    link between two members that both miss that document is found in a second
    step: in buckets that still hold several components, members of different
    ones are compared by sketches, block by block. Full sets confirm each link.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    found = stage(
        docs.mapInArrow(_documents, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "minhash"
    )
    some = found.where("n_shingles > 0")
    sets = stage(some.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), "minhash")
    rows = sets.select(F.col("first_id").alias("doc_id"), F.posexplode("bands").alias("band", "key"))
    hubs = rows.groupBy("band", "key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stage(rows.join(stage(hubs, "minhash"), ["band", "key"]), "minhash")

    wanted = members.select("doc_id").distinct()
    full = stage(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, hashes binary"), "minhash")
    stars = members.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stage(_confirm(stars, full), "minhash")
    reached = components(links)

    members = members.join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = stage(members.withColumn("component", F.coalesce("component", "doc_id")), "minhash")
    mixed = members.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    sketches = full.mapInArrow(_sketches, "doc_id long, sketch binary")
    open_members = members.join(mixed.where("low < high"), ["band", "key"]).join(sketches, "doc_id")
    open_members = block_pairs(open_members, "n", "doc_id", BLOCK)
    rest = open_members.groupBy("band", "key", "block", "late").applyInArrow(_alike, "a long, b long")
    links = links.unionByName(_confirm(stage(rest, "minhash"), full))
    reached = components(links)

    sets = sets.join(reached.withColumnRenamed("node", "first_id"), "first_id", "left")
    sets = sets.select("set_key", F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        found.drop("bands")
        .join(sets, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
