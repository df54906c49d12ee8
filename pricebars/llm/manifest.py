"""A Merkle tree over a documents table, for checking single documents against one root hash.

Every document is a leaf. The documents of each language form a tree in order
of doc_id; the trees' tops, in order of language, form the last tree. A node is
the SHA-256 of its two children's hexadecimal hashes, or of one child where a
level has an odd number.

Only every eighth level is stored. A node there stands for an aligned subtree
of up to 256 stored descendants, from which the levels between are computed
again when a proof needs them. Subtrees have a bounded size, so neither
building nor proving gathers a language in one place. Tables hold hashes as
their 32 bytes, and a proof as those of all its siblings, one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.operators.numbering import number_rows
from pricebars.sources.workspace import stage

#: Levels from one stored level to the next.
STEP = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: A tree's name, the node's place in its level, the number of nodes there, and the node's hash.
NODES = "tree string, place long, size long, hash binary"


def leaf_hash(fields: list[str] = FIELDS) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes, so that no two different rows read the same."""
    texts = [F.col(x).cast("string") for x in fields]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _parent(children: bytes) -> bytes:
    return sha256(children.hex().encode()).digest()


def climb(nodes: list[bytes], size: int, step: int) -> Iterator[list[bytes]]:
    """Up to ``step`` levels above a subtree's lowest one, which comes first; that whole level has ``size`` nodes."""
    for _ in range(step):
        yield nodes
        if size == 1:
            return
        nodes, size = [_parent(b"".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)], -(-size // 2)
    yield nodes


def fold(node: bytes, place: int, size: int, siblings: bytes) -> tuple[bytes, bytes]:
    """The top of a tree, from one node of a level with ``size`` nodes and its siblings; then the siblings left over."""
    while size > 1:
        if place + 1 < size or place % 2:
            sibling, siblings = siblings[:32], siblings[32:]
            node = sibling + node if place % 2 else node + sibling
        node, place, size = _parent(node), place // 2, -(-size // 2)
    return node, siblings


def _sorted_subtree(group: pa.Table) -> tuple[list[int], list[bytes], int, str | None]:
    rows = sorted(zip(group["place"].to_pylist(), group["hash"].to_pylist()))
    return [x[0] for x in rows], [x[1] for x in rows], group["size"][0].as_py(), group["tree"][0].as_py()


def _top(step: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        places, nodes, size, tree = _sorted_subtree(group)
        *_, top = climb(nodes, size, step)
        columns = [pa.array([tree], pa.string()), [places[0] >> step], [-(-size >> step)], top]
        return pa.table(columns, ["tree", "place", "size", "hash"])

    return run


def _siblings(step: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        places, nodes, size, tree = _sorted_subtree(group)
        *levels, _ = climb(nodes, size, step)
        found = [
            b"".join(level[i >> k ^ 1] for k, level in enumerate(levels) if i >> k ^ 1 < len(level))
            for i in range(len(places))
        ]
        columns = [pa.array([tree] * len(places), pa.string()), places, found]
        return pa.table(columns, ["tree", "place", "siblings"])

    return run


def _by_subtree(nodes: DataFrame, apply: Callable[[pa.Table], pa.Table], schema: str, step: int) -> DataFrame:
    subtree = F.shiftright("place", step).alias("subtree")
    return nodes.where("size > 1").select("tree", "place", "size", "hash", subtree).groupBy("tree", "subtree").applyInArrow(apply, schema)


def stored_levels(nodes: DataFrame, step: int) -> list[DataFrame]:
    """Every ``step``-th level of the trees over ``nodes``, which come first; a tree ends where it has one node."""
    levels = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(stage(_by_subtree(levels[-1], _top(step), NODES, step), "manifest"))
        size = -(-size >> step)
    return levels


def proofs(levels: list[DataFrame], step: int) -> DataFrame:
    """tree, place and siblings up to the tree's top for every node of the lowest level."""
    above = None
    for nodes in reversed(levels):
        tops = nodes.where("size = 1").select("tree", "place", F.lit(b"").alias("siblings"))
        if above is None:
            above = tops
            continue
        # Siblings below the next stored level, then those above it.
        below = _by_subtree(nodes, _siblings(step), "tree string, place long, siblings binary", step).alias("below")
        parent = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("siblings").alias("_above"))
        joined = below.join(parent, F.col("tree").eqNullSafe(F.col("_tree")) & (F.shiftright("place", step) == F.col("_place")))
        above = joined.select("tree", "place", F.concat("siblings", "_above").alias("siblings")).unionByName(tops)
        above = stage(above, "manifest")
    return above


def _copies(docs: DataFrame, fields: list[str], *more: str) -> DataFrame:
    """doc_id, leaf and which of the rows with that id it is, in order of their leaves."""
    leaves = stage(docs.select("doc_id", *more, leaf_hash(fields).alias("leaf")), "manifest")
    repeated = leaves.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_doc_id"))
    repeated = stage(repeated, "manifest")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    again = number_rows(leaves.join(repeated, same, "left_semi"), ["leaf"], ["doc_id"], "copy")
    return leaves.join(repeated, same, "left_anti").withColumn("copy", F.lit(0).cast("long")).unionByName(again)


def document_proofs(docs: DataFrame, fields: list[str] = FIELDS, step: int = STEP) -> DataFrame:
    """Build the trees over ``docs`` and prove every document.

    ``docs`` needs doc_id (long), lang and the ``fields`` to protect; other
    columns are ignored. Returns doc_id, copy (0, or more where rows share an
    id), leaf, subroot, root and the proof: place and size of its language's
    level and of the last tree's, and all siblings from the leaf to the root.
    Null is a language of its own, null fields differ from empty ones, and
    texts are hashed whole. No documents give no rows. Every ``step``-th level is
    stored.
    """
    leaves = number_rows(_copies(docs, fields, "lang"), ["doc_id", "leaf"], ["lang"])
    sizes = leaves.groupBy("lang").agg(F.count("*").alias("size"))
    sizes = sizes.withColumnRenamed("lang", "tree")
    leaves = leaves.withColumnRenamed("lang", "_lang").join(sizes, F.col("_lang").eqNullSafe(F.col("tree")))
    leaves = stage(leaves.select("doc_id", "copy", "leaf", "tree", "place", "size"), "manifest")
    levels = stored_levels(leaves.select("tree", "place", "size", F.col("leaf").alias("hash")), step)
    below = proofs(levels, step)

    tops = levels[0].where("size = 1")
    for level in levels[1:]:
        tops = tops.unionByName(level.where("size = 1"))
    tops = number_rows(tops.select(F.col("tree").alias("lang"), F.col("hash").alias("subroot")), ["lang"])
    tops = tops.withColumn("size", F.lit(tops.count()).cast("long")).withColumn("tree", F.lit(None).cast("string"))
    last = stored_levels(tops.select("tree", "place", "size", F.col("subroot").alias("hash")), step)
    root = last[-1].select(F.col("hash").alias("root"))
    above = tops.select("lang", "subroot", F.col("place").alias("top_place"), F.col("size").alias("top_size"))
    above = above.join(proofs(last, step).select(F.col("place").alias("top_place"), F.col("siblings").alias("_above")), "top_place")
    above = above.join(F.broadcast(root))  # one row

    place = below.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "siblings")
    found = leaves.join(place, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("place") == F.col("_place")))
    found = found.join(above, F.col("tree").eqNullSafe(F.col("lang")))
    return found.select(
        "doc_id", "copy", "leaf", "subroot", "root", "place", "size", "top_place", "top_size",
        F.concat("siblings", "_above").alias("siblings"),
    )


def _fold_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["leaf", "place", "size", "top_place", "top_size", "siblings"]
    for batch in batches:
        roots = []
        for leaf, place, size, top_place, top_size, siblings in zip(*(batch[x].to_pylist() for x in names)):
            if leaf is not None:
                leaf, siblings = fold(leaf, place, size, siblings)
                leaf, _ = fold(leaf, top_place, top_size, siblings)
            roots.append(leaf)
        kept = [x for x in batch.schema.names if x not in names[1:]]
        yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), pa.array(roots, pa.binary())], [*kept, "folded_root"])


def verify_documents(docs: DataFrame, proven: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Check documents against proofs that :func:`document_proofs` made earlier.

    Returns doc_id, copy, folded_root (what the document as it is now and its
    siblings lead to) and verified (whether that is the root) for every proven
    document. A missing one has no folded_root and is not verified. Rows that
    share an id are matched in order of their hashes.
    """
    now = _copies(docs, fields).select(F.col("doc_id").alias("_doc_id"), F.col("copy").alias("_copy"), "leaf")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("copy") == F.col("_copy"))
    joined = proven.drop("leaf", "subroot").join(now, same, "left").drop("_doc_id", "_copy")
    found = joined.select("doc_id", "copy", "root", "leaf", "place", "size", "top_place", "top_size", "siblings").mapInArrow(
        _fold_all, "doc_id long, copy long, root binary, leaf binary, folded_root binary"
    )
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return found.select("doc_id", "copy", "folded_root", verified)
