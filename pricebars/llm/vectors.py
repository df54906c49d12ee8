"""Near-duplicate vectors by an exact metric range join.

Two vectors of length 1 have a cosine of 0.93 or more exactly if their distance
is at most ``REACH``. Sampled pivots divide the vectors of a label into cells,
each vector in that of its nearest pivot. By the triangle inequality only
vectors near a cell's border can reach into it; those are copied to the
neighbouring cell. Cells are then joined independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.blocks import block_pairs
from pricebars.llm.components import components
from pricebars.sources.workspace import stage

COSINE = 0.93
REACH = float(np.sqrt(2 - 2 * COSINE)) + 1e-9
#: Vectors for each pivot, most pivots of all labels together, and vectors compared at once.
CELL, PIVOTS, BLOCK = 4096, 4096, 1024


def unit_rows(column: pa.Array) -> np.ndarray:
    """The column's vectors, which have equal sizes, scaled to length 1."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array(batch["pivots"].to_pylist(), object)
            for key in dict.fromkeys(keys.tolist()):
                rows = np.flatnonzero(keys == key)
                part = batch.take(pa.array(rows))
                pivots = shared.value.get(key)
                if pivots is None:
                    row, cell, home = np.arange(len(rows)), np.zeros(len(rows), np.int64), np.ones(len(rows), bool)
                else:
                    near = unit_rows(part["vector"]) @ pivots.T
                    nearest = near.argmax(1)
                    # How far the vector is from the border with each cell, along the line between the pivots.
                    apart = np.sqrt(np.maximum(2 - 2 * (pivots @ pivots.T), 1e-18))[nearest]
                    gap = (near[np.arange(len(near)), nearest][:, None] - near) / apart
                    # Of two cells, the one with the lower number joins the pairs across their border.
                    goes = (gap <= REACH) & (np.arange(len(pivots)) < nearest[:, None])
                    goes[np.arange(len(near)), nearest] = True
                    row, cell = np.nonzero(goes)
                    home = cell == nearest[row]
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell), pa.array(home)], [*part.schema.names, "cell", "home"])

    return run


def _links(group: pa.Table) -> pa.Table:
    """For each vector of two blocks of a cell: how many rows it links with, and the smallest id it reaches here."""
    block, late = group["block"][0].as_py(), group["late"][0].as_py()
    group = group.sort_by("id").combine_chunks()
    ids, copies, home = (group[x].to_numpy() for x in ("id", "copies", "home"))
    own = group["own"].to_numpy()
    x = unit_rows(group["vector"].combine_chunks())
    linked = x @ x.T >= COSINE
    linked &= home | home[:, None]
    if late != block:
        linked &= own != own[:, None]
    np.fill_diagonal(linked, False)
    links = linked @ copies
    keep = links > 0
    linked, place = linked[np.ix_(keep, keep)], np.arange(np.count_nonzero(keep))
    while len(place):
        reached = np.minimum(place, np.where(linked, place, len(place)).min(1))
        reached = reached[reached]
        if (reached == place).all():
            break
        place = reached
    ids = ids[keep]
    return pa.table({"id": ids, "links": links[keep], "root": ids[place]})


def vector_links(vectors: DataFrame) -> DataFrame:
    """Link vectors of the same label whose cosine is 0.93 or more.

    ``vectors`` needs vec_id (long, unique), embedding (array of numbers) and
    label; other columns and rows without vec_id are ignored. Returns for every row
    vec_id, n_links (rows linked directly), component_id (the smallest vec_id
    reachable by links, itself included) and kept (vec_id = component_id).
    Nothing links with a row whose label is null or whose vector is null,
    empty, zero or has a component that is null or not finite, nor do vectors
    of different sizes. Equal vectors are compared once and counted by their number.
    """
    number = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))  # one kind of zero
    rows = vectors.where("vec_id is not null").select("vec_id", "label", number.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumns({"usable": usable, "hash": F.xxhash64("vector")})
    points = rows.where("usable").groupBy("label", "hash", "vector")
    points = points.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    group = F.concat_ws("/", F.size("vector"), F.col("label").cast("string"))
    points = stage(points.withColumn("pivots", group), "vectors")

    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(CELL)) == 0).orderBy(F.xxhash64("id", "pivots"), "id")
    sample = sample.select("pivots", "vector").limit(PIVOTS).toArrow()
    chosen: dict[str, np.ndarray] = {}
    for key in set(sample["pivots"].to_pylist()):
        mine = sample.filter(pa.compute.equal(sample["pivots"], key))["vector"].combine_chunks()
        chosen[key] = np.unique(unit_rows(mine), axis=0)
    shared = vectors.sparkSession.sparkContext.broadcast(chosen)
    schema = "pivots string, id long, copies long, vector array<double>, cell long, home boolean"
    cells = stage(points.select("pivots", "id", "copies", "vector").mapInArrow(_cells(shared), schema), "vectors")
    sizes = cells.groupBy("pivots", "cell").agg(F.count("*").alias("size"))
    pairs = block_pairs(cells.join(sizes, ["pivots", "cell"]), "size", "id", BLOCK)
    found = pairs.groupBy("pivots", "cell", "block", "late").applyInArrow(_links, "id long, links long, root long")
    found = stage(found, "vectors")

    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    points = points.select(F.col("label").alias("l"), F.col("hash").alias("h"), F.col("vector").alias("v"), "id", "copies")
    points = points.join(counts, "id", "left").join(reached.withColumnRenamed("node", "id"), "id", "left")
    same = F.col("usable") & (F.col("label") == F.col("l")) & (F.col("hash") == F.col("h")) & (F.col("vector") == F.col("v"))
    component = F.coalesce("component", "id", "vec_id")
    return rows.join(points, same, "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors of the embeddings table."""
    return vector_links(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
