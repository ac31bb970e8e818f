"""Group vectors that point in nearly the same direction, and keep one of each group.

Spherical k-means cuts the directions into cells, about as many as the square
root of the number of vectors. A vector belongs to the cell with the nearest
centre; where another cell is almost as near, it is a guest there too, so that
close vectors on two sides of a border still meet. Guests only go to cells with
a lower number, so that no two vectors meet twice. Within a cell, all vectors of
one label are compared by matrix products of blocks of bounded size. A block
pair reports only how many links each vector has and which vectors hang
together, never the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from lakeshore.llm.components import connected_components
from lakeshore.llm.tables import stored
from lakeshore.llm.vectors import EMBEDDINGS, lists, matrix, usable, widened
from lakeshore.tables import read_table

# Cosine from which two vectors are linked.
LEAST_COSINE = 0.93

# The square root of the number of vectors is so many times the number of cells.
CELL_FACTOR = 8

# The centres are fitted in so many steps to about this many vectors for each.
STEPS, VECTORS_PER_CENTRE = 5, 64

# A vector is a guest in cells whose border with its own is within this distance.
# Linked vectors are up to 0.37 apart, but in many dimensions little of it lies across a border.
BORDER = 0.1

# Numbers in a block of vectors, about.
BLOCK = 1 << 18


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.maximum(abs(rows).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny)


def centres(vectors: DataFrame, width: int, cells: int, n: int) -> np.ndarray:
    """Fit the centres of cells to a part of `n` vectors that their ids choose."""
    chance = F.pmod(F.xxhash64("node"), F.lit(1 << 30))
    share = min(1.0, cells * VECTORS_PER_CENTRE / n)
    sample = stored(vectors.where(chance < math.ceil(share * (1 << 30))).select("node", "vector"), "centre-sample")
    first = sample.orderBy(F.xxhash64(F.lit("first"), "node"), "node").limit(cells).select("vector").collect()
    found = unit(np.array([r["vector"] for r in first]).reshape(-1, width))
    for _ in range(STEPS):
        now = found

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(now)
            for batch in batches:
                rows = unit(matrix(batch.column("vector"), width))
                np.add.at(sums, (rows @ now.T).argmax(axis=1), rows)
            used = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), lists(sums[used])], ["cell", "sum"])

        def joined(table: pa.Table) -> pa.Table:
            sums = matrix(table.column("sum").combine_chunks(), width).sum(axis=0)
            return pa.table({"cell": table.column("cell")[:1], "sum": lists(sums[None])})

        parts = sample.select("vector").mapInArrow(summed, "cell long, sum array<double>")
        found = now.copy()
        for row in parts.groupBy("cell").applyInArrow(joined, "cell long, sum array<double>").collect():
            if any(row["sum"]):
                found[row["cell"]] = unit(np.array([row["sum"]]))[0]
    return found


def placed(vectors: DataFrame, width: int, middles: np.ndarray) -> DataFrame:
    """Every vector in its own cell (`home`) and in those where it is a guest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = np.sqrt(np.maximum(2 - 2 * middles @ middles.T, 1e-12))
        step = max(1, (1 << 22) // len(middles))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                rows = unit(matrix(part.column("vector"), width))
                near = rows @ middles.T
                own = near.argmax(axis=1)
                to_border = (near[np.arange(len(rows)), own][:, None] - near) / apart[own]
                there = (to_border <= BORDER) & (np.arange(len(middles)) < own[:, None])
                there[np.arange(len(rows)), own] = True
                row, cell = np.nonzero(there)
                carried = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*carried.columns, pa.array(cell), pa.array(own[row] == cell)], [*carried.schema.names, "cell", "home"]
                )

    vectors = vectors.select("label", "node", "copies", "vector")
    added = [StructField("cell", LongType()), StructField("home", BooleanType())]
    return vectors.mapInArrow(run, StructType([*vectors.schema.fields, *added]))


def hanging_together(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the connected groups of a boolean table's rows and columns; -1 without any link."""
    rows, columns = (np.full(n, -1) for n in linked.shape)
    waiting = linked.any(axis=1)
    for first in np.flatnonzero(waiting):
        if rows[first] >= 0:
            continue
        new = np.array([first])
        while new.size:
            rows[new] = first
            reached = np.flatnonzero(linked[new].any(axis=0) & (columns < 0))
            columns[reached] = first
            new = np.flatnonzero(linked[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def compared(left: pa.StructScalar, right: pa.StructScalar, same: bool, width: int, least: float) -> pa.RecordBatch:
    """Links between two blocks: for each vector that has any their number and one vector of its group."""
    sides = [s.values for s in (left, right)]
    nodes, copies, home = ([s.field(c).to_numpy(zero_copy_only=False) for s in sides] for c in ("node", "copies", "home"))
    rows = [unit(matrix(s.field("vector"), width)) for s in sides]
    linked = rows[0] @ rows[1].T >= least
    # Two guests of a cell meet elsewhere.
    linked &= home[0][:, None] | home[1]
    if same:
        linked = np.triu(linked, 1)
    groups = hanging_together(linked)
    counts = [linked @ copies[1], copies[0] @ linked]
    has = [g >= 0 for g in groups]
    columns = (
        np.concatenate([x[h] for x, h in zip(values, has, strict=True)])
        for values in (nodes, counts, [nodes[0][g] for g in groups])
    )
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "links", "near"])


def cell_links(members: DataFrame, width: int, least: float) -> DataFrame:
    """Compare all vectors that share a label and a cell: (node, links, near) for each block pair."""
    key = ["label", "cell"]
    sizes = stored(members.groupBy(*key).agg((F.floor(F.count("node") * width / BLOCK) + 1).alias("blocks")), "cell-sizes")

    def packed(some: DataFrame) -> DataFrame:
        rows = members.join(some, key).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        row = F.struct("node", "copies", "home", "vector")
        return rows.groupBy(*key, "blocks", "block").agg(F.collect_list(row).alias("rows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = "right" not in batch.schema.names
            for a, b in zip(batch.column("left"), batch.column("left" if same else "right"), strict=True):
                yield compared(a, b, same, width, least)

    schema = "node long, links long, near long"
    large = stored(packed(sizes.where("blocks > 1")), "cell-blocks")
    within = packed(sizes.where("blocks = 1")).select("rows").union(large.select("rows"))
    # Every two blocks of a large cell are a row of their own, found by the later block.
    later = F.explode(F.sequence(F.col("block") + 1, F.col("blocks") - 1)).alias("block")
    first = large.where("block < blocks - 1").select(*key, F.col("rows").alias("left"), later)
    pairs = first.join(large.select(*key, "block", F.col("rows").alias("right")), [*key, "block"])
    return (
        within.select(F.col("rows").alias("left")).mapInArrow(run, schema).union(pairs.select("left", "right").mapInArrow(run, schema))
    )


def similar_vectors(df: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Group (vec_id, label, embedding) by links between vectors of one label with at least that cosine.

    Returns vec_id, n_links (other rows linked directly) and component_id, the
    smallest vec_id reachable. Rows without a label, and vectors that are
    missing, zero or hold a missing or infinite entry are linked with nothing.
    Equal vectors are linked with each other and compared with others once; a
    vector shorter than others ends in zeros. Where different vectors share a
    vec_id, links of one count for the other.
    """
    good = F.col("label").isNotNull() & usable("embedding") & F.exists("embedding", lambda c: c != 0)
    rows = df.select("vec_id", "label", "embedding", F.coalesce(good, F.lit(False)).alias("good"))
    vectors, width = widened(rows.where("good").select("vec_id", "label", F.col("embedding").alias("vector")), "vector")
    identity = F.struct(*(F.xxhash64(F.lit(i), "label", "vector") for i in range(2))).alias("identity")
    vectors = vectors.select("vec_id", "label", "vector", identity)
    known = stored(vectors.select("vec_id", "identity"), "vector-identities")
    classes = vectors.groupBy("identity").agg(
        F.min("vec_id").alias("node"), F.count("vec_id").alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector")
    )
    classes = stored(classes, "distinct-vectors")
    n = classes.count()
    none = rows.where("NOT good").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not n:
        return none
    cells = math.ceil(math.sqrt(n) / CELL_FACTOR)
    members = placed(classes, width, centres(classes, width, cells, n))
    links = stored(cell_links(members, width, least_cosine), "vector-links")
    groups = connected_components(links.select("node", "near"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    own = classes.select("identity", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
    own = own.select(
        "identity",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return known.join(own, "identity").select("vec_id", "n_links", "component_id").union(none)


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's group of near-duplicates, and whether it is the one to keep.

    Columns: vec_id, n_links, component_id, kept.
    """
    found = similar_vectors(read_table(spark, root, EMBEDDINGS))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
