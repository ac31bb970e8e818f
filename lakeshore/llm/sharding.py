"""Spread documents over a fixed number of shards of nearly equal size.

Documents with the same text stay together, so the things to place are groups
of any size. They are packed best-fit-decreasing: the largest group first, each
into the bin whose remaining room is tightest.

Placing millions of groups one after another can't be done by one task, so the
packing has two levels. First every task packs its own groups into bins of a
small fixed capacity. The capacity is a fixed fraction of a shard, so there are
at most a few ten thousand bins however large the corpus is; one task then
packs those into the shards in the same way.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.tables import documents, stored

SHARDS = 8

# Bins per shard that would exactly hold the corpus.
BINS_PER_SHARD = 1024

# Rows that one task numbers within a shard, on average.
ROWS_PER_BLOCK = 100_000


class Capacities:
    """Open bins ordered by remaining room, in a balanced tree of two levels.

    Inner nodes are the leaves' largest entries; a leaf that outgrows its size
    is split in half, so finding, adding and removing stay fast.
    """

    LEAF = 512

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.largest: list[tuple[int, int]] = []

    def add(self, room: int, bin_id: int) -> None:
        entry = (room, bin_id)
        i = min(bisect_left(self.largest, entry), len(self.leaves) - 1)
        leaf = self.leaves[i]
        insort(leaf, entry)
        if len(leaf) > self.LEAF:
            self.leaves[i : i + 1] = [leaf[: len(leaf) // 2], leaf[len(leaf) // 2 :]]
            self.largest[i : i + 1] = [self.leaves[i][-1], self.leaves[i + 1][-1]]
        else:
            self.largest[i : i + 1] = [leaf[-1]]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that still holds `size`."""
        i = bisect_left(self.largest, (size, -1))
        if i == len(self.largest):
            return None
        leaf = self.leaves[i]
        entry = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.largest[i] = leaf[-1]
        else:
            del self.largest[i]
            if len(self.leaves) > 1:
                del self.leaves[i]
        return entry

    def roomiest(self) -> tuple[int, int]:
        return self.take(self.largest[-1][0])


def pack(sizes: Iterator[int], capacity: int, bins: int | None = None) -> Iterator[int]:
    """The bin of each size, given in decreasing order.

    Without a number of `bins` a new one is opened whenever none has room. With
    it, what fits nowhere goes to the bin with the most room, which it overfills.
    """
    open_bins, opened = Capacities(), 0
    for opened in range(1, (bins or 0) + 1):
        open_bins.add(capacity, opened - 1)
    for size in sizes:
        found = open_bins.take(size)
        if not found and bins:
            found = open_bins.roomiest()
        elif not found:
            found, opened = (capacity, opened), opened + 1
        room, bin_id = found
        if bins or room > size:
            open_bins.add(room - size, bin_id)
        yield bin_id


def _packed(df: DataFrame, name: str, capacity: int, bins: int | None = None) -> DataFrame:
    """Add the bin of every row of each partition, which is sorted by falling `bytes`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[int] = []
        placed = pack(iter(waiting.pop, None), capacity, bins)
        for batch in batches:
            chosen = []
            for size in batch.column("bytes").to_pylist():
                waiting.append(size)
                chosen.append(next(placed))
            yield batch.append_column(name, pa.array(chosen, pa.int64()))

    return df.mapInArrow(run, f"{', '.join(f'`{n}` {t}' for n, t in df.dtypes)}, {name} long")


def shard_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row of (key, bytes) its `shard`, 0 to `shards - 1`. Keys are distinct.

    The shards' bytes differ by about a bin (a thousandth of a shard), unless a
    single group is larger than a shard.
    """
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    capacity = max(1, -(-total // (shards * BINS_PER_SHARD)))
    decreasing = [F.desc("bytes"), F.col("key")]
    binned = _packed(groups.sortWithinPartitions(*decreasing), "bin", capacity)
    binned = stored(binned.withColumn("task", F.spark_partition_id()), "sharding-bins")
    # Best fit leaves at most one bin of a task less than half full, so the bins number
    # at most twice the bins per shard times the shards, and one more for each task.
    bins = binned.groupBy("task", "bin").agg(F.sum("bytes").alias("bytes"))
    ordered = bins.repartition(1).sortWithinPartitions(F.desc("bytes"), "task", "bin")
    placed = _packed(ordered, "shard", -(-total // shards), shards).drop("bytes")
    return binned.join(placed, ["task", "bin"]).select("key", F.col("shard").cast("int").alias("shard"))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of every `shard` from 0 without a gap, as `slot`.

    Rows are dealt into blocks by a hash of `order`. Each block is numbered by
    itself and moved behind the rows of the shard's earlier blocks.
    """
    blocks = rows.count() // ROWS_PER_BLOCK + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = dealt.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy(*order)) - 1
    slots = dealt.withColumn("inside", inside).join(starts, ["shard", "block"])
    return slots.withColumn("slot", F.col("first") + F.col("inside")).drop("block", "first", "inside")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of eight shards with nearly equal bytes.

    A row's size is its text's UTF-8 bytes plus one; null texts form a group,
    and so do empty ones. Repeated rows are placed together, each with its own
    slot. Columns: doc_id, size, text_crc32, law, shard, slot, grown_shard
    (null: the shard count isn't part of the rule).
    """
    text = F.col("text")
    rows = documents(spark, root).select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.coalesce(F.sha2(text, 256), F.lit("")).alias("key"),
    )
    rows = stored(rows, "sharding-rows")
    shards = shard_groups(rows.groupBy("key").agg(F.sum("size").alias("bytes")))
    placed = numbered(rows.join(shards, "key").drop("key"), ["doc_id", "size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
