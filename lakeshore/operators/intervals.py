"""Integer position ranges: uncovered gaps and overlapping pairs, without a global sort.

`coverage_gaps` is a sweep line run as a distributed prefix sum: range
starts add one and range ends subtract one at their positions; the events
are range-partitioned by position and summed inside each partition, and a
table of per-partition totals (one row per partition, so bounded by the
partition count) turns the local sums into global ones. A position where the
running count drops to zero starts a gap that lasts until the next event.

`overlapping_pairs` joins ranges on the fixed-size position blocks they
touch, so only ranges that share a block are compared; each pair is kept in
the block where the overlap starts, so it is reported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coverage_gaps(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Maximal runs of positions between the smallest and largest covered one that no range covers.

    Ranges cover `start` to `end` inclusive. Output: gap_start, gap_end
    (inclusive) and positions, all BIGINT. Uses the session's checkpoint
    folder to fix the partitioning of the events.
    """
    r = ranges.select(F.col(start).cast("bigint").alias("a"), F.col(end).cast("bigint").alias("b"))
    events = r.select(F.explode(F.array(F.struct(F.col("a").alias("pos"), F.lit(1).alias("d")),
                                        F.struct((F.col("b") + 1).alias("pos"), F.lit(-1).alias("d")))).alias("e"))
    events = events.groupBy(F.col("e.pos").alias("pos")).agg(F.sum("e.d").alias("d"))
    parts = events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # Checkpointing fixes which partition holds which positions, so the two
    # passes below see the same partitions.
    events = events.repartitionByRange(int(parts), "pos").withColumn("pid", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("pid").orderBy("pos")
    swept = events.withColumns(
        {
            "local_sum": F.sum("d").over(local.rowsBetween(Window.unboundedPreceding, 0)),
            "local_next": F.lead("pos").over(local),
        }
    )
    totals = events.groupBy("pid").agg(F.sum("d").alias("total"), F.min("pos").alias("first_pos"))
    # One row per partition; the global order over it is cheap.
    by_pid = Window.orderBy("pid")
    offsets = totals.select(
        "pid",
        F.coalesce(F.sum("total").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.min("first_pos").over(by_pid.rowsBetween(1, Window.unboundedFollowing)).alias("next_first"),
    )
    swept = swept.join(F.broadcast(offsets), "pid")
    covered = F.col("local_sum") + F.col("offset")
    next_pos = F.coalesce(F.col("local_next"), F.col("next_first"))
    gaps = swept.where((covered == 0) & next_pos.isNotNull()).select(
        F.col("pos").alias("gap_start"), (next_pos - 1).alias("gap_end")
    )
    return gaps.withColumn("positions", F.col("gap_end") - F.col("gap_start") + 1)


def overlapping_pairs(ranges: DataFrame, key: str, start: str, end: str, block: int = 64) -> DataFrame:
    """Pairs of ranges that share a position, `key_a < key_b`, with the shared count.

    Ranges cover `start` to `end` inclusive; `key` identifies a range.
    """
    r = ranges.select(
        F.col(key).alias("k"), F.col(start).cast("bigint").alias("a"), F.col(end).cast("bigint").alias("b")
    )
    blocks = F.sequence(F.floor(F.col("a") / block), F.floor(F.col("b") / block))
    tagged = r.withColumn("blk", F.explode(blocks))
    left = tagged.alias("l")
    right = tagged.alias("r")
    pairs = left.join(
        right,
        (F.col("l.blk") == F.col("r.blk"))
        & (F.col("l.k") < F.col("r.k"))
        & (F.col("l.a") <= F.col("r.b"))
        & (F.col("r.a") <= F.col("l.b")),
    )
    overlap_start = F.greatest(F.col("l.a"), F.col("r.a"))
    pairs = pairs.where(F.floor(overlap_start / block) == F.col("l.blk"))
    return pairs.select(
        F.col("l.k").alias(f"{key}_a"),
        F.col("r.k").alias(f"{key}_b"),
        (F.least(F.col("l.b"), F.col("r.b")) - overlap_start + 1).alias("shared"),
    )
