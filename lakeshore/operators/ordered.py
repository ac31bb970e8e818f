"""Values carried along a global order without a single-task window.

A window over the whole table (no partition key), or over a key that may
hold a large share of the rows, runs in one task. These operators instead
range-partition the rows by the order columns, so even one hot key spreads
over several partitions, compute the window inside each partition, and fix
up partition boundaries with a table holding one row per partition (its size
is bounded by the partition count, so broadcasting it is safe). The
range-partitioned rows are checkpointed to the session's checkpoint folder,
which fixes the partition of every row for the passes that follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _partitioned(df: DataFrame, order: Sequence[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return ranged.withColumn("_pid", F.spark_partition_id()).checkpoint()


def max_before(df: DataFrame, order: Sequence[str], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add `name` = the greatest `value` over all rows strictly before each row in `order`.

    `order` must be unique per row. The first row gets null.
    """
    parts = _partitioned(df, order, partitions)
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_local", F.max(value).over(local))
    per_part = parts.groupBy("_pid").agg(F.max(value).alias("_part_max"))
    before = per_part.select(
        "_pid",
        F.max("_part_max").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = parts.join(F.broadcast(before), "_pid", "left")
    return joined.withColumn(name, F.greatest("_local", "_carry")).drop("_pid", "_local", "_carry")


def previous_in_group(
    df: DataFrame, group: str, order: Sequence[str], values: Sequence[str], prefix: str = "prev_", partitions: int | None = None
) -> DataFrame:
    """Add `prefix + v` for each of `values`, taken from the previous row of the same group.

    Rows are ordered by (`group`, *`order`), which must be unique per row; the
    first row of each group gets nulls. A group may span partitions.
    """
    keys = [group, *order]
    parts = _partitioned(df, keys, partitions)
    local = Window.partitionBy("_pid").orderBy(*keys)
    parts = parts.withColumns({f"_l_{c}": F.lag(c).over(local) for c in [group, *values]})
    parts = parts.withColumn("_first", F.row_number().over(local) == 1)
    # Fields are named by position, as a value column may also be an order key.
    last_row = F.struct(
        *[F.col(c).alias(f"k{i}") for i, c in enumerate(keys)], *[F.col(c).alias(f"v{i}") for i, c in enumerate(values)]
    )
    last = parts.groupBy("_pid").agg(F.max(last_row).alias("_last"))
    # The last row of the nearest non-empty partition before each partition.
    carry = last.select(
        "_pid",
        F.last("_last", ignorenulls=True).over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias(
            "_carry"
        ),
    )
    joined = parts.join(F.broadcast(carry), "_pid", "left")
    prev_group = F.when(F.col("_first"), F.col("_carry.k0")).otherwise(F.col(f"_l_{group}"))
    same = F.coalesce(prev_group == F.col(group), F.lit(False))
    out = joined.withColumns(
        {
            f"{prefix}{c}": F.when(
                same, F.when(F.col("_first"), F.col(f"_carry.v{i}")).otherwise(F.col(f"_l_{c}"))
            )
            for i, c in enumerate(values)
        }
    )
    return out.drop("_pid", "_first", "_carry", *[f"_l_{c}" for c in [group, *values]])
