"""Row numbering without moving a whole table into one task.

`with_row_ids` numbers the rows of a table densely from 1 in a stable order:
each task numbers its own partition, and a table of per-partition counts
(one row per partition, so its size is bounded by the partition count, not
the data) turns those into global offsets. The input must partition
deterministically, as a file scan or a checkpointed table does.

`positions` numbers a small ordered table, such as one row per distinct value
of a categorical column, with `row_number` over a global order.
`first_rows_in_order` serves page requests (limit after offset): it sorts the
table across range partitions and numbers it with `with_row_ids`, so no task
holds more than its own partition, however deep the page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_row_ids(df: DataFrame, name: str = "row_number") -> DataFrame:
    """Add a dense 1-based BIGINT id; the same row always gets the same id."""
    tagged = df.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    # Within a partition, monotonically_increasing_id counts up from pid << 33.
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1)
        .drop("_pid", "_mid", "_local", "_off")
    )


def positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small table from 1 in the given total order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_rows_in_order(df: DataFrame, order: Sequence[Column], offset: int, limit: int, name: str = "position") -> DataFrame:
    """Rows numbered `offset` to `offset + limit - 1` (0-based) in the given order.

    The order must be total (no ties) for the page to be well defined.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    # The checkpoint fixes each row's partition, as `with_row_ids` requires.
    numbered = with_row_ids(df.orderBy(*order).checkpoint(), "_row")
    wanted = (F.col("_row") > offset) & (F.col("_row") <= offset + limit)
    return numbered.where(wanted).withColumn(name, F.col("_row") - 1).drop("_row")
