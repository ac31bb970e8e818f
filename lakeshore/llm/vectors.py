"""Cleaning of vector columns, and their entries as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMBEDDINGS = "embeddings"


def usable(vector: str) -> Column:
    """Whether a vector is given and holds nothing but finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.col(vector).isNotNull() & finite


def widened(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Vectors of one length, that of the longest: shorter ones end in zeros. Returns that length too."""
    shortest, longest = df.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if shortest != longest:
        missing = F.array_repeat(F.lit(0), F.lit(longest) - F.size(vector)).cast(df.schema[vector].dataType)
        df = df.withColumn(vector, F.concat(vector, missing))
    return df, longest or 0


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(rows: np.ndarray) -> pa.Array:
    """A matrix as a list column, one list for each row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))


def total(parts: DataFrame, column: str, width: int) -> np.ndarray:
    """The sum of the arrays in a column, entry by entry, added up by Spark."""
    entries = parts.select(F.posexplode(column).alias("place", "part"))
    sums = entries.groupBy("place").agg(F.sum("part").alias("sum")).collect()
    out = np.zeros(width, dtype=np.int64 if all(isinstance(r["sum"], int) for r in sums) else np.float64)
    for row in sums:
        out[row["place"]] = row["sum"]
    return out


def batches_of(column: str, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of every batch that has any, as matrices."""
    for batch in batches:
        if len(batch):
            yield matrix(batch.column(column), width)
