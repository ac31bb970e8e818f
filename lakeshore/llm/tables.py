"""Reading corpus tables and computing columns from texts in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from lakeshore.tables import read_table
from lakeshore.workspace import stored, stored_alone

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
LABELS = "labels"

__all__ = ["BENCHMARK", "DOCUMENTS", "LABELS", "documents", "map_texts", "stored", "stored_alone"]

# Bytes of text that one call into numpy code handles at a time.
SLICE_BYTES = 8 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DOCUMENTS)


def map_texts(
    df: DataFrame,
    text: str,
    schema: str,
    rows: Callable[[list[bytes | None]], dict[str, object]],
    keep_text: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed in Python from the UTF-8 bytes of a text column.

    `df` must hold only the columns to carry along and the text, which is
    dropped unless `keep_text` is set. `rows` gets a list of texts of up to
    `slice_bytes` in all (a longer text comes alone) and returns one array per
    added column; `schema` names and types those columns as SQL does.
    """
    carried = [c for c in df.columns if keep_text or c != text]
    out = df.select(*carried).schema
    added = df.sparkSession.createDataFrame([], schema).schema
    for field in added:
        out = out.add(field)

    types = [to_arrow_type(field.dataType) for field in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).cast(pa.binary())
            keep = batch.select(carried)
            for start, stop in slices(texts, slice_bytes):
                columns = rows(texts[start:stop].to_pylist())
                part = keep.slice(start, stop - start)
                made = [pa.array(columns[name], kind) for name, kind in zip(added.names, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*carried, *added.names])

    return df.mapInArrow(run, out)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch of texts into runs of at most so many bytes, or of one text."""
    start = size = 0
    for i, value in enumerate(texts):
        n = value.as_buffer().size if value.is_valid else 0
        if i > start and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)
