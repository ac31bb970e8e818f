"""Writing and reading the lake's CSV page files.

CSV text follows RFC 4180: a header line, fields quoted with `"` when they
hold a comma, a quote, a line break or an edge space, and quotes inside a
quoted field doubled. Spark's CSV source writes and reads this form with
`escape='"'`; multi-line records are read back with `multiLine`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A quoted empty field ("") is read as this marker and turned back into '',
# while an unquoted empty field reads as null: empty text and null stay apart.
EMPTY_MARK = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
}


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite", dynamic: bool = False
) -> None:
    """Write `df` as CSV files with a header line under `path`.

    With `dynamic`, an overwrite replaces only the partitions being written.
    """
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files written by `write_csv`, records spanning lines included.

    A quoted empty field reads as '' and an empty unquoted field as null.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("emptyValue", EMPTY_MARK)
    if schema:
        reader = reader.schema(schema)
    df = reader.csv(path)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in text})
