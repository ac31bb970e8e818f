"""Normalising measures by their table-wide maxima and labelling extremes.

The maxima are one aggregate over the whole table, used as a scalar subquery:
Spark computes it once as its own job and folds the values into the
projection, so no join is planned and the main scan stays one
whole-stage-codegen pipeline. Labels compare a row's values inside an array
of structs, which keeps every step a built-in expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_maxima(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding the maximum of each column over the whole table (nulls skipped)."""
    return df.agg(*[F.max(c).alias(c) for c in columns])


def normalize_by_max(df: DataFrame, columns: Sequence[str], suffix: str = "_norm") -> DataFrame:
    """Add `<c><suffix> = c / max(c)` for each column, keeping the originals.

    The maximum is signed and global; no minimum is subtracted and nothing is
    rounded. A null value, a null maximum or a zero maximum gives null.
    """
    maxima = column_maxima(df, columns).select(F.struct(*columns).alias("m")).scalar()
    # One subquery column, read field by field: referencing the subquery once
    # per measure would plan one scan per measure.
    with_max = df.withColumn("_maxima", maxima)
    return with_max.withColumns(
        {f"{c}{suffix}": F.try_divide(F.col(c).cast("double"), F.col("_maxima")[c].cast("double")) for c in columns}
    ).drop("_maxima")


def measure_pairs(columns: Sequence[str], suffix: str = "_norm") -> Column:
    """The row's non-null normalised values as (value, index, name) structs.

    The declared index sits between value and name, so struct ordering breaks
    ties by declared order rather than alphabetically.
    """
    pairs = F.array(
        *[
            F.struct(
                F.col(f"{c}{suffix}").alias("value"),
                F.lit(i).alias("index"),
                F.lit(c).alias("measure"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return F.filter(pairs, lambda p: p["value"].isNotNull())


def weakest_measure(columns: Sequence[str], suffix: str = "_norm") -> Column:
    """Name of the smallest normalised value; the first in declared order on ties."""
    return F.array_min(measure_pairs(columns, suffix))["measure"]


def strongest_measure(columns: Sequence[str], suffix: str = "_norm") -> Column:
    """Name of the largest normalised value; the last in declared order on ties."""
    return F.array_max(measure_pairs(columns, suffix))["measure"]


def label_extremes(df: DataFrame, columns: Sequence[str], suffix: str = "_norm") -> DataFrame:
    """Add `weakest` and `strongest` from already normalised columns.

    Null values are skipped; when all are null both labels are null.
    """
    return df.withColumns(
        {
            "weakest": weakest_measure(columns, suffix),
            "strongest": strongest_measure(columns, suffix),
        }
    )


def rank_measures(df: DataFrame, columns: Sequence[str], suffix: str = "_norm", id_col: str = "row_number") -> DataFrame:
    """One row per (row, non-null normalised measure), ranked from weakest up.

    `id_col` must already identify the input row. Equal values keep the
    declared order of the columns.
    """
    ranked = F.array_sort(measure_pairs(columns, suffix))
    return df.select(id_col, F.posexplode(ranked).alias("pos", "pair")).select(
        id_col,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("pair.measure").alias("measure"),
        F.col("pair.value").alias("value"),
    )
