"""Whiten vectors: turn them into uncorrelated components of unit variance.

The directions come from the singular values of the centred rows, never from
their covariance matrix, so that none of their precision is lost by squaring.
Every task reduces its rows to a triangle by QR decomposition, block by block,
and triangles are joined in the same way; the last one is as wide as a vector,
whatever the number of rows. Householder reflections make it bidiagonal, the
differential qd algorithm with shifts (Fernando and Parlett 1994) finds its
singular values, and twisted factorisations give their directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from lakeshore.llm.tables import stored
from lakeshore.llm.vectors import EMBEDDINGS, batches_of, lists, matrix, total, usable, widened
from lakeshore.tables import read_table

COMPONENTS = 16

# Entries are rounded down to steps of 1/64 and moved to positive numbers.
STEPS, OFFSET = 64, 1_000_000

# Triangles that one task joins, about.
TRIANGLES = 64

# A component whose variance is below this share of the largest one is rounding noise.
NOISE = 1e-20

# Directions closer than this in variance, as a share of the largest one, are kept apart explicitly.
CLOSE = 1e-3

EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """What was learnt from `n` vectors with the given exact sums of each entry.

    `directions` has one column per component, `variances` falls from the first
    component on, and `spread` is the variance over all directions together.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    spread: float

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.sums, self.n) @ self.directions / np.sqrt(self.variances)


def centred(rows: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Integer rows less their mean. Whole parts are subtracted first, which is exact."""
    whole = sums // n
    return (rows - whole) - (sums - whole * n) / n


def reflection(x: np.ndarray) -> np.ndarray:
    """The unit vector whose mirror plane turns `x` onto the first axis."""
    w = x.copy()
    w[0] += math.copysign(np.linalg.norm(x), x[0])
    norm = np.linalg.norm(w)
    return w / norm if norm else w


def bidiagonal(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and superdiagonal of B = U'RV, and V, for a square matrix R."""
    a, v = triangle.copy(), np.eye(len(triangle))
    for k in range(len(a)):
        w = reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k + 2 < len(a):
            w = reflection(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, int]:
    """One dqds step. It fails at the returned index if the last difference is negative."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return new_q, new_e, d, i
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift if new_q[i] else q[i + 1] - shift
    return [*new_q, d], new_e, d, len(e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first."""
    q, e, moved, found = [*np.square(diagonal).tolist()], [*np.square(above).tolist()], 0.0, []
    while q:
        if not e or e[-1] <= EPS**2 * (moved + q[-1]) or moved + q[-1] + e[-1] == 0:
            found.append(moved + q.pop())
            e = e[:-1]
            continue
        # The smaller eigenvalue of the last two rows is close to the smallest of all, but not below it.
        a, b, c = q[-2] + e[-1], q[-1], e[-1] * q[-1]
        shift = max(0.0, (a * b - c) / ((a + b) / 2 + math.sqrt((a - b) ** 2 / 4 + c)))
        for attempt in range(5):
            new_q, new_e, d, at = shifted(q, e, shift)
            if d >= 0:
                break
            # A failure in the last row tells how far the shift went too far.
            shift = max(0.0, shift + d) if at == len(e) and attempt < 2 else shift / 4 if attempt < 3 else 0.0
        q, e, moved = new_q, new_e, moved + shift
    return np.sort(found)[::-1]


def twisted(main: np.ndarray, off: np.ndarray, value: float) -> np.ndarray:
    """A unit vector that the tridiagonal matrix stretches by `value`.

    The matrix less `value` is factorised from both ends; where they meet with
    the smallest remainder, the vector is largest.
    """
    n, least = len(main), EPS * (abs(main).max() + EPS)
    down, up = main - value, main - value
    for i in range(n - 1):
        down[i] = down[i] or least
        down[i + 1] -= off[i] ** 2 / down[i]
    for i in range(n - 1, 0, -1):
        up[i] = up[i] or least
        up[i - 1] -= off[i - 1] ** 2 / up[i]
    middle = int(np.argmin(abs(down + up - (main - value))))
    z = np.zeros(n)
    z[middle] = 1
    for i in range(middle - 1, -1, -1):
        z[i] = -off[i] * z[i + 1] / down[i]
    for i in range(middle, n - 1):
        z[i + 1] = -off[i] * z[i] / up[i + 1]
    return z / np.linalg.norm(z)


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for its largest squared singular values.

    Vectors of nearly equal values may come out alike. They are made orthogonal,
    and one that has nothing left is found anew by inverse iteration.
    """
    main = np.square(diagonal)
    main[1:] += np.square(above)
    off = diagonal[:-1] * above
    dense = np.diag(main) + np.diag(off, 1) + np.diag(off, -1)
    random = np.random.default_rng(0)
    out = np.zeros((len(main), len(values)))
    for i, value in enumerate(values):
        near = out[:, :i][:, values[:i] - value <= CLOSE * values[0]]
        z = twisted(main, off, value)
        for _ in range(20):
            rest = z - near @ (near.T @ z)
            rest -= near @ (near.T @ rest)
            if np.linalg.norm(rest) > 0.9:
                break
            start = random.standard_normal(len(z)) if np.linalg.norm(rest) < 1e-6 else rest
            start -= near @ (near.T @ start)
            z = np.linalg.solve(dense - (value + 4 * EPS * values[0]) * np.eye(len(z)), start / np.linalg.norm(start))
            z /= np.linalg.norm(z)
        out[:, i] = rest / np.linalg.norm(rest)
    return out


def triangles(df: DataFrame, column: str, width: int, centre: tuple[np.ndarray, int] | None = None) -> DataFrame:
    """Reduce the rows of every partition to one triangle with the same singular values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, width))
        for rows in batches_of(column, width, batches):
            if centre:
                rows = centred(rows, *centre)
            triangle = np.linalg.qr(np.vstack([triangle, rows]), mode="r")
        if len(triangle):
            yield pa.RecordBatch.from_arrays([lists(triangle)], ["row"])

    return df.select(column).mapInArrow(run, "row array<double>")


def fit(points: DataFrame, column: str, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Learn the directions of most variance from vectors of integers; None without vectors.

    Equal rows count as often as they occur. There are fewer components than
    asked for if the vectors vary in fewer directions.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(width + 1, dtype=np.int64)
        for rows in batches_of(column, width, batches):
            sums += [*rows.sum(axis=0), len(rows)]
        yield pa.RecordBatch.from_arrays([lists(sums[None])], ["sums"])

    *sums, n = total(points.select(column).mapInArrow(added, "sums array<long>"), "sums", width + 1).tolist()
    if not n or not width:
        return None
    sums = np.array(sums, dtype=np.int64)
    reduced = stored(triangles(points, column, width, (sums, n)), "triangles")
    while (rows := reduced.count()) > TRIANGLES * width:
        reduced = stored(triangles(reduced.repartition(math.ceil(rows / (TRIANGLES * width))), "row", width), "triangles")
    last = np.linalg.qr(np.array([r["row"] for r in reduced.collect()]), mode="r")
    square = np.zeros((width, width))
    square[: len(last)] = last
    diagonal, above, turned = bidiagonal(square / math.sqrt(n))
    values = squared_singular_values(diagonal, above)
    top = values[:components]
    top = top[top > NOISE * max(values[0], 1)]
    return Whitening(n, sums, turned @ directions(diagonal, above, top), top, float(values.sum()))


def identity_error(points: DataFrame, column: str, learnt: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, in its worst entry."""
    width, k = len(learnt.sums), len(learnt.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k + 1, k))
        for rows in batches_of(column, width, batches):
            white = learnt.whitened(rows)
            sums += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([lists(sums.reshape(1, -1))], ["sums"])

    sums = total(points.select(column).mapInArrow(products, "sums array<double>"), "sums", (k + 1) * k)
    *squares, means = sums.reshape(k + 1, k) / learnt.n
    return float(abs(np.array(squares) - np.outer(means, means) - np.eye(k)).max())


def whiten(df: DataFrame, column: str, learnt: Whitening) -> DataFrame:
    """Add `whitened`, an array with one number per component, and `deviation`.

    The deviation is n * n times the squared distance from the mean, computed in
    integers; null if it takes more than 64 bits.
    """
    width = len(learnt.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(column), width)
            apart = learnt.n * rows - learnt.sums
            deviation = np.square(apart).sum(axis=1)
            too_large = np.square(apart.astype(float)).sum(axis=1) >= 2.0**63
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists(learnt.whitened(rows)), pa.array(deviation, mask=too_large)],
                [*batch.schema.names, "whitened", "deviation"],
            )

    added = [StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())]
    return df.mapInArrow(run, StructType([*df.schema.fields, *added]))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16 components of most variance of every embedding, one row for each.

    The directions are learnt from every distinct vector once, so that copies do
    not count. Columns: vec_id, component (from 1), n (distinct vectors),
    deviation, whitened, explained (the component's share of all variance) and
    identity_error. Rows whose vector is missing or holds a missing or infinite
    entry are left out; a vector shorter than others ends in zeros. A table
    whose vectors are all equal has no components, and so no rows.
    """
    rows = read_table(spark, root, EMBEDDINGS).select("vec_id", "embedding").where(usable("embedding"))
    rows, width = widened(rows, "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    rows = rows.select("vec_id", steps.alias("steps"))
    points = stored(rows.select("steps").distinct(), "distinct-vectors")
    learnt = fit(points, "steps", width)
    if learnt is None or not len(learnt.variances):
        none = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], none)
    explained = F.array(*(F.lit(float(v / learnt.spread)) for v in learnt.variances))
    parts = whiten(rows, "steps", learnt).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(learnt.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(points, "steps", learnt)).alias("identity_error"),
    )
