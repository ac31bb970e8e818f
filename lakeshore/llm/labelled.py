"""What the trained text classifiers share: folds, bounded samples, sparse rows, calibration."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import map_texts


def fold(doc_id: Column | str, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def balanced_ids(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most `per_class` ids of either class, chosen by hash so that every run picks the same."""
    picked = [
        labels.where(F.col(label) == value)
        .select("doc_id", F.lit(value).alias("label"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        for value in (0, 1)
    ]
    return picked[0].unionByName(picked[1])


class SparseRows:
    """Rows of sorted feature numbers with their values, end to end."""

    def __init__(self, rows: list[np.ndarray], values: list[np.ndarray] | None = None):
        self.starts = np.concatenate(([0], np.cumsum([r.size for r in rows]))).astype(np.int64)
        self.columns = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
        self.values = np.concatenate(values) if values else np.ones(self.columns.size)

    def __len__(self) -> int:
        return self.starts.size - 1

    def row(self, i: int) -> slice:
        return slice(self.starts[i], self.starts[i + 1])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        running = np.concatenate(([0.0], np.cumsum(self.values * weights[self.columns])))
        return running[self.starts[1:]] - running[self.starts[:-1]]

    def weighted_sum(self, row_weights: np.ndarray, size: int) -> np.ndarray:
        spread = np.repeat(row_weights, np.diff(self.starts))
        return np.bincount(self.columns, self.values * spread, minlength=size)

    def take(self, wanted: np.ndarray) -> SparseRows:
        rows = [self.row(i) for i in wanted]
        return SparseRows([self.columns[r] for r in rows], [self.values[r] for r in rows])


def training_rows(
    documents: DataFrame, labels: DataFrame, per_class: int, features: Callable[[bytes], tuple[np.ndarray, np.ndarray]]
) -> tuple[SparseRows, np.ndarray]:
    """Features and labels of a bounded, balanced sample of the labelled documents.

    At most `2 * per_class` rows reach the driver. Repeated ids, and documents
    without a label, add nothing.
    """

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        found = [features(t or b"") for t in texts]
        return {
            "columns": [c.astype(np.int32).tobytes() for c, _ in found],
            "values": [v.astype(np.float32).tobytes() for _, v in found],
        }

    # The sampled ids are at most 2 * per_class rows, so they may be broadcast.
    sampled = documents.join(F.broadcast(balanced_ids(labels, "label", per_class)), "doc_id")
    made = map_texts(sampled.select("doc_id", "label", "text"), "text", "columns binary, values binary", rows)
    got = sorted(made.collect(), key=lambda r: (r["doc_id"], r["columns"]))
    return (
        SparseRows(
            [np.frombuffer(r["columns"], np.int32) for r in got],
            [np.frombuffer(r["values"], np.float32).astype(float) for r in got],
        ),
        np.array([r["label"] for r in got], dtype=int),
    )


def logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def share_of_ones(labels: DataFrame, label: str) -> float:
    """The share of ones among all labelled rows, which a balanced sample doesn't show."""
    ones, zeros = labels.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    return (ones + 1) / (ones + zeros + 2)


def calibration(margins: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset that turn held-out margins into probabilities (Platt scaling).

    `share` is the share of ones among the texts to come. Targets are smoothed by one row of each class, so separable margins still
    give finite values. Without rows of both classes the logistic of the
    margin itself is used.
    """
    positives, negatives = int((labels == 1).sum()), int((labels == 0).sum())
    if not positives or not negatives:
        return 1.0, 0.0
    target = np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    weight = np.where(labels == 1, share / positives, (1 - share) / negatives)
    x = np.column_stack([margins, np.ones_like(margins)])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = logistic(x @ at)
        gradient = x.T @ (weight * (p - target)) + 1e-4 * np.array([at[0], 0.0])
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        at -= step * min(1.0, 2.0 / (np.abs(step).max() + 1e-12))
    return float(max(at[0], 0.0)), float(at[1])
