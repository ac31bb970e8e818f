"""Text quality scores from a support vector machine on Naive Bayes features.

A text is described by which n-grams it holds: bytes (1 to 3), words (1 and 2)
and its pattern of repeated words (6 neighbours). Every indicator is scaled by
the log ratio of its smoothed share in good and in bad documents; a linear
model with squared hinge loss is then fitted by dual coordinate descent
(Wang and Manning 2012; Hsieh et al. 2008), and its margins are turned into
probabilities on rows that the scored model did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.labelled import SparseRows, calibration, fold, logistic, share_of_ones, training_rows
from lakeshore.llm.tables import LABELS, documents, map_texts
from lakeshore.llm.tokens import PART_BYTES, SPACED_LOWER, buckets, byte_grams, shingles, word_hashes
from lakeshore.tables import read_table

BITS = 16
FEATURES = 2**BITS

# Most labelled rows of either class that a model is fitted on.
ROWS_PER_CLASS = 2000

# A document counts as good from this score.
GOOD = 0.7


@dataclass(frozen=True)
class Model:
    """Weights of the scaled indicators, and the line from margin to log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return logistic(self.slope * (margins + self.bias) + self.offset)


def indicators(raw: bytes) -> np.ndarray:
    """The sorted feature numbers of the n-grams that a text holds."""
    present = np.zeros(FEATURES, dtype=bool)
    for start in range(0, len(raw), PART_BYTES):
        part = raw[start : start + PART_BYTES + 2]
        for n in (1, 2, 3):
            present[byte_grams(part, n, BITS)] = True
    words = word_hashes(raw, SPACED_LOWER)
    present[buckets(words, BITS)] = True
    present[buckets(shingles(words, 2), BITS)] = True
    repeats = (words[1:] == words[:-1]).astype(np.uint64) + np.uint64(1)
    present[buckets(shingles(repeats, 6), BITS)] = True
    return np.flatnonzero(present)


def unit_indicators(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The indicators with values that give every text's vector length one."""
    columns = indicators(raw)
    return columns, np.full(columns.size, 1 / np.sqrt(max(1, columns.size)))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = ROWS_PER_CLASS) -> Model:
    """Fit on at most `per_class` documents of either `label` (0 or 1).

    `labels` holds (doc_id, label). Without rows of both classes there is
    nothing to tell apart, and every text scores 0.5.
    """
    rows, label = training_rows(documents, labels, per_class, unit_indicators)
    if len(set(label.tolist())) < 2:
        return Model(np.zeros(FEATURES), 0.0, 1.0, 0.0)
    half = np.arange(len(rows)) % 2
    margins = np.zeros(len(rows))
    for side in (0, 1):
        seen, held = np.flatnonzero(half != side), np.flatnonzero(half == side)
        weights, bias = _support_vectors(rows.take(seen), label[seen])
        margins[held] = rows.take(held).dot(weights) + bias
    weights, bias = _support_vectors(rows, label)
    return Model(weights, bias, *calibration(margins, label, share_of_ones(labels, "label")))


def _support_vectors(rows: SparseRows, label: np.ndarray, cost: float = 1.0, passes: int = 10) -> tuple[np.ndarray, float]:
    """Weights on the plain indicators: log-count ratio times fitted weight."""
    good, bad = (1 + rows.weighted_sum((label == y).astype(float), FEATURES) for y in (1, 0))
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    target = np.where(label == 1, 1.0, -1.0)
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    columns = [rows.columns[rows.row(i)] for i in range(len(rows))]
    scaled = [ratio[c] * rows.values[rows.row(i)] for i, c in enumerate(columns)]
    norms = [float(v @ v) + 1 + 0.5 / cost for v in scaled]
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slack = target[i] * (weights[columns[i]] @ scaled[i] + bias) - 1 + dual[i] * 0.5 / cost
            new = max(dual[i] - slack / norms[i], 0.0)
            if new != dual[i]:
                step = (new - dual[i]) * target[i]
                weights[columns[i]] += step * scaled[i]
                bias += step
                dual[i] = new
    return weights * ratio, bias


def score(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the text by `score`, from 0 to 1, higher for likelier good text."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        known = shared.value
        found = [unit_indicators(t or b"") for t in texts]
        return {"score": known.scores(np.array([known.weights[c] @ v for c, v in found]))}

    return map_texts(df, text, "score double", rows)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality, learning from three quarters of the labels.

    Documents of the last quarter are marked `held_out`; their labels are never
    read. Null and empty texts are scored as texts without any n-gram. Columns:
    doc_id, held_out, score, predicted (1 from a score of 0.7).
    """
    docs = documents(spark, root).select("doc_id", "text")
    labels = read_table(spark, root, LABELS).where(fold("doc_id", 4) != 2)
    model = fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return score(docs, model).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
