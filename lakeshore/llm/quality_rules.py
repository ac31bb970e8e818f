"""Quality rules: counted defects of a text, and a trained verdict on the rest.

The counts (length, symbols, repeated lines and word windows) describe a text
and reject the plainly unusable ones. The others are judged by a logistic
regression on hashed word and character n-grams, fitted on labelled documents,
calibrated to probabilities and compared with one fixed threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.labelled import SparseRows, calibration, logistic, share_of_ones, training_rows
from lakeshore.llm.tables import LABELS, documents, map_texts
from lakeshore.llm.tokens import PART_BYTES, SPACED, WHITE_SPACE, buckets, byte_grams, shingles, word_hashes
from lakeshore.tables import read_table

BITS = 16
FEATURES = 2**BITS

# Most labelled rows of either class that the model is fitted on.
ROWS_PER_CLASS = 1000

# Probability of good quality from which a text is kept.
KEEP_FROM = 0.5

# Fewest words of a usable text, and the largest share of its words in repeated windows, in percent.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = b"#*$%&|<>"

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, columns: np.ndarray, values: np.ndarray) -> float:
        return float(logistic(self.slope * (self.weights[columns] @ values + self.bias) + self.offset))


def gram_weights(raw: bytes, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log counts of the text's hashed words, word pairs and byte n-grams, scaled to length one."""
    words = word_hashes(raw, SPACED) if words is None else words
    grams = np.concatenate([buckets(words, BITS), buckets(shingles(words, 2), BITS)])
    counts = np.bincount(grams, minlength=FEATURES)
    for start in range(0, len(raw), PART_BYTES):
        part = raw[start : start + PART_BYTES + 2]
        counts += np.bincount(np.concatenate([byte_grams(part, n, BITS) for n in (1, 2, 3)]), minlength=FEATURES)
    columns = np.flatnonzero(counts)
    values = np.log1p(counts[columns])
    return columns, values / max(1e-9, np.sqrt(values @ values))


def text_counts(raw: bytes, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in repeated 3-word windows."""
    code_points = len(raw) - np.count_nonzero(np.frombuffer(raw, np.uint8) & 0xC0 == 0x80)
    spaces = sum(raw.count(WHITE_SPACE[i : i + 1]) for i in range(len(WHITE_SPACE)))
    symbols = sum(raw.count(SYMBOLS[i : i + 1]) for i in range(len(SYMBOLS)))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return words.size, int(code_points) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a window of three that occurs at least twice in the text."""
    windows = shingles(words, 3)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = times[which] > 1
    covered = np.zeros(words.size, dtype=bool)
    for shift in range(3):
        covered[shift : shift + repeated.size] |= repeated
    return int(np.count_nonzero(covered))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = ROWS_PER_CLASS) -> Model:
    """Fit on at most `per_class` documents of either `label` (0 or 1) in `labels` (doc_id, label).

    Half of them at a time is left out to calibrate. Without rows of both
    classes there is nothing to learn, and every text is kept.
    """
    rows, label = training_rows(documents, labels, per_class, gram_weights)
    if len(set(label.tolist())) < 2:
        return Model(np.zeros(FEATURES), 0.0, 1.0, 1.0)
    half = np.arange(len(rows)) % 2
    margins = np.zeros(len(rows))
    for side in (0, 1):
        seen, held = np.flatnonzero(half != side), np.flatnonzero(half == side)
        weights, bias = _regression(rows.take(seen), label[seen])
        margins[held] = rows.take(held).dot(weights) + bias
    return Model(*_regression(rows, label), *calibration(margins, label, share_of_ones(labels, "label")))


def _regression(rows: SparseRows, label: np.ndarray, penalty: float = 1e-4, steps: int = 50) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent; rows have length one, so 4 is a safe step."""
    share = np.where(label == 1, 0.5 / max(1, (label == 1).sum()), 0.5 / max(1, (label == 0).sum()))
    weights, bias = np.zeros(FEATURES), 0.0
    ahead, ahead_bias = weights, bias
    for t in range(steps):
        error = share * (logistic(rows.dot(ahead) + ahead_bias) - label)
        new = ahead - 4 * (rows.weighted_sum(error, FEATURES) + penalty * ahead)
        new_bias = ahead_bias - 2 * error.sum()
        ahead, ahead_bias = new + t / (t + 3) * (new - weights), new_bias + t / (t + 3) * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def judge(df: DataFrame, model: Model, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replace the text by its counts and `probability`, that of being good text, or add them to it."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        found = []
        for raw in texts:
            raw = raw or b""
            words = word_hashes(raw, SPACED)
            found.append((*text_counts(raw, words), shared.value.probability(*gram_weights(raw, words))))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "probability"]
        return dict(zip(names, zip(*found, strict=True), strict=True))

    return map_texts(df, text, f"{COUNTS}, probability double", rows, keep_text)


def unusable() -> Column:
    """Whether the counts alone reject a text: too few words, or mostly repeated ones."""
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | too_repetitive


def labelled_model(spark: SparkSession, root: str, docs: DataFrame) -> Model:
    labels = read_table(spark, root, LABELS).select("doc_id", F.col("quality").alias("label"))
    return fit(docs.select("doc_id", "text"), labels)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts, whether they reject it, and whether it is kept.

    A null or empty text has no words and is rejected. Repeated rows are judged
    alike, each on its own row. Columns: doc_id, the counts, base_failed, kept,
    probability.
    """
    docs = documents(spark, root).select("doc_id", "text")
    judged = judge(docs, labelled_model(spark, root, docs)).withColumn("base_failed", unusable())
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("probability") >= KEEP_FROM)).alias("kept"),
        "probability",
    )


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    model = labelled_model(spark, root, docs)
    # Each text goes to Python and back once, so it stays out of the row.
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    kept = judge(docs.select(rest, "text"), model, keep_text=True).where(~unusable() & (F.col("probability") >= KEEP_FROM))
    return kept.select(*("text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
