"""Language identification by nearest centroid of byte n-gram vectors.

A text becomes a TF-IDF vector of its hashed byte n-grams (1 to 3 bytes of
lower-cased words in UTF-8), scaled to length one. Each language is described by a few
centroids, found by clustering a sample of its texts by cosine, so that prose,
tables or shouting in one language need not share one centre. The nearest
centroid names the language; a text farther from it than nearly all of that
centroid's own texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.labelled import fold
from lakeshore.llm.tables import documents, map_texts, slices
from lakeshore.llm.tokens import PART_BYTES, byte_grams

BITS = 12
FEATURES = 2**BITS

# About so many texts of each language are clustered, into so many centroids.
TEXTS_PER_LANGUAGE = 1000
CENTROIDS = 6

# The share of a centroid's own texts that its radius leaves outside.
OUTSIDE = 0.01

UNDETERMINED = "und"


@dataclass(frozen=True)
class Model:
    """Weights of the n-grams; per centroid its language, vector and least cosine."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radius: np.ndarray


# Makes every ASCII character but letters a space.
ONLY_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def gram_counts(raw: bytes) -> np.ndarray:
    """Counts of the n-grams of the text's lower-cased words, one space between them."""
    counts = np.zeros(FEATURES)
    for start in range(0, len(raw), PART_BYTES):
        part = raw[start : start + PART_BYTES].decode(errors="ignore").lower().encode()
        part = b" ".join([b"", *part.translate(ONLY_LETTERS).split(), b""])
        grams = np.concatenate([byte_grams(part, n, BITS) for n in (1, 2, 3)])
        counts += np.bincount(grams, minlength=FEATURES)
    return counts


def vectors(texts: list[bytes | None], idf: np.ndarray) -> np.ndarray:
    found = np.log1p(np.array([gram_counts(t or b"") for t in texts]).reshape(-1, FEATURES)) * idf
    return (found / np.maximum(np.linalg.norm(found, axis=1), 1e-12)[:, None]).astype(np.float32)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The weight of each n-gram by the share of all given texts that hold it."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last number counts the texts themselves.
        total = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            column = batch.column(0).cast(pa.binary())
            for start, stop in slices(column):
                for raw in column[start:stop].to_pylist():
                    total[:-1] += gram_counts(raw or b"") > 0
                    total[-1] += 1
        gram = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(total[gram])], ["gram", "texts"])

    counts = texts.select("text").mapInArrow(held, "gram long, texts long")
    total = np.zeros(FEATURES + 1)
    for row in counts.groupBy("gram").agg(F.sum("texts").alias("texts")).collect():  # one row per feature at most
        total[row["gram"]] = row["texts"]
    return np.log((1 + total[-1]) / (1 + total[:-1])) + 1


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, centroids: int = CENTROIDS) -> Model:
    """Learn from (doc_id, text, lang); rows without a text or language teach nothing.

    The weights come from all rows. Clustering takes about `per_language` rows
    of every language, chosen by a hash of their id.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    idf = inverse_frequencies(rows)
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) * F.col("rows")
    # One small row per language, fewer than the model has; without a shuffle only sampled texts move.
    sample = rows.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang").where(chance < F.lit(per_language << 30))

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        points = vectors([t.encode() for t in group.sort_values(["doc_id", "text"])["text"]], idf)
        centres, radius = spherical_means(points, centroids)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.tobytes() for c in centres], "radius": radius})

    # A group is a sample of bounded size, whatever the language's share of the rows.
    found = sample.select("lang", "doc_id", "text").groupBy("lang").applyInPandas(
        cluster, "lang string, centre binary, radius double"
    )
    got = sorted(found.collect(), key=lambda r: (r["lang"], r["centre"]))
    return Model(
        idf,
        [r["lang"] for r in got],
        np.array([np.frombuffer(r["centre"], np.float32) for r in got]).reshape(-1, FEATURES),
        np.array([r["radius"] for r in got]),
    )


def spherical_means(points: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Cluster unit vectors by cosine; the centres, and the least cosine of nearly all members."""
    centres = points[:1]
    while len(centres) < min(k, len(points)):
        nearest = (points @ centres.T).max(axis=1)
        centres = np.vstack([centres, points[np.argmin(nearest)]])
    for _ in range(rounds):
        member = np.argmax(points @ centres.T, axis=1)
        sums = np.array([points[member == i].sum(axis=0) if (member == i).any() else c for i, c in enumerate(centres)])
        centres = (sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-12)[:, None]).astype(np.float32)
    cosine = points @ centres.T
    member = np.argmax(cosine, axis=1)
    radius = [np.quantile(cosine[member == i, i], OUTSIDE) if (member == i).any() else 1.0 for i in range(len(centres))]
    return centres, np.array(radius)


def identify(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the text by `lang_pred`, `score` (cosine, 0 to 1) and `rejected`.

    A text that is null or has no letter is undetermined: `und`, score 0 and
    rejected. So is every text if no language was learned.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        known = shared.value
        lettered = pc.match_substring_regex(pa.array(texts, pa.binary()).cast(pa.string()), r"\p{L}").to_pylist()
        lang, score, rejected = [], [], []
        for start in range(0, len(texts), 256):
            some = vectors(texts[start : start + 256], known.idf)
            cosine = some @ known.centroids.T if known.languages else np.zeros((len(some), 1))
            best = np.argmax(cosine, axis=1)
            for i, b in enumerate(best):
                sure = bool(lettered[start + i]) and bool(known.languages)
                lang.append(known.languages[b] if sure else UNDETERMINED)
                score.append(min(1.0, max(0.0, float(cosine[i, b]))) if sure else 0.0)
                rejected.append(not sure or bool(cosine[i, b] < known.radius[b]))
        return {"lang_pred": lang, "score": score, "rejected": rejected}

    return map_texts(df, text, "lang_pred string, score double, rejected boolean", rows)


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the documents.

    Documents of the other third are marked `held_out`; their languages are
    never read. Columns: doc_id, held_out, lang_pred, score, rejected.
    """
    docs = documents(spark, root)
    model = fit(docs.where(fold("doc_id", 3) != 1).select("doc_id", "text", "lang"))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")
