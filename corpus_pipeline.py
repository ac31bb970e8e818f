"""Prepare a document corpus for language-model training, stage by stage.

Each stage gets what the one before kept, stored as Parquet: poor texts go,
repeated lines are removed and so are documents of which little is left, one
document of each group of near-duplicates stays, documents with benchmark
passages go, and the rest is turned into token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import bpe, decontamination, line_dedup, minhash, quality_rules
from lakeshore.llm.tables import documents, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without repeated lines; those that are left with too few words for the first stage go."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return line_dedup.without_repeated_lines(docs).where(words >= quality_rules.MIN_WORDS)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules.keep_good),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", minhash.keep_distinct),
    ("benchmark decontamination", decontamination.keep_uncontaminated),
    ("token ids", bpe.with_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
