"""Small corpora for the tests, and plain Python versions of what the operators count."""

import os
import re
from collections.abc import Iterable

import pyarrow.parquet as pq

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Names that the operators use for columns of their own.
CLASHING = ["row", "document", "keep", "key", "node", "size", "changed", "n_words", "component_id", "ids", "decoded", "n_hit"]


def documents(spark, rows):
    """Documents (doc_id, text) with the other columns of the table and some with clashing names."""
    extra = ", ".join(f"{name} long" for name in CLASHING)
    filled = [(i, text, "en", "web", len(text or ""), *range(len(CLASHING))) for i, text in rows]
    return spark.createDataFrame(filled, f"doc_id long, text string, lang string, source string, n_chars long, {extra}")


def folder(path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def stored_texts(name, table="documents", key="doc_id"):
    rows = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], name, f"{table}.parquet"), columns=[key, "text"])
    return list(zip(*(c.to_pylist() for c in rows.columns), strict=True))


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def smallest_reachable(nodes: Iterable[int], links: Iterable[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in root}
