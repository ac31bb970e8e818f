"""Find the documents that match a text best, by exact search in sparse ball trees.

A document's score for an item is an inner product: the item's vector holds how
rare each of its terms is, the document's how often it has them for its length.
All numbers are integers, so scores are exact and ties are real ones.

Every task arranges its documents in trees. A node knows the centre of its
documents and the distance of the farthest one, which bound the score that any
of them can reach. For each item the most promising subtrees are opened first,
and the search ends where no bound reaches the worst of the best documents
found so far, in this tree or an earlier one of the task. Bounds are floating
point and rounded up by far more than their error.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from lakeshore.llm.tables import BENCHMARK, documents, map_texts, stored
from lakeshore.llm.tokens import NOT_ALPHANUMERIC, PART_BYTES
from lakeshore.tables import read_table

BEST = 10

# How much of a document's length counts when its terms are weighed, in percent.
LENGTH_PERCENT = 75

# Bytes of item texts that one pass over the documents looks for, about.
ITEM_BYTES = 1 << 19

# Most documents in a leaf, and entries of all documents in a tree, about.
LEAF, TREE_ENTRIES = 128, 1 << 21

# Bounds are raised by this share; their rounding error is below 1e-11 of them.
SAFETY = 1e-9

HIT = [StructField("doc_id", LongType()), StructField("score", LongType())]

_SEPARATOR = re.compile(b"[" + re.escape(NOT_ALPHANUMERIC) + b"]")
_PLAIN = bytes(
    32 if b in NOT_ALPHANUMERIC else b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256)
)


def term_lists(raw: bytes | None) -> Iterator[list[bytes]]:
    """The text's terms in order: letters, digits and all that isn't ASCII, A-Z lower-cased. Long texts come in parts."""
    start, size = 0, len(raw or b"")
    while start < size:
        found = _SEPARATOR.search(raw, start + PART_BYTES)
        stop = found.start() if found else size
        yield raw[start:stop].translate(_PLAIN).split()
        start = stop


@dataclass
class Items:
    """Texts to search for, as sparse vectors over the terms that any of them has."""

    ids: list[object]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    numbers: dict[bytes, int]

    @classmethod
    def of(cls, rows: list[tuple[object, str]]) -> Items:
        numbers: dict[bytes, int] = {}
        found = cls([], [], [], numbers)
        for item_id, text in rows:
            counts = Counter(t for part in term_lists(text.encode()) for t in part)
            if counts:
                found.ids.append(item_id)
                found.terms.append(np.array([numbers.setdefault(t, len(numbers)) for t in counts]))
                found.repeats.append(np.array([*counts.values()]))
        return found


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Replace the text by its length in terms, and how often it has each of the numbered ones."""

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        lengths, terms, counts = [], [], []
        for raw in texts:
            length, found = 0, []
            for part in term_lists(raw):
                length += len(part)
                numbered = np.fromiter(map(numbers.get, part, repeat(-1)), np.int32, len(part))
                found.append(numbered[numbered >= 0])
            unique, times = np.unique(np.concatenate(found or [np.empty(0, np.int32)]), return_counts=True)
            lengths.append(length)
            terms.append(unique)
            counts.append(times)
        return {"length": lengths, "terms": terms, "counts": counts}

    return map_texts(docs, "text", "length long, terms array<int>, counts array<long>", rows)


class Rows:
    """Sparse vectors with at least one entry each, one after another."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, sizes: np.ndarray):
        self.terms, self.values, self.sizes = terms, values, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, rows: np.ndarray) -> Rows:
        sizes = self.sizes[rows]
        entries = np.repeat(self.starts[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return Rows(self.terms[entries], self.values[entries], sizes)

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.starts)

    def dense(self, row: int, width: int) -> np.ndarray:
        out, start = np.zeros(width), self.starts[row]
        entries = slice(start, start + self.sizes[row])
        out[self.terms[entries]] = self.values[entries]
        return out


@dataclass
class Node:
    """Documents of a subtree: the bound of their score for each item, and either two halves or the rows."""

    bounds: np.ndarray
    halves: tuple[Node, Node] | None = None
    rows: Rows | None = None
    doc_ids: np.ndarray | None = None


class Search:
    """The best documents for each item among all trees searched so far."""

    def __init__(self, items: Items, weights: np.ndarray, best: int):
        self.width, self.best = len(weights), best
        self.terms, self.values = items.terms, [weights[t] * n for t, n in zip(items.terms, items.repeats, strict=True)]
        self.all = Rows(np.concatenate(self.terms), np.concatenate(self.values), np.array([t.size for t in self.terms]))
        self.lengths = np.sqrt(np.add.reduceat(np.square(self.all.values.astype(float)), self.all.starts))
        self.found: list[list[tuple[int, int]]] = [[] for _ in self.terms]

    def tree(self, rows: Rows, doc_ids: np.ndarray) -> Node:
        """Halve the documents along the line between two distant ones until few are left."""
        squares = np.add.reduceat(np.square(rows.values.astype(float)), rows.starts)
        centre = np.bincount(rows.terms, rows.values, self.width) / len(doc_ids)
        middle = centre @ centre
        # Differences of large squares lose digits, so the radius gets the same safety as the bound.
        apart = squares + middle - 2 * rows.dot(centre)
        radius = math.sqrt(max(0.0, (apart + SAFETY * (squares + middle)).max()))
        bounds = (self.all.dot(centre) + self.lengths * radius) * (1 + SAFETY) + 1
        if len(doc_ids) <= LEAF:
            return Node(bounds, rows=rows, doc_ids=doc_ids)
        first = rows.dense(int(apart.argmax()), self.width)
        second = rows.dense(int((squares - 2 * rows.dot(first)).argmax()), self.width)
        order = np.argsort(rows.dot(second - first), kind="stable")
        half = len(order) // 2
        return Node(bounds, halves=tuple(self.tree(rows.take(part), doc_ids[part]) for part in (order[:half], order[half:])))

    def add(self, rows: Rows, doc_ids: np.ndarray) -> None:
        root, dense = self.tree(rows, doc_ids), np.zeros(self.width, dtype=np.int64)
        for item, found in enumerate(self.found):
            dense[self.terms[item]] = self.values[item]
            waiting, opened = [(-root.bounds[item], 0, root)], 0
            while waiting:
                bound, _, node = heapq.heappop(waiting)
                least = found[-1][0] if len(found) == self.best else 1
                if -bound < least:
                    break
                if node.halves:
                    for half in node.halves:
                        opened += 1
                        heapq.heappush(waiting, (-half.bounds[item], opened, half))
                    continue
                scores = node.rows.dot(dense)
                good = np.flatnonzero(scores >= least)
                found.extend(zip(scores[good].tolist(), node.doc_ids[good].tolist(), strict=True))
                found.sort(key=lambda f: (-f[0], f[1]))
                del found[self.best :]
            dense[self.terms[item]] = 0


def search(counted: DataFrame, items: Items, item_id: StructField, best: int) -> DataFrame:
    """The best documents of every task for each item: item_id, doc_id and score."""
    id_type = to_arrow_type(item_id.dataType)
    seen = counted.agg(F.count(F.when(F.col("length") > 0, 1)), F.sum("length")).first()
    n_docs, all_terms = (int(v or 0) for v in seen)
    holders = np.zeros(len(items.numbers), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_search = Search(items, weights, best)
        for batch in gathered(batches):
            terms, counts = (batch.column(c).combine_chunks() for c in ("terms", "counts"))
            sizes = terms.value_lengths().to_numpy()
            length = batch.column("length").to_numpy()
            damping = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * n_docs // all_terms
            times = counts.flatten().to_numpy()
            values = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(damping, sizes))
            to_search.add(Rows(terms.flatten().to_numpy(), values, sizes), batch.column("doc_id").to_numpy())
        found = [(i, doc_id, score) for i, some in zip(items.ids, to_search.found, strict=True) for score, doc_id in some]
        if found:
            columns = map(pa.array, zip(*found, strict=True), [id_type, pa.int64(), pa.int64()])
            yield pa.RecordBatch.from_arrays([*columns], ["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(run, StructType([item_id, *HIT]))


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches until they hold enough entries for a tree."""
    some, entries = [], 0
    for batch in batches:
        start = 0
        ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + TREE_ENTRIES - entries, "right")))
            some.append(batch.slice(start, stop - start))
            entries += ends[stop - 1] - before
            start = stop
            if entries >= TREE_ENTRIES or start < len(batch):
                yield pa.Table.from_batches(some)
                some, entries = [], 0
    if some:
        yield pa.Table.from_batches(some)


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """For each item (item_id, text) the documents (doc_id, text) with the highest scores above 0.

    Returns item_id, rank (from 1; equal scores by doc_id), doc_id and score.
    Items without terms have no rows, and items that occur twice are searched
    once. Rows that share an item_id but not the text share a ranking of the
    best documents for any of them. Repeated documents are ranked one by one.
    The items are looked for in blocks of bounded size, each in a pass of its own.
    """
    items = items.where(F.col("text") != "").select("item_id", "text").distinct()
    blocks = items.agg(F.sum(F.octet_length("text"))).first()[0]
    blocks = math.ceil((blocks or 0) / ITEM_BYTES)
    item_id = items.schema["item_id"]
    found = docs.sparkSession.createDataFrame([], StructType([item_id, *HIT]))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        some = Items.of([(r["item_id"], r["text"]) for r in rows])
        if some.ids:
            counted = stored(term_counts(docs.select("doc_id", "text"), some.numbers), "term-counts")
            found = found.union(search(counted, some, item_id, best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best. Columns: item_id, rank, doc_id, score."""
    return best_documents(documents(spark, root), read_table(spark, root, BENCHMARK))
