"""Find benchmark passages in documents with a prefix-filtered set join.

An item is cut into windows of 13 consecutive words; a shorter item is one
window. Each window is a set of shingles of up to five words. Where the window
occurs, so does the rarest of its shingles, hence joining that single shingle
(the window's prefix, in order of rarity) finds every occurrence and few other
places. The shingle's place then says where the window would have to start, and
its words are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.tables import BENCHMARK, documents, map_texts, slices, stored
from lakeshore.llm.tokens import ALPHANUMERIC_LOWER, buckets, shingles, word_hashes
from lakeshore.tables import read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 5

# A document is contaminated when this many of 100 words lie in benchmark windows.
CONTAMINATED_PERCENT = 5

# Tasks look shingles up in a bitmap of 2**23 bits (1 MB), whatever the benchmark's size.
SLOT_BITS = 23
_BITMAP_BITS = 1 << 15  # bits in one of Spark's bitmaps

# Words that a window may have before and after its prefix shingle's first word.
BEFORE, AFTER = WINDOW_WORDS - SHINGLE_WORDS, WINDOW_WORDS


def item_windows(items: DataFrame) -> DataFrame:
    """The distinct windows of (item_id, text): their words, and their shingles from left to right."""

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        found = []
        for raw in texts:
            words = word_hashes(raw, ALPHANUMERIC_LOWER)
            size = min(WINDOW_WORDS, words.size)
            part = min(SHINGLE_WORDS, words.size)
            parts = shingles(words, part).view(np.int64) if size else words
            words = words.view(np.int64)
            found.append(
                [
                    {"words": words[i : i + size], "shingles": parts[i : i + size - part + 1]}
                    for i in range(words.size - size + 1 if size else 0)
                ]
            )
        return {"windows": found}

    made = map_texts(items, "text", "windows array<struct<words: array<long>, shingles: array<long>>>", rows)
    return made.select("item_id", F.explode("windows").alias("window")).select("item_id", "window.*").distinct()


def slot(shingle: str) -> Column:
    """A shingle's place in the bitmap, as `tokens.buckets` gives it."""
    return F.shiftrightunsigned(F.col(shingle), 64 - SLOT_BITS)


def slot_bitmap(found: DataFrame) -> np.ndarray:
    """Mark the slots of a column `shingle`: one byte per slot, from at most 256 small bitmaps."""
    place = slot("shingle") + 1
    parts = found.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    marked = np.zeros(1 << SLOT_BITS, dtype=bool)
    for row in parts.collect():
        start = (row["part"] - 1) * _BITMAP_BITS
        marked[start : start + _BITMAP_BITS] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    return marked


def slot_counts(texts: DataFrame, lengths: list[int], marked: np.ndarray) -> DataFrame:
    """How often the marked slots' shingles occur in all texts, as (slot, times)."""
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            column = batch.column(0).cast(pa.binary())
            for start, stop in slices(column):
                hits = [np.empty(0, np.int64)]
                for raw in column[start:stop].to_pylist():
                    words = word_hashes(raw, ALPHANUMERIC_LOWER)
                    for n in lengths:
                        slots = buckets(shingles(words, n), SLOT_BITS)
                        hits.append(slots[wanted[slots]])
                slots, times = np.unique(np.concatenate(hits), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(times)], ["slot", "times"])

    found = texts.select("text").mapInArrow(count, "slot long, times long")
    return found.groupBy("slot").agg(F.sum("times").alias("times"))


def prefixes(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each window with its rarest `shingle` and that one's `offset`; windows that can't occur are left out."""
    parts = windows.select("item_id", "words", F.posexplode("shingles").alias("offset", "shingle"))
    parts = parts.withColumn("slot", slot("shingle")).join(counts, "slot", "left")
    rarest = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", "shingle")).alias("rarest")
    return parts.groupBy("item_id", "words").agg(rarest).where("rarest.times > 0").select("item_id", "words", "rarest.*")


def marked_places(docs: DataFrame, lengths: list[int], marked: np.ndarray) -> DataFrame:
    """Replace the text by `n_words` and the places of marked shingles, with the words around them."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marked))
    tables: list[np.ndarray] = []

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        if not tables:
            tables.append(np.unpackbits(shared.value).view(bool))
        counts, places = [], []
        for raw in texts:
            words = word_hashes(raw, ALPHANUMERIC_LOWER)
            signed, found = words.view(np.int64), []
            for n in lengths:
                parts = shingles(words, n)
                for i in np.flatnonzero(tables[0][buckets(parts, SLOT_BITS)]).tolist():
                    first = max(0, i - BEFORE)
                    around = signed[first : i + AFTER]
                    found.append({"shingle": int(parts[i].view(np.int64)), "place": i, "first": first, "around": around})
            counts.append(words.size)
            places.append(found)
        return {"n_words": counts, "places": places}

    kind = "array<struct<shingle: long, place: long, first: long, around: array<long>>>"
    return map_texts(docs, "text", f"n_words long, places {kind}", rows)


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which benchmark items occur in which document, and how many of its words they cover.

    `docs` holds a text and columns to carry along, `items` (item_id, text).
    Returns one row per row of `docs`: those columns, n_words, n_hit, items
    (their sorted ids as text). A null or empty text has no words; such an item
    is never found.
    """
    carried = [c for c in docs.columns if c != "text"]
    windows = stored(item_windows(items), "benchmark-windows")
    sizes = windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("n")).distinct()
    lengths = sorted(r["n"] for r in sizes.collect())  # at most SHINGLE_WORDS numbers
    everything = slot_bitmap(windows.select(F.explode("shingles").alias("shingle")))
    rare = stored(prefixes(windows, slot_counts(docs, lengths, everything)), "benchmark-prefixes")

    read = marked_places(docs, lengths, slot_bitmap(rare.select("shingle")))
    read = stored(read.withColumn("row", F.monotonically_increasing_id()), "marked-places")
    places = read.select("row", F.explode("places").alias("at")).select("row", "at.*")
    start = F.col("place") - F.col("offset")
    found = places.join(rare, "shingle").where(start >= F.col("first"))
    found = found.where(F.slice("around", (start - F.col("first") + 1).cast("int"), F.size("words")) == F.col("words"))
    found = stored(
        found.select("row", "item_id", start.alias("start"), (start + F.size("words")).alias("stop")), "benchmark-hits"
    )

    stretches = found.groupBy("row", "start").agg(F.max("stop").alias("stop"))
    earlier = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.lit(0))))
    covered = stretches.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    named = found.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (
        read.select("row", *carried, "n_words")
        .join(covered, "row", "left")
        .join(named, "row", "left")
        .select(
            *carried,
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def contaminated() -> Column:
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= CONTAMINATED_PERCENT * F.col("n_words"))


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.
    """
    found = benchmark_overlap(documents(spark, root).select("doc_id", "text"), read_table(spark, root, BENCHMARK))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Rows that share a doc_id are judged each by its own text.
    """
    digest = F.sha2("text", 256)
    found = benchmark_overlap(docs.select(digest.alias("digest"), "text"), read_table(spark, root, BENCHMARK))
    dropped = found.where(contaminated()).select(F.col("digest").alias("contaminated_digest")).distinct()
    return docs.join(dropped, digest == F.col("contaminated_digest"), "left_anti")
