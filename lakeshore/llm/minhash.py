"""Near-duplicate documents by b-bit MinHash and exact confirmation.

A document's set holds its distinct 5-word shingles. Documents are linked when
their sets share enough of their union, 85 % unless told otherwise. Candidates have a band of
MinHash minima in common; the packed low bits of all minima then estimate the
similarity, corrected for bits that agree by chance (Li and König 2010), and
only pairs that may reach the bound are compared by their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import connected_components
from lakeshore.llm.sieve import sifted
from lakeshore.llm.tables import documents, map_texts, stored
from lakeshore.llm.tokens import SPACED_LOWER, mix, shingles, word_hashes

SHINGLE_WORDS = 5

# Least shared part of two linked sets' union, in percent.
SHARED_PERCENT = 85

# The same where one document of each group is kept for training.
DISTINCT_PERCENT = 80

MINIMA = 100

# Pairs at the bound that may have no band in common, at most.
MISSED = 1 / 50_000

# Low bits kept of each minimum, and minima packed into one 64-bit number.
BITS, PACKED = 2, 25

# An estimate has a standard deviation of about 0.05 at a bound of 80 %; pairs below this are far from it.
LEAST_ESTIMATE = 0.6

# Shingles in a block of sets that one task compares with another block, about.
BLOCK_SHINGLES = 50_000

_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_OFFSETS = mix(np.arange(1001, MINIMA + 1001, dtype=np.uint64)).astype(np.uint32)


def band_rows(shared_percent: int) -> int:
    """The most minima in a band with which pairs at the bound are still found: 5 for 85 %, 4 for 80 %."""
    for rows in (10, 5, 4, 2):
        if (1 - (shared_percent / 100) ** rows) ** (MINIMA // rows) <= MISSED:
            return rows
    return 1


def shingle_set(raw: bytes | None) -> np.ndarray:
    """The sorted hashes of the text's distinct shingles; a shorter text is one shingle."""
    words = word_hashes(raw, SPACED_LOWER)
    return np.unique(shingles(words, min(SHINGLE_WORDS, max(1, words.size))))


def minima(hashes: np.ndarray) -> np.ndarray:
    """For each hash function the smallest value that it gives to any member."""
    lowest = np.full(MINIMA, 2**32 - 1, dtype=np.uint32)
    members = (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, members.size, 512):
        values = _FACTORS[:, None] * members[start : start + 512] + _OFFSETS[:, None]
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return mix(lowest.astype(np.uint64))


def set_key(hashes: np.ndarray) -> bytes:
    return blake2b(hashes.tobytes(), digest_size=16).digest()


def sketches(docs: DataFrame, per_band: int) -> DataFrame:
    """Replace the text by the size and key of its shingle set, its bands and its packed bits."""
    n_bands = MINIMA // per_band
    weights = mix(np.arange(1, per_band + 1, dtype=np.uint64)) | np.uint64(1)
    band_number = mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    shifts = (np.arange(PACKED) * BITS).astype(np.uint64)

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        sizes, keys, bands, bits = [], [], [], []
        for raw in texts:
            hashes = shingle_set(raw)
            lowest = minima(hashes)
            joined = mix((lowest.reshape(n_bands, per_band) * weights).sum(axis=1, dtype=np.uint64) + band_number)
            low = (lowest & np.uint64(2**BITS - 1)).reshape(-1, PACKED)
            sizes.append(hashes.size)
            keys.append(set_key(hashes))
            bands.append(joined.view(np.int64))
            bits.append((low << shifts).sum(axis=1, dtype=np.uint64).view(np.int64))
        return {"n_shingles": sizes, "set_key": keys, "bands": bands, "bits": bits}

    return map_texts(docs, "text", "n_shingles long, set_key binary, bands array<long>, bits array<long>", rows)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Replace the text by its shingle hashes."""

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        return {"shingles": [shingle_set(t).view(np.int64) for t in texts]}

    return map_texts(docs, "text", "shingles array<long>", rows)


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed bits, less what agrees by chance."""
    each_value = sum(1 << BITS * i for i in range(PACKED))

    def differing(x: Column) -> Column:
        return F.bit_count((x.bitwiseOR(F.shiftright(x, 1))).bitwiseAND(F.lit(each_value)))

    wrong = sum(differing(a[i].bitwiseXOR(b[i])) for i in range(MINIMA // PACKED))
    chance = 1 / 2**BITS
    return (1 - wrong / MINIMA - chance) / (1 - chance)


def linkable(sets: DataFrame, shared_percent: int) -> DataFrame:
    """The (node, size, rank) of nodes that may have a link at all.

    A shingle that no other node has counts against every link of its node, and
    too many of them rule out all. Their share is the rank.
    """
    holders = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    single = holders.agg(F.count(F.lit(1)).alias("nodes"), F.min("node").alias("node")).where("nodes = 1")
    lone = single.groupBy("node").agg(F.count(F.lit(1)).alias("lone"))
    placed = sets.select("node", F.size("shingles").alias("size")).join(lone, "node", "left")
    shared = F.col("size") - F.coalesce("lone", F.lit(0))
    possible = placed.where(100 * shared >= shared_percent * F.col("size"))
    return possible.select("node", "size", (1 - shared / F.col("size")).alias("rank"))


def central_links(members: DataFrame, bits: DataFrame, sets: DataFrame, shared_percent: int) -> DataFrame:
    """Links (a, b) between each node and the most central nodes of its bands.

    Per band and level of size that is the node with the fewest shingles of its
    own, likely the text that others were copied from. Pairs whose packed bits
    rule out the bound are not compared further.
    """
    level = F.floor(F.log(F.greatest("size", F.lit(1))) / math.log(100 / shared_percent))
    ranked = members.withColumns({"place": F.struct("rank", "node"), "level": level})
    centres = ranked.groupBy("key", "level").agg(F.min("place").alias("centre"))
    pairs = ranked.join(centres, ["key", "level"]).select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
    pairs = pairs.where("a != b").distinct()

    def beside(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(table.select(F.col("node").alias(end), F.col(value).alias(f"{value}_{end}")), end)
        return pairs

    close = beside(pairs, bits, "bits").where(estimate(F.col("bits_a"), F.col("bits_b")) >= LEAST_ESTIMATE)
    full = beside(close.select("a", "b"), sets, "shingles")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - both
    return full.where(100 * both >= shared_percent * union).select("a", "b").distinct()


def remaining_links(members: DataFrame, components: DataFrame, sets: DataFrame, shared_percent: int) -> DataFrame:
    """Links between nodes that share a band but are in different components so far.

    In each band the nodes outside the largest component are compared with all
    others. Both sides are cut into blocks of bounded size, and a task counts
    the shared shingles of two blocks at a time; only links leave it. Bands with
    the same nodes are compared once.
    """
    own = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = own.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("nodes"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("print")
    )
    bands = parts.groupBy("key").agg(
        F.count(F.lit(1)).alias("components"),
        F.max(F.struct("nodes", "component"))["component"].alias("main"),
        F.sum("nodes").alias("nodes"),
        F.sum("size").alias("total"),
        F.bit_xor("print").alias("print"),
    ).where("components > 1")
    bands = bands.groupBy("print", "nodes").agg(F.min(F.struct("key", "main", "total")).alias("band")).select("band.*")
    rows = own.join(bands, "key").join(sets, "node")
    rows = rows.withColumn("blocks", F.floor(F.col("total") / BLOCK_SHINGLES) + 1)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    # A large band's blocks meet in several tasks. Their number grows more slowly than the blocks', as each gets a copy of one side.
    shares = F.ceil(F.sqrt("blocks"))

    def packed(some: DataFrame, name: str) -> DataFrame:
        return some.groupBy("key", "block", "blocks").agg(F.collect_list(F.struct("node", "component", "shingles")).alias(name))

    left = packed(rows.where("component != main"), "left")
    left = left.select("key", "left", F.explode(F.sequence(F.lit(1).cast("long"), shares)).alias("share"))
    right = packed(rows, "right").select("key", "right", (F.pmod("block", shares) + 1).alias("share"))
    beside = left.join(right, ["key", "share"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                yield pa.RecordBatch.from_arrays([*map(pa.array, _linked(left.values, right.values, shared_percent))], ["a", "b"])

    return beside.select("left", "right").mapInArrow(compare, "a long, b long").distinct()


def _linked(left: pa.StructArray, right: pa.StructArray, shared_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes of two blocks that are linked and in different components."""
    held = [b.field("shingles").flatten().to_numpy() for b in (left, right)]
    sizes = [b.field("shingles").value_lengths().to_numpy() for b in (left, right)]
    owner = [np.repeat(np.arange(n.size), n) for n in sizes]
    common = np.intersect1d(*map(np.unique, held))
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, common.size, 4096):
        some = common[start : start + 4096]
        holds = []
        for shingles_, row, n in zip(held, owner, sizes, strict=True):
            at = np.minimum(np.searchsorted(some, shingles_), some.size - 1)
            hit = some[at] == shingles_
            table = np.zeros((n.size, some.size), dtype=np.float32)
            table[row[hit], at[hit]] = 1
            holds.append(table)
        shared += holds[0] @ holds[1].T
    union = sizes[0][:, None] + sizes[1] - shared
    apart = left.field("component").to_numpy()[:, None] != right.field("component").to_numpy()
    a, b = np.nonzero((100 * shared >= shared_percent * union) & apart)
    return left.field("node").to_numpy()[a], right.field("node").to_numpy()[b]


def near_duplicates(docs: DataFrame, shared_percent: int = SHARED_PERCENT) -> DataFrame:
    """Group (doc_id, text) into components of documents that share that much of their shingles.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable.
    A document without words has an empty set and is linked with nothing. Equal
    rows get equal results. Where texts share a doc_id, links of one may count for
    the other.
    """
    found = stored(sketches(docs, band_rows(shared_percent)), "sketches")
    classes = found.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    classes = stored(classes, "classes")
    leaders = found.join(classes, ["set_key", "doc_id"], "left_semi").withColumnRenamed("doc_id", "node")

    bands = leaders.select("node", F.explode("bands").alias("key")).distinct()
    shared = bands.groupBy("key").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    members = stored(bands.join(shared, "key", "left_semi"), "band-members")
    candidates = stored(members.select("node").distinct(), "candidates")
    bits = stored(leaders.join(candidates, "node", "left_semi").select("node", "n_shingles", "bits"), "bits")
    # Texts stay where they are; the few sets without a candidate among them find no partner in later joins.
    texts = sifted(docs, "doc_id", candidates)
    sets = stored(shingle_sets(texts.withColumnRenamed("doc_id", "node")), "shingle-sets")

    members = stored(members.join(linkable(sets, shared_percent), "node"), "linkable-members")

    links = stored(central_links(members, bits, sets, shared_percent), "central-links")
    more = remaining_links(members, connected_components(links), sets, shared_percent)
    components = connected_components(links.union(more))
    groups = classes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    groups = groups.select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return found.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of near-duplicates, and whether it is the one to keep.

    Columns: doc_id, n_shingles, component_id, kept.
    """
    found = near_duplicates(documents(spark, root).select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each component, with all its columns.

    A document is known by its id and text, so rows that share an id, or have
    none, go or stay each by its own text. Of equal ones with words one row stays.
    """
    identity = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(identity.alias("doc_id"), "text"), DISTINCT_PERCENT)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("dropped"))
    left = docs.join(dropped, identity == F.col("dropped"), "left_anti")
    rows = found.where("n_shingles > 0 AND doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    # Only rows that have an equal one are moved to find it.
    repeated = stored(rows.where("rows > 1").select(F.col("doc_id").alias("repeated")), "repeated-rows")
    again = left.join(repeated, identity == F.col("repeated"), "left_semi")
    once = again.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), identity.alias("identity"))
    single = left.join(repeated, identity == F.col("repeated"), "left_anti")
    return single.union(once.dropDuplicates(["identity"]).select("row.*"))
