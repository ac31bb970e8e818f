"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as (node, component).

    `links` holds pairs (a, b). In every round each node looks for its smallest
    neighbour; links then join those neighbours instead, and the node itself is
    linked to its neighbour's smallest one. Long chains shorten quickly, and in
    the end every node is linked to its component's smallest node and to nothing
    else. No step gathers a node's neighbours in one place.
    """
    links, before = _settled(links), None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
        nearest = both.groupBy("node").agg(F.min("near").alias("near"))
        nearest = nearest.select("node", F.least("node", "near").alias("near"))
        first = links.join(nearest.select(F.col("node").alias("a"), F.col("near").alias("a_near")), "a")
        moved = first.join(nearest.select(F.col("node").alias("b"), F.col("near").alias("b_near")), "b")
        beyond = nearest.join(nearest.select(F.col("node").alias("near"), F.col("near").alias("next")), "near")
        links = _settled(moved.select(F.col("a_near").alias("a"), F.col("b_near").alias("b")).union(beyond.select("node", "next")))
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())


def _settled(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end, on shared storage."""
    a, b = (F.col(c) for c in links.columns)
    ordered = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    return stored(ordered.distinct(), "links")


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
