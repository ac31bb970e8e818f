"""Following the listing's `next` links from the head page, in O(log n) joins.

Each fetched listing page (per page limit L and offset) points to at most one
next page, so the pages form chains. A walk page by page would take one join
per page. Pointer doubling instead builds jump tables: J_0 is the next page,
J_{k+1}(p) = J_k(J_k(p)), each one self-join. The pages reached from the head
are then expanded level by level from the highest jump down: after all
levels, every step count below 2^K is covered, so every page on the walk is
found with its first-visit depth. A revisited page keeps its smallest depth,
which is where a walk that stops on revisits would have stopped.

Every level is checkpointed to cut lineage; the number of levels is
ceil(log2(pages per limit)) + 1.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import json_docs as J
from lakeshore.plans.ingest import listing_fetches

NODE = ["page_limit", "page_offset"]


def listing_pages_by_limit(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable fetch per (page_limit, page_offset), with its next offset when that page was fetched."""
    fetches = listing_fetches(spark, root).where("usable")
    latest = fetches.groupBy(*NODE).agg(
        F.max(F.struct("fetched_at", "listing_id", "n_links", "next_url", "next_null")).alias("l")
    )
    pages = latest.select(
        *NODE,
        F.col("l.listing_id").alias("listing_id"),
        F.col("l.n_links").alias("links"),
        F.col("l.next_null").alias("at_end"),
        J.offset_of_link(F.col("l.next_url")).alias("next_offset"),
    )
    targets = pages.select("page_limit", F.col("page_offset").alias("next_offset"), F.lit(True).alias("_fetched"))
    linked = pages.join(targets, ["page_limit", "next_offset"], "left")
    return linked.withColumn("next_offset", F.when(F.col("_fetched"), F.col("next_offset"))).drop("_fetched")


def crawl_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Pages reached from offset 0 per page limit, with depth, listing, links and whether next is null."""
    pages = listing_pages_by_limit(spark, root).checkpoint()
    largest = pages.groupBy("page_limit").count().agg(F.max("count")).first()[0] or 0
    levels = max(1, math.ceil(math.log2(largest + 1)) + 1)

    jumps = [pages.select(*NODE, F.col("next_offset").alias("to")).checkpoint()]
    for _ in range(1, levels):
        prev = jumps[-1]
        nxt = prev.alias("a").join(
            prev.alias("b"),
            (F.col("a.page_limit") == F.col("b.page_limit")) & (F.col("a.to") == F.col("b.page_offset")),
            "left",
        )
        jumps.append(
            nxt.select(F.col("a.page_limit"), F.col("a.page_offset"), F.col("b.to").alias("to")).checkpoint()
        )

    reached = pages.where(F.col("page_offset") == 0).select(*NODE, F.lit(0).cast("bigint").alias("depth"))
    for k in reversed(range(levels)):
        step = reached.join(jumps[k], NODE).where(F.col("to").isNotNull())
        moved = step.select("page_limit", F.col("to").alias("page_offset"), (F.col("depth") + (1 << k)).alias("depth"))
        # A page reached again keeps its first visit.
        reached = reached.unionByName(moved).groupBy(*NODE).agg(F.min("depth").alias("depth")).checkpoint()

    return reached.join(pages, NODE).select(
        "page_limit",
        F.col("depth").cast("int").alias("depth"),
        "page_offset",
        "listing_id",
        "links",
        "at_end",
    )


CRAWL_TO_END_SQL = r"""
WITH RECURSIVE l AS (
  SELECT *, CASE WHEN status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM listing_pages),
n0 AS (
  SELECT page_limit, page_offset, listing_id,
         CASE WHEN json_type(j, '$.results') = 'ARRAY' THEN CAST(json_array_length(j, '$.results') AS INTEGER) END AS links,
         coalesce(json_type(j, '$.next') = 'NULL', true) AS at_end,
         TRY_CAST(regexp_extract(CASE WHEN json_type(j, '$.next') = 'VARCHAR' THEN json_extract_string(j, '$.next') END,
                                 '[?&]offset=(-?[0-9]+)(&|$)', 1) AS BIGINT) AS next_o
  FROM l WHERE j IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY page_limit, page_offset ORDER BY fetched_at DESC, listing_id DESC) = 1),
nodes AS (
  SELECT n0.*, CASE WHEN EXISTS (SELECT 1 FROM n0 x WHERE x.page_limit = n0.page_limit AND x.page_offset = n0.next_o)
                    THEN next_o END AS nxt
  FROM n0),
walk(page_limit, page_offset, depth, seen) AS (
  SELECT page_limit, page_offset, 0, [page_offset] FROM nodes WHERE page_offset = 0
  UNION ALL
  SELECT w.page_limit, n.nxt, w.depth + 1, list_append(w.seen, n.nxt)
  FROM walk w JOIN nodes n ON n.page_limit = w.page_limit AND n.page_offset = w.page_offset
  WHERE n.nxt IS NOT NULL AND NOT list_contains(w.seen, n.nxt))
SELECT w.page_limit, CAST(w.depth AS INTEGER) AS depth, w.page_offset, n.listing_id, n.links, n.at_end
FROM walk w JOIN nodes n ON n.page_limit = w.page_limit AND n.page_offset = w.page_offset"""
