"""Jobs over the arrival history of entity fetches.

Arrival order is doc_id. Running values along that order (the latest event
time seen so far, the previous fetch of a URL) use the range-partitioned
operators of `lakeshore.operators.ordered`, so neither a global order nor a
URL fetched very often puts a large share of rows into one task.
"""

from __future__ import annotations

import json
from decimal import Context, Decimal
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lakeshore.functions import json_docs as J
from lakeshore.operators.ordered import max_before, previous_in_group
from lakeshore.plans.documents import utc_day
from lakeshore.tables import CREATURE_DOCS, read_table
from lakeshore.workspace import stored

HOUR_US = 3_600_000_000


def late_arrivals(spark: SparkSession, root: str, lateness_us: int = HOUR_US) -> DataFrame:
    """Fetches whose event time lies more than `lateness_us` before the latest seen earlier."""
    docs = read_table(spark, root, CREATURE_DOCS).select("doc_id", "fetched_at")
    seen = max_before(docs, ["doc_id"], "fetched_at", "max_seen")
    lag = F.unix_micros("max_seen") - F.unix_micros("fetched_at")
    return seen.select("doc_id", "fetched_at", "max_seen", lag.alias("lag_us")).where(F.col("lag_us") > lateness_us)


def canonical(body: str) -> str:
    """A JSON text in a form that equal values share.

    Keys are sorted, and the last of repeated ones counts; numbers are compared
    by value, so 100 is 1e2; white space and the escaping of text don't matter.
    """

    def number(text: str) -> Decimal:
        # A zero has no sign; a context this wide never rounds.
        return Decimal(text).normalize(Context(prec=max(len(text), 1))) or Decimal(0)

    value = json.loads(
        body, parse_int=number, parse_float=number, object_pairs_hook=lambda pairs: tuple(sorted(dict(pairs).items()))
    )
    return repr(value)


@F.pandas_udf(BinaryType())
def canonical_digest(bodies: pd.Series) -> pd.Series:
    """A hash of each body's canonical form; null for null."""
    return bodies.map(lambda b: sha256(canonical(b).encode("utf-8", "surrogatepass")).digest(), na_action="ignore")


def doc_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each usable re-fetch of a URL, whether its document differs from the previous usable fetch."""
    docs = read_table(spark, root, CREATURE_DOCS).select("doc_id", "url", "status", "fetched_at", "body")
    docs = docs.where(J.usable("status", J.decode_object("body", [])))
    # Stored by themselves, so that finding the order of fetches doesn't decode the bodies again.
    usable = stored(docs.select("doc_id", "url", "fetched_at", canonical_digest("body").alias("digest")), "document-digests")
    linked = previous_in_group(usable, "url", ["fetched_at", "doc_id"], ["doc_id", "digest"])
    return linked.where(F.col("prev_doc_id").isNotNull()).select(
        "url", "doc_id", "prev_doc_id", (F.col("digest") != F.col("prev_digest")).alias("changed")
    )


def approx_daily_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    """Fetches per UTC day, exactly, and distinct URLs per day from a HyperLogLog++ sketch."""
    docs = read_table(spark, root, CREATURE_DOCS).select("url", "fetched_at")
    daily = docs.groupBy(utc_day("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"), F.approx_count_distinct("url", rsd=0.005).alias("urls")
    )
    return daily.select("day", "fetches", F.least("urls", "fetches").alias("urls"))


LATE_ARRIVALS_SQL = """
WITH s AS (SELECT doc_id, fetched_at,
                  max(fetched_at) OVER (ORDER BY doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
           FROM creature_docs)
SELECT doc_id, fetched_at, max_seen, epoch_us(max_seen) - epoch_us(fetched_at) AS lag_us
FROM s WHERE epoch_us(max_seen) - epoch_us(fetched_at) > 3600000000"""

# Successive usable fetches of each URL with both bodies; whether they differ
# as JSON values is decided by parsing the two bodies.
DOC_CHANGE_PAIRS_SQL = """
WITH c AS (SELECT doc_id, url, fetched_at, body FROM creature_docs
           WHERE status BETWEEN 200 AND 299 AND json_valid(body)
             AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
p AS (SELECT url, doc_id, lag(doc_id) OVER (PARTITION BY url ORDER BY fetched_at, doc_id) AS prev_doc_id,
             body, lag(body) OVER (PARTITION BY url ORDER BY fetched_at, doc_id) AS prev_body
      FROM c)
SELECT url, doc_id, prev_doc_id, body, prev_body FROM p WHERE prev_doc_id IS NOT NULL"""
