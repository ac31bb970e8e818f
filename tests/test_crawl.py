import datetime
import json
import os
import tempfile

import pytest

from lakeshore.plans import crawl as C
from tests.conftest import assert_same_rows, data_root, rows_of_spark


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_matches_sql(spark, root):
    path = data_root(root)
    assert_same_rows(C.crawl_to_end(spark, path), path, C.CRAWL_TO_END_SQL)


def listing(listing_id, limit, offset, next_offset, status=200, minute=0, links=2):
    # Made-up listing fetches of an invented API host.
    nxt = None if next_offset is None else f"https://api.bestiary.invalid/v2/creature?offset={next_offset}&limit={limit}"
    body = json.dumps({"count": 100, "next": nxt, "previous": None, "results": [{"url": f"u{i}"} for i in range(links)]})
    ts = datetime.datetime(2026, 1, 1, 0, minute)
    return (listing_id, 1, limit, offset, status, body, ts)


def test_walk_stops_on_revisit_and_unfetched_pages(spark):
    rows = [
        listing(1, 20, 0, 20),
        listing(2, 20, 20, 40),
        listing(3, 20, 40, 20),  # points back: the walk stops here
        listing(4, 20, 60, None),  # never reached from the head
        listing(5, 50, 0, 50),
        listing(6, 50, 50, 100, status=500),  # unusable, so the walk ends at offset 0
        listing(7, 10, 0, 10, minute=1),
        listing(8, 10, 0, None, minute=2),  # the latest fetch of the head has no next link
    ]
    folder = tempfile.mkdtemp(prefix="crawl-")
    spark.createDataFrame(
        rows,
        "listing_id long, request_id long, page_limit int, page_offset long, status int, body string, fetched_at timestamp",
    ).write.parquet(os.path.join(folder, "listing_pages.parquet"))
    got = rows_of_spark(C.crawl_to_end(spark, folder))
    assert got == sorted(
        [(20, 0, 0, 1, 2, False), (20, 1, 20, 2, 2, False), (20, 2, 40, 3, 2, False),
         (50, 0, 0, 5, 2, False), (10, 0, 0, 8, 2, True)],
        key=repr,
    )
