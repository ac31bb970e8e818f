import os
import zlib
from collections import defaultdict

import pytest

from lakeshore.llm import sharding

from .corpus import documents, folder, stored_texts


def rows_by_shard(found):
    shards = defaultdict(list)
    for r in found.collect():
        shards[r["shard"]].append(r)
    return shards


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_shards_are_even_and_numbered(spark, name):
    texts = stored_texts(name)
    shards = rows_by_shard(sharding.shard_documents(spark, f"{os.environ['TEST_DATA_DIR']}/{name}"))
    got = sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for rows in shards.values() for r in rows)
    raw = [(d, (t or "").encode()) for d, t in texts]
    assert got == sorted((d or -1, len(b) + 1, zlib.crc32(b)) for d, b in raw)
    groups = defaultdict(int)
    for _, b in raw:
        groups[b] += len(b) + 1
    sizes = [sum(r["size"] for r in shards[i]) for i in range(8)]
    assert max(sizes) - min(sizes) <= max(max(groups.values()), sum(sizes) // 8 // 100)
    assert all(sorted(r["slot"] for r in rows) == list(range(len(rows))) for rows in shards.values())


def test_equal_texts_stay_together(spark, tmp_path):
    rows = [(i, "copied text" if i % 3 else f"own {i}") for i in range(300)] + [(300, None), (301, None), (302, ""), (302, "")]
    shards = rows_by_shard(sharding.shard_documents(spark, folder(tmp_path, documents=documents(spark, rows))))
    homes = defaultdict(set)
    for shard, found in shards.items():
        for r in found:
            homes[r["text_crc32"], r["size"]].add(shard)
    assert {len(v) for k, v in homes.items() if k[1] > 1} == {1}


def test_best_fit_takes_the_tightest_bin():
    assert list(sharding.pack(iter([6, 5, 4, 3, 2]), 10)) == [0, 1, 0, 1, 1]
    assert sorted(sharding.pack(iter([9, 9, 9]), 5, 2)) == [0, 0, 1]
