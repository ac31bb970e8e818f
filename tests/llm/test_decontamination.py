import hashlib
import os
from collections import defaultdict

import pytest

from lakeshore.llm import decontamination

from .corpus import ALPHANUMERIC, LOWER, by_id, documents, folder, stored_texts

COLUMNS = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]


def expected(rows, items):
    windows = defaultdict(set)
    for item_id, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(str(item_id))
    sizes, out = {len(w) for w in windows}, {}
    for doc_id, text in rows:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_equals_looking_up_every_window(spark, name):
    got = by_id(decontamination.contamination(spark, f"{os.environ['TEST_DATA_DIR']}/{name}"), *COLUMNS)
    assert got == expected(stored_texts(name), stored_texts(name, "benchmark", "item_id"))


def test_short_items_overlaps_and_missing_texts(spark, tmp_path):
    passage = " ".join(f"b{i}" for i in range(30))
    items = [(1, passage), (2, "Short item"), (3, "one"), (4, None), (5, " .,"), (6, "again again again"), (6, "short item")]
    rows = [
        (1, passage),
        (2, "x " * 500 + passage[4:60]),
        (3, "a short-item, and One"),
        (4, None),
        (5, ""),
        (6, "again " * 50_000),
        (7, " ".join(passage.split()[:12])),
        (8, passage + " " + passage),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    root = folder(tmp_path, documents=documents(spark, [*rows, rows[0]]), benchmark=benchmark)
    found = decontamination.contamination(spark, root)
    assert by_id(found, *COLUMNS) == expected(rows, items)
    assert found.count() == len(rows) + 1


def test_only_the_contaminated_row_of_an_id_goes(spark, tmp_path):
    passage = " ".join(f"b{i}" for i in range(20))
    root = folder(tmp_path, benchmark=spark.createDataFrame([(1, passage)], "item_id long, text string"))
    docs = documents(spark, [(1, passage), (1, "clean words"), (None, passage), (None, "clean too"), (2, None)])
    kept = decontamination.keep_uncontaminated(spark, docs, root)
    assert kept.columns == docs.columns
    assert {r["text"] for r in kept.collect()} == {"clean words", "clean too", None}
