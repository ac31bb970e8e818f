import os
from collections import Counter, defaultdict

import pytest

from lakeshore.llm import minhash

from .corpus import LOWER, SPACED, by_id, documents, folder, smallest_reachable, stored_texts


def expected(rows):
    sets = {}
    for doc_id, text in rows:
        words = SPACED.findall((text or "").translate(LOWER))
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    holders = defaultdict(list)
    for doc_id, found in sets.items():
        for shingle in found:
            holders[shingle].append(doc_id)
    shared = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n)]
    components = smallest_reachable(sets, links)
    return {d: (len(s), components[d], components[d] == d) for d, s in sets.items()}


def numbered_words(n, changed=()):
    return " ".join(f"{'x' if i in changed else 'w'}{i}" for i in range(n))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_equals_comparing_all_pairs(spark, name):
    got = by_id(minhash.duplicate_documents(spark, f"{os.environ['TEST_DATA_DIR']}/{name}"), "n_shingles", "component_id", "kept")
    assert got == expected(stored_texts(name))


def test_chains_short_and_missing_texts(spark, tmp_path):
    rows = [
        (9, numbered_words(200)),
        (3, numbered_words(200, {50})),
        (4, numbered_words(200, {50, 100})),
        (5, numbered_words(200, {50, 100, 150})),
        (1, numbered_words(200, {20, 40, 60, 80, 100, 120, 140})),
        (6, "Two  words"),
        (7, "two words"),
        (8, "two words more"),
        (10, None),
        (11, ""),
        (12, " \n\t"),
        (13, "long " * 300_000),
        (14, "LONG " * 5),
    ]
    root = folder(tmp_path, documents=documents(spark, [*rows, rows[0]]))
    found = minhash.duplicate_documents(spark, root)
    assert by_id(found, "n_shingles", "component_id", "kept") == expected(rows)
    assert found.count() == len(rows) + 1


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    docs = documents(spark, [(1, numbered_words(80)), (2, numbered_words(80)), (2, "a text of its own that nobody copied"), (None, "x")])
    kept = minhash.keep_distinct(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"][:6] for r in kept.collect())) == ["a text", "w0 w1 ", "x"]


def test_documents_that_share_four_fifths_are_kept_once(spark):
    # Of 196 shingles, four changed words take 20 and five take 25, which leaves 81.5 and 77.4 % of the union shared.
    docs = documents(spark, [(1, numbered_words(200)), (2, numbered_words(200, {20, 60, 100, 140})), (3, numbered_words(200, {30, 70, 110, 150, 190}))])
    assert sorted(r["doc_id"] for r in minhash.keep_distinct(spark, docs, "").collect()) in ([1, 3], [2, 3])


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, numbered_words(80))] * 5 + [(2, "a text that occurs under one id only")] * 3 + [(None, "no id")] * 2 + [(3, "")] * 2
    docs = documents(spark, rows)
    kept = minhash.keep_distinct(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(r["text"][:6] for r in kept.collect()) == ["", "", "a text", "no id", "w0 w1 "]


def test_blocks_of_a_band_meet_in_several_shares(spark, monkeypatch):
    docs = spark.createDataFrame(stored_texts("sf0.001"), "doc_id long, text string")
    whole = sorted(minhash.near_duplicates(docs).collect())
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 50)
    assert sorted(minhash.near_duplicates(docs).collect()) == whole
