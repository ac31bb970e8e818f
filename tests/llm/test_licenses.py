import os

import pytest

from lakeshore.llm import licenses

from .corpus import ALPHANUMERIC, LOWER, by_id, documents, folder, stored_texts

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def expected(text):
    words = ALPHANUMERIC.findall((text or "").translate(LOWER))
    found = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_unchanged_notices_equal_plain_search(spark, tmp_path):
    odd = [
        (1, None),
        (2, ""),
        (3, "MIT License mit-license, MIT\nLICENSE"),
        (4, "commit license; mit licenses; emit license"),
        (5, "CC BY cc by cc cc by by"),
        (6, "x " * 500_000 + "gnu general public license"),
        (7, "gnu general public licence gnu general public license"),
        (8, "the apache license apache license apache licens apache license"),
    ]
    root = folder(tmp_path, documents=documents(spark, odd))
    for where, rows in ((root, odd), (f"{os.environ['TEST_DATA_DIR']}/sf0.01", stored_texts("sf0.01"))):
        found = licenses.license_notices(spark, where)
        assert by_id(found, "n_words", "n_base", "first_word", "last_word", "base_labels") == {d: expected(t) for d, t in rows}


def test_misspelled_notices_give_their_span(spark):
    # Misspellings made up for the test.
    text = "Über this: the GNU Genral  Public Lisense applies. Aparche License!"
    [row] = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    found = {s["label"]: text[s["start"] : s["stop"]] for s in row["spans"]}
    assert found == {"gpl": "GNU Genral  Public Lisense", "apache": "Aparche License"}
    assert {s["label"]: s["edits"] for s in row["spans"]} == {"gpl": 2, "apache": 1}


@pytest.mark.parametrize("notice", [n for n in licenses.NOTICES if n.edits], ids=lambda n: n.words)
def test_each_notice_is_found_misspelled(notice):
    # One letter of the longest word is left out, and another one replaced where two edits are allowed.
    word = max(notice.words.split(), key=len)
    wrong = word[:2] + word[3:] if notice.edits == 1 else word[:2] + word[3:-1] + "q"
    text = f" so {notice.words.replace(word, wrong, 1)} then ".encode()
    [(start, stop, edits)] = licenses.occurrences(text, notice, notice.pattern())
    assert (text[start:stop].decode(), edits) == (text[4:-6].decode(), min(notice.edits, 2))


def test_tags_name_their_own_license(spark):
    rows = [(i, f"// SPDX-License-Identifier: {name}") for i, name in enumerate(["LGPL-2.1", "GPL-3.0", "MIT", "Apache-2.0", "X11"])]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [{s["label"] for s in r["spans"]} for r in sorted(found)] == [{"lgpl"}, {"gpl"}, {"mit"}, {"apache"}, set()]
